"""Tests for the quality classifier against held-out labels."""

import zlib

import numpy as np

from fleetloom.llm.quality import TrainingConfig, drop_low_quality, train_quality_model
from fleetloom.llm.queries import quality_scores
from tests.llm.corpora import (
    TextGenerator,
    documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = dict(read_rows(sample, "labels", ["doc_id", "quality"]))
    scores = quality_scores(spark, sample).toArrow()
    predicted = dict(
        collect_sorted_rows(scores.filter(scores["held_out"]), "doc_id", "predicted")
    )
    assert predicted.keys() == {
        doc_id for doc_id, _ in read_rows(sample) if is_held_out(doc_id)
    }
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    predicted[i] == label
                    for i in predicted.keys() & labels.keys()
                    if labels[i] == label
                ]
            )
            >= min_recall
        )

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    assert_same_rows(
        quality_scores(
            spark, write_corpus(tmp_path, read_rows(sample)[::-1], flipped_labels)
        ),
        scores,
    )


def test_tolerates_invalid_labels_and_scores_end_of_long_text(spark, odd_rows):
    generator = TextGenerator(1)
    # Texts with exclamation marks are synthetic low-quality examples.
    examples = [
        (
            10_000 + i,
            generator.text(40) if i % 2 else generator.text(40).replace(" ", "!! "),
        )
        for i in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples] + [
        (None, 0),
        (10_001, 1),
        (10_002, None),
        (10_003, 7),
    ]
    training_df = with_conflicting_columns(documents(spark, examples * 2 + odd_rows))
    labels_df = spark.createDataFrame([*labels, (-999, 0)], LABELS_SCHEMA)
    model = train_quality_model(training_df, labels_df, TrainingConfig(max_examples=50))
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(training_df.select(model.score()))
    )

    long_rows = [
        (1, generator.text(30_000)),
        (1, generator.text(50)),
        (2, generator.text(3000) + " ba!!" * 100_000),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, long_rows)), model
    )
    assert filtered_df.columns == training_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(1,), (1,)]


def test_keeps_all_documents_when_labels_are_empty(spark, odd_documents, odd_rows):
    model = train_quality_model(odd_documents, spark.createDataFrame([], LABELS_SCHEMA))
    assert drop_low_quality(odd_documents, model).count() == len(odd_rows)
