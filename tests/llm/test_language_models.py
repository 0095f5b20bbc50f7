"""Test unigram scores against reference counts, and context mixing against probability invariants and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetloom.llm.context_mixing import ContextConfig, train_context_mixing_model
from fleetloom.llm.queries import language_scores
from fleetloom.llm.texts import Texts
from fleetloom.llm.unigram import with_unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    lowered,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def reference_unigram_scores(rows, training):
    counts = Counter(
        token for _, text in training for token in [*split_words(lowered(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(lowered(text)), None]]
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), sum(
            math.log10((c + 0.5) / smoothed_total) for c in token_counts
        )


BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def test_unigram_scores_match_reference_on_edge_cases(
    odd_documents, odd_rows, either_scale
):
    scores = with_unigram_scores(odd_documents, odd_documents.filter("doc_id % 2 = 0"))
    training = [row for row in odd_rows if row[0] is not None and row[0] % 2 == 0]
    assert_same_rows(
        scores.select(*BASE_COLUMNS), reference_unigram_scores(odd_rows, training)
    )
    assert set(odd_documents.columns) - set(scores.columns) == {"text"}


def test_held_out_scores_beat_zlib_without_data_leakage(spark, small_corpus, tmp_path):
    rows = read_rows(small_corpus)
    training = [row for row in rows if not is_held_out(row[0])]
    scores = language_scores(spark, small_corpus).toArrow()
    assert_same_rows(
        scores.select(BASE_COLUMNS), reference_unigram_scores(rows, training)
    )
    held_out_scores = scores.filter(scores["held_out"])
    assert sorted(held_out_scores["doc_id"].to_pylist()) == sorted(
        doc_id for doc_id, _ in rows if is_held_out(doc_id)
    )
    held_out_text = "".join(
        " ".join(split_words(lowered(text))) + "\n"
        for doc_id, text in rows
        if is_held_out(doc_id)
    )
    assert -sum(held_out_scores["score"].to_pylist()) / math.log10(2) < 8 * len(
        zlib.compress(held_out_text.encode(), 9)
    )

    training_only_scores = language_scores(
        spark, write_corpus(tmp_path, training[::-1])
    ).select("doc_id", "score")
    assert_same_rows(
        training_only_scores,
        [
            row[1:]
            for row in collect_sorted_rows(scores, "held_out", "doc_id", "score")
            if not row[0]
        ],
    )


def test_windows_contain_each_byte_and_its_context_within_document():
    windows, bounds = ContextConfig(longest=3).windows(
        Texts.of(pa.array(EDGE_CASE_TEXTS))
    )
    for text, start, end in zip(EDGE_CASE_TEXTS, bounds, bounds[1:], strict=False):
        data = bytes(3) + " ".join(split_words(lowered(text))).encode() + b"\n"
        assert windows[start:end].tobytes() == b"".join(
            bytes(4) + data[i : i + 4] for i in range(len(data) - 3)
        )


@pytest.fixture(scope="module")
def model(odd_documents):
    return train_context_mixing_model(odd_documents)


def compute_window_costs(spark, model, windows):
    keys = windows.view(np.int64)
    costs = dict(model.costs(spark.createDataFrame(pa.table({"key": keys}))).collect())
    return np.array([costs[key] for key in keys.tolist()])


def test_next_byte_probabilities_sum_to_one(spark, model):
    for context in (b"the b", b"\0\0\0\0\0", b"q#7\xffz"):
        windows = np.frombuffer(
            b"".join(bytes(2) + context + bytes([byte]) for byte in range(256)),
            np.uint64,
        )
        assert (
            2.0 ** -compute_window_costs(spark, model, windows)
        ).sum() == pytest.approx(1, abs=1e-4)


def test_score_sums_byte_costs_independently_of_other_documents(
    spark, model, odd_documents, odd_rows, either_scale
):
    windows_per_doc = [
        ContextConfig().windows(Texts.of(pa.array([text], pa.string())))[0]
        for _, text in odd_rows
    ]
    costs = np.split(
        compute_window_costs(spark, model, np.concatenate(windows_per_doc)),
        np.cumsum([len(windows) for windows in windows_per_doc])[:-1],
    )
    scored = model.with_code_length(odd_documents.repartition(3)).select(
        "doc_id", "code.bits"
    )
    assert_same_rows(
        scored,
        [
            (doc_id, float(doc_costs.sum()))
            for (doc_id, _), doc_costs in zip(odd_rows, costs, strict=True)
        ],
    )


def test_cost_decreases_with_longer_contexts_and_increases_for_reversed_text(
    spark, model, odd_documents
):
    unseen_text = TextGenerator(99).text(2000)
    df = documents(spark, [(1, unseen_text), (2, unseen_text[::-1])])
    df = train_context_mixing_model(odd_documents, ContextConfig(0)).with_code_length(
        model.with_code_length(df), "plain"
    )
    cost_columns = "code.bits_per_byte", "plain.bits_per_byte"
    (mixed_cost, order_zero_cost), (reversed_cost, _) = (
        df.orderBy(F.col("doc_id")).select(*cost_columns).collect()
    )
    assert mixed_cost < 0.5 * order_zero_cost and mixed_cost < 0.5 * reversed_cost


def iter_bit_contexts(text):
    data = bytes(5) + text.encode() + b"\n"
    for i in range(5, len(data)):
        bits = f"{data[i]:08b}"
        for bit_index in range(8):
            yield from (
                (data[i - order : i], bits[:bit_index], int(bits[bit_index]))
                for order in range(6)
            )


def test_context_counts_do_not_collide(spark, either_scale):
    # Synthetic random strings in which most long contexts occur at most once.
    rng = random.Random(1)
    *training, unseen_text = (
        "".join(rng.choices("abcdefghij0123456789é", k=3000)) for _ in range(4)
    )
    training.append(training[0])
    counts = Counter(
        observation for text in training for observation in iter_bit_contexts(text)
    )
    model = train_context_mixing_model(documents(spark, list(enumerate(training))))
    texts = [training[0], unseen_text]
    windows = ContextConfig().windows(Texts.of(pa.array(texts)))[0]
    reference_counts = [
        [counts[*context, bit], counts[*context, 1 - bit]]
        for text in texts
        for *context, bit in iter_bit_contexts(text)
    ]
    prediction = model.mixer.predict(
        windows, *np.array(reference_counts, np.float32).T.reshape(2, -1, 8, 6)
    )
    expected = np.log2(1 + np.exp((1 - 2 * prediction.bits) * prediction.logits)).sum(1)
    assert compute_window_costs(spark, model, windows) == pytest.approx(
        expected, abs=1e-4
    )


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    df = documents(spark, [(1, "abc"), (2, None)])
    scored = train_context_mixing_model(df.limit(0)).with_code_length(df)
    assert_same_rows(scored.select("doc_id", "code.bits"), [(1, 32.0), (2, 8.0)])
