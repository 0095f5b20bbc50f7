"""Tests for each corpus pipeline stage, and for every report on an empty corpus."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetloom.llm import queries
from fleetloom.llm.corpus import read_table, materialize_to_scratch
from fleetloom.llm.tokenizer import get_tokenizer_path
from tests.llm.corpora import run_reference_query, sha256, read_rows, write_corpus
from tests.support import collect_sorted_rows

REPORT_QUERIES = [
    queries.exact_copies,
    queries.personal_data,
    queries.language_scores,
    queries.quality_scores,
    queries.token_file_index,
    queries.repeated_passages,
    queries.near_copies,
    queries.bpe_round_trip,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, report):
    assert collect_sorted_rows(report(spark, write_corpus(tmp_path, []))) == []


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    stage_dfs = [read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_to_scratch(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = dict(read_rows(sample, "labels", ["doc_id", "quality"]))
    assert sum(
        (doc_id in dict(filtered)) != label for doc_id, label in labels.items()
    ) <= 0.01 * len(labels)
    for name, before, after in (
        ("exact_copies", filtered, exact_deduped),
        ("near_copies", exact_deduped, near_deduped),
    ):
        keep_flags = dict(
            collect_sorted_rows(
                run_reference_query(name, write_corpus(tmp_path, before)),
                "doc_id",
                "kept",
            )
        )
        assert after == [row for row in before if keep_flags[row[0]]] != before
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    input_word_count, sampled_word_count = (
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert sampled_word_count == pytest.approx(1.5 * input_word_count, rel=0.01)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected_digests = [
        (i, sha256(tokenizer.decode(tokenizer.encode(text).ids, False)))
        for i, text in mixed
    ]
    assert (
        collect_sorted_rows(stage_dfs[-1], "doc_id", "decoded_sha256")
        == expected_digests
    )


def test_all_stages_handle_edge_cases_with_conflicting_columns(
    spark, odd_documents, odd_corpus
):
    df = odd_documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize_to_scratch(stage(spark, df, odd_corpus))
        assert df.columns == odd_documents.columns
    assert (
        collect_sorted_rows(corpus_pipeline.tokenise(spark, df, odd_corpus), "doc_id")
        == collect_sorted_rows(df, "doc_id")
        != []
    )
