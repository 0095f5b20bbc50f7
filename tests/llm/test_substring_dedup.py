"""Tests for substring deduplication against a brute-force comparison of all windows."""

import random

import pytest

from fleetloom.llm.queries import repeated_passages
from fleetloom.llm.substring_dedup import SETTLED_BLOCK_BYTES, remove_repeated_passages
from tests.llm.corpora import run_reference_query, documents, sha256, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def test_dedup_matches_reference_on_edge_cases(odd_documents, odd_corpus, either_scale):
    deduped_rows = collect_sorted_rows(
        remove_repeated_passages(odd_documents),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    digests = [
        (*counts, sha256(" ".join(split_words(text)))) for *counts, text in deduped_rows
    ]
    assert_same_rows(run_reference_query("repeated_passages", odd_corpus), digests)


def test_dedup_matches_reference_on_sample(spark, small_corpus):
    expected = run_reference_query("repeated_passages", small_corpus)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passages(spark, small_corpus), expected)


@pytest.mark.parametrize("window", [1, 7, 8])
def test_detects_repeats_regardless_of_alignment_or_earlier_anchors(
    spark, settings, window
):
    settings({SETTLED_BLOCK_BYTES.setting: "1"})
    rng = random.Random(window)
    seen = set()
    expected = []
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(60)]
    for doc_id, words in enumerate(texts):
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, passage in enumerate(windows)
            if passage in seen
            for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
            )
        )
        seen.update(windows)
    deduped_df = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts)))), window
    )
    assert (
        sorted(
            (doc_id, split_words(text))
            for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
        )
        == expected
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e f"),
        (2, " x\n\na b\tc d e y  z\nd e f \n"),
        (3, "q r s q r s"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), window=3),
        "doc_id",
        "repeats",
        "text",
    ) == [
        (1, [], "a b c d e f"),
        (2, [{"start": 1, "end": 6}, {"start": 8, "end": 11}], " x\n\ny  z\n"),
        (3, [], "q r s q r s"),
    ]
