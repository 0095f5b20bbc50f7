"""Test SpotSigs fingerprints against a pure-Python reference implementation."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from fleetloom.llm.spot_signatures import (
    SpotSigs,
    fingerprint_to_hex,
    find_most_frequent_words,
    group_by_fingerprint,
    jaccard_similarity,
    fingerprints_match,
)
from tests.llm.corpora import reference_components, documents, lowered, split_words
from tests.support import assert_same_rows, collect_sorted_rows

ANCHORS = ("and", "of", "the")


def reference_signatures(text, spots):
    def build_chain(first_word, content_words):
        return (
            first_word,
            *content_words[spots.spot_distance - 1 :: spots.spot_distance][
                : spots.chain_words
            ],
        )

    term_pattern = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
    words = [
        term
        for word in split_words(lowered(text))
        for term in term_pattern.findall(word) or [word]
    ]
    signatures = set()
    for is_anchor, run in itertools.groupby(
        range(len(words)), lambda i: words[i] in spots.anchors
    ):
        indices = list(run)
        if is_anchor or len(indices) >= min(spots.stretch_words, len(words)):
            for i in indices:
                next_words = [
                    word for word in words[i + 1 : i + 99] if word not in spots.anchors
                ]
                signatures.add(
                    build_chain(
                        words[i],
                        (
                            list(filter(term_pattern.match, next_words))
                            if is_anchor
                            else next_words
                        ),
                    )
                )
    return signatures


def test_anchors_are_most_frequent_words(spark, odd_documents):
    assert find_most_frequent_words(odd_documents, 3) == ANCHORS
    assert find_most_frequent_words(
        documents(spark, [(1, "c, B. a b"), (2, None)]), 2
    ) == ("a", "b")


@pytest.mark.parametrize(
    "spots",
    [
        SpotSigs(ANCHORS),
        SpotSigs(ANCHORS, chain_words=3, spot_distance=2),
        SpotSigs(()),
    ],
)
def test_jaccard_similarity_matches_reference_signatures(spark, odd_rows, spots):
    texts = [text for _, text in odd_rows if len(text or "") < 10_000]
    pairs = [
        (i, text, texts[i - offset])
        for i, text in enumerate(texts)
        for offset in (0, 1)
    ]
    fingerprints = spark.createDataFrame(
        pairs, "number int, a string, b string"
    ).select(
        "number", spots.fingerprint("a").alias("a"), spots.fingerprint("b").alias("b")
    )
    expected = []
    for i, *text_pair in pairs:
        a, b = (reference_signatures(text, spots) for text in text_pair)
        similarity = len(a & b) / len(a | b) if a | b else 1.0
        expected.append((i, 12 * len(a), similarity >= 0.75, similarity))
    actual = fingerprints.select(
        "number",
        F.length(fingerprint_to_hex("a")),
        fingerprints_match("a", "b"),
        jaccard_similarity("a", "b"),
    )
    assert_same_rows(actual, expected)


def test_boilerplate_without_anchors_does_not_change_fingerprint(spark):
    article = "The river rose and roads closed north of Elm Bridge."
    df = documents(
        spark,
        [
            (1, article),
            (2, f"Home | News | Login\n{article.upper()}\nContact | Imprint"),
        ],
    )
    assert df.select(SpotSigs(ANCHORS).fingerprint()).distinct().count() == 1


@pytest.mark.parametrize("marks", ["abc", "#$%"])
def test_single_anchor_in_list_preserves_other_signatures(spark, marks):
    # Synthetic lists of words or punctuation-only tokens.
    items = ["".join(item) for item in itertools.product(marks, repeat=5)]
    pairs = [(" ".join(items), " ".join([*items[:200], "the", *items[200:]]))]
    without_anchor, with_anchor = map(SpotSigs(ANCHORS).fingerprint, "ab")
    size, similarity = (
        spark.createDataFrame(pairs, ["a", "b"])
        .select(F.size(with_anchor), jaccard_similarity(without_anchor, with_anchor))
        .first()
    )
    assert (size, similarity) == (244, 243 / 244)


@pytest.mark.parametrize("percent", [60, 90])
def test_groups_match_all_pairs_reference(odd_documents, odd_rows, percent):
    spots = SpotSigs(ANCHORS)
    ids = [doc_id for doc_id, _ in odd_rows]
    expected = reference_components(
        ids, [reference_signatures(text, spots) for _, text in odd_rows], percent
    )
    actual = group_by_fingerprint(odd_documents, spots, percent).toArrow()
    assert_same_rows(actual, zip(ids, expected, strict=True))
    assert len(set(collect_sorted_rows(actual, "component_id"))) < len(set(ids))
