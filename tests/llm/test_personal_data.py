"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest

from fleetloom.llm.corpus import read_table
from fleetloom.llm.crf import LinearChainCrf
from fleetloom.llm.personal_data import detect_pii_spans, redact_pii, train_tagger
from fleetloom.llm.queries import personal_data
from fleetloom.llm.starter_labels import LABELLED_SCHEMA, starter_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sha256,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] if i % 2 else d
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return train_tagger(starter_labels(read_table(spark, sample, "documents")))


def path_score(model, scores, tags):
    return (
        scores[range(len(tags)), tags].sum()
        + model.transitions[[0, *tags], [*tags, 0]].sum()
    )


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(1)
    model = LinearChainCrf(None, None, rng.normal(size=(3, 3)))
    bounds = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(size=(bounds[-1], 3)) + np.outer(
        rng.choice([0, 0, 3, 9], bounds[-1]), [1, 0, 0]
    )
    tags = model.decode(scores, bounds)
    for start, end in itertools.pairwise(bounds):
        paths = map(list, itertools.product(range(3), repeat=end - start))
        assert list(tags[start:end]) == max(
            paths, key=lambda path: path_score(model, scores[start:end], path)
        )


def test_crf_gradient_matches_brute_force():
    rng = np.random.default_rng(2)
    model = LinearChainCrf(None, None, rng.normal(size=(3, 3)))
    scores = rng.normal(size=(6, 3))
    tags = np.array([1, 2, 0, 1, 0, 2])
    bounds = np.array([0, 4, 6])
    emission_grad = np.zeros((6, 3))
    transition_grad = np.zeros((3, 3))
    for start, end in itertools.pairwise(bounds):
        paths = list(map(list, itertools.product(range(3), repeat=end - start)))
        potentials = np.exp(
            [path_score(model, scores[start:end], path) for path in paths]
        )
        for path, weight in [
            (list(tags[start:end]), 1),
            *zip(paths, -potentials / potentials.sum(), strict=True),
        ]:
            emission_grad[range(start, end), path] += weight
            np.add.at(transition_grad, ([0, *path], [*path, 0]), weight)
    actual = model.surprise(scores, tags, bounds)
    assert np.allclose(actual[0], emission_grad) and np.allclose(
        actual[1], transition_grad
    )


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        " ",
        "-",
        "+",
        "é😀",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "\n",
    ]
    fragments += ["+1 (202) 555-0143", "x.y", "79927398713", "٣"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    rows = [(i % 2500 or None, text) for i, text in enumerate(texts)]
    result = personal_data(spark, write_corpus(tmp_path, rows)).toArrow()
    expected = []
    for doc_id, text in rows:
        serialized_spans = ",".join(reference_spans(text))
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind in PATTERNS),
                sha256(serialized_spans),
            )
        )
    assert_same_rows(result.drop(["spans"]), expected)
    for digest, spans in collect_sorted_rows(result, "base_sha256", "spans"):
        assert (
            sha256(
                ",".join(
                    span for span in spans.split(",") if span.split(":")[0] in PATTERNS
                )
            )
            == digest
        )


def test_long_character_runs_are_fully_scanned_in_linear_time(spark, tagger):
    text = "a" * 400_000 + " @ " + "7" * 400_000 + " é" * 200_000 + " me@example.org"
    [spans] = documents(spark, [(1, text)]).select(detect_pii_spans(tagger)).first()
    assert [text[span.start : span.end] for span in spans if span.by_pattern] == [
        "me@example.org"
    ]


def test_tagger_detects_held_out_spans(spark, tagger, small_corpus):
    held_out_df = starter_labels(
        read_table(spark, small_corpus, "documents"), examples=600, seed=9
    )
    rows = held_out_df.select(
        "spans", detect_pii_spans(tagger).alias("found")
    ).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted = {
        (i, *span[:3])
        for i, row in enumerate(rows)
        for span in row.found
        if not span.by_pattern
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_tagger_detects_secrets_without_false_positives(spark, tagger, sample):
    spans_by_doc = dict(
        read_table(spark, sample, "documents")
        .select("doc_id", detect_pii_spans(tagger))
        .collect()
    )
    secrets_by_doc = {
        doc_id: re.finditer("AKIA[A-Z0-9]{16}|[0-9a-f]{40}", text)
        for doc_id, text in read_rows(sample)
    }
    expected = {
        (doc_id, "secret", *match.span())
        for doc_id, matches in secrets_by_doc.items()
        for match in matches
    }
    predicted = {
        (doc_id, *span[:3])
        for doc_id, spans in spans_by_doc.items()
        for span in spans
        if not span.by_pattern
    }
    assert expected and predicted == expected


def test_redacts_both_pattern_and_tagger_spans(spark, tagger):
    rows = [
        (1, "é😀 write to jo@example.org or call (202) 555-0143, in 1999."),
        (2, None),
        (3, "+1.2.3.4 555 0143"),
    ]
    redacted_df = with_conflicting_columns(documents(spark, rows)).select(
        "doc_id", redact_pii(tagger).alias("text")
    )
    assert collect_sorted_rows(redacted_df) == [
        (1, "é😀 write to <email> or call <telephone>, in 1999."),
        (2, ""),
        (3, "<phone>"),
    ]


def test_untrained_tagger_redacts_only_pattern_matches(spark):
    for labelled_rows in ([], [(None, None), ("", []), ("plain", None)]):
        untrained_tagger = train_tagger(
            spark.createDataFrame(labelled_rows, LABELLED_SCHEMA)
        )
        redacted_df = documents(spark, [(1, "078-05-1120 at 10.0.0.1")]).select(
            redact_pii(untrained_tagger)
        )
        assert collect_sorted_rows(redacted_df) == [("078-05-1120 at <ip>",)]
