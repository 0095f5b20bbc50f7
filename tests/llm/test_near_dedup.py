"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetloom.llm.minhash import MinHash, drop_near_duplicates, mark_near_duplicates
from fleetloom.llm.queries import near_copies
from fleetloom.llm.set_links import cluster_similar_sets
from fleetloom.llm.texts import Texts
from tests.llm.corpora import reference_components, run_reference_query, documents
from tests.support import assert_same_rows, collect_sorted_rows


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_signature_values_are_minima_under_shifted_permutations():
    minhash = MinHash(universe_bits=8)
    shingles, bounds = minhash.shingles(Texts.of(pa.array([make_number_text(0, 12)])))
    shingle_signatures = minhash.signatures(shingles, np.arange(len(shingles) + 1))
    assert (minhash.signatures(shingles, bounds) == shingle_signatures.min(0)).all()
    successors = {
        pair
        for values in shingle_signatures.tolist()
        for pair in zip(values, values[1:], strict=False)
    }
    assert len(successors) == len(dict(successors)) and all(
        len(set(values)) == 128 for values in shingle_signatures.tolist()
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash()
    bases = range(0, 400_000, 10_000)
    texts = [
        make_number_text(base + shift, base + shift + 3504)
        for base in bases
        for shift in (0, 500)
    ]
    signatures = minhash.signatures(*minhash.shingles(Texts.of(pa.array(texts))))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.02)
    assert (signatures[::2] == signatures[1::2]).reshape(-1, 4).all(
        1
    ).mean() == pytest.approx(0.75**4, abs=0.04)


def test_components_match_reference_on_edge_cases(
    odd_documents, odd_corpus, either_scale
):
    assert_same_rows(
        mark_near_duplicates(odd_documents),
        run_reference_query("near_copies", odd_corpus),
    )


def test_components_match_reference_on_sample(spark, sample):
    assert_same_rows(
        near_copies(spark, sample), run_reference_query("near_copies", sample)
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = [
        (1, make_number_text(0, 104)),
        (2, make_number_text(0, 79)),
        (3, make_number_text(500, 604)),
        (4, make_number_text(500, 578)),
    ]
    assert collect_sorted_rows(
        mark_near_duplicates(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        (1, 100, 1),
        (2, 75, 1),
        (3, 100, 3),
        (4, 74, 4),
    ]


def test_finds_all_links_in_large_bucket_of_mostly_dissimilar_sets(spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(14), rng.randint(4, 9))) for _ in range(150)]
    df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "node long, elements array<long>"
    )
    components = dict(
        collect_sorted_rows(
            cluster_similar_sets(
                df.selectExpr("node", "0L AS bucket"), lambda nodes: df, 75
            )
        )
    )
    min_ids = [
        min(other for other in components if components[other] == components[node])
        for node in range(len(sets))
    ]
    assert (
        min_ids == reference_components(range(len(sets)), sets, 75)
        and 20 < len(set(min_ids)) < 130
    )


def test_keeps_one_unmodified_row_per_component(odd_documents, odd_corpus):
    deduplicated = drop_near_duplicates(odd_documents)
    reference_rows = collect_sorted_rows(
        run_reference_query("near_copies", odd_corpus), "doc_id", "n_shingles", "kept"
    )
    empty_doc_ids = [
        doc_id for doc_id, n_shingles, _ in reference_rows if not n_shingles
    ]
    representatives = {
        (doc_id, n_shingles)
        for doc_id, n_shingles, is_kept in reference_rows
        if is_kept and n_shingles
    }
    rows = collect_sorted_rows(deduplicated)
    assert deduplicated.columns == odd_documents.columns and set(rows) <= set(
        collect_sorted_rows(odd_documents)
    )
    assert Counter(row[0] for row in rows) == Counter(
        empty_doc_ids + [doc_id for doc_id, _ in representatives]
    )
