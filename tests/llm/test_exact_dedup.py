"""Test exact deduplication: compare the trie with dictionary counts, and the operator with the reference SQL."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from fleetloom.llm.queries import exact_copies
from fleetloom.llm.trie import TrieEntry, DedupTrie
from tests.llm.corpora import run_reference_query
from tests.support import assert_same_rows, collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=6).map(str.encode), max_size=80),
    st.sampled_from([1, 1500, 10**6]),
)
def test_trie_retains_or_spills_all_duplicates_of_a_key(keys, budget_bytes):
    trie = DedupTrie(budget_bytes)
    spilled = [
        entry
        for rank, key in enumerate(keys)
        for entry in trie.insert(TrieEntry(key, rank, 1))
    ]
    retained = list(trie.entries())
    assert all(
        entry == (entry.key, keys.index(entry.key), keys.count(entry.key))
        for entry in retained
    )
    assert Counter(
        entry.key for entry in retained + spilled for _ in range(entry.copies)
    ) == Counter(keys)
    assert bool(retained) == bool(keys) and len(retained) <= max(1, budget_bytes // 400)


def test_deep_trie_does_not_hit_recursion_limit():
    trie = DedupTrie(10**8)
    for length in range(1500):
        trie.insert(TrieEntry(b"a" * length, length, 1))
    assert len(list(trie.entries())) == 1500


def test_exact_duplicates_match_reference_on_edge_cases(
    odd_documents, odd_corpus, either_scale
):
    assert_same_rows(
        mark_exact_duplicates(odd_documents, keep="largest"),
        run_reference_query("exact_copies", odd_corpus),
    )


def test_exact_duplicates_match_reference_on_sample(spark, sample):
    assert_same_rows(
        exact_copies(spark, sample), run_reference_query("exact_copies", sample)
    )


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_keeps_one_unmodified_row_per_text(odd_documents, odd_rows, keep, pick):
    deduplicated = drop_exact_duplicates(odd_documents, keep)
    texts = {text or "" for _, text in odd_rows}
    ids_by_text = {
        text: [
            i for i, row_text in odd_rows if (row_text or "") == text and i is not None
        ]
        for text in texts
    }
    rows = collect_sorted_rows(deduplicated)
    assert deduplicated.columns == odd_documents.columns and set(rows) <= set(
        collect_sorted_rows(odd_documents)
    )
    assert Counter((i, text or "") for i, text, *_ in rows) == Counter(
        (pick(ids_by_text[t], default=None), t) for t in texts
    )
