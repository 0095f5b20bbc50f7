"""Tests for the byte-level text helpers against pure Python equivalents."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetloom.llm.arrays import hash_ngrams
from fleetloom.llm.texts import TextSpans, Texts, iter_text_blocks
from fleetloom.llm.vocabulary import build_key_index, find_key_positions
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, lowered, split_words

TEXTS = st.lists(
    st.none()
    | st.text("aAZ[é \t\n\x00\x0b\x1c ", max_size=30)
    | st.sampled_from(EDGE_CASE_TEXTS)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_match_reference_split(texts):
    words = Texts.of(pa.array(texts, pa.string())).lowered().words()
    strings = words.strings().to_pylist()
    words_by_text = [
        strings[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert words_by_text == [split_words(lowered(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(strings, hashes, strict=True)))
        == len(set(strings))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from("ab"), max_size=200), st.integers(1, 60))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(words, ngram_size):
    hashes = hash_ngrams(
        Texts.of(pa.array([" ".join(words)])).words().hashes(), ngram_size
    ).tolist()
    ngrams = [tuple(words[start : start + ngram_size]) for start in range(len(words))]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_blocks_do_not_split_or_drop_texts():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS})
    blocks = [
        texts
        for _, texts in iter_text_blocks(
            [batch[:0], batch[:3], batch[3:]], block_bytes=20
        )
    ]
    actual = [
        texts.bytes_of(row).decode()
        for texts in blocks
        for row in np.arange(len(texts))
    ]
    assert len(blocks) > 4 and actual == [text or "" for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "kept_bits", [2**64 - 1, 3], ids=["distinct hashes", "colliding hashes"]
)
def test_key_lookup_matches_words_by_bytes(kept_bits):
    text = TextGenerator(0).text(3000)
    original_hashes = TextSpans.hashes
    keys = sorted(set(text.split()))[::2]
    with patch.object(
        TextSpans, "hashes", lambda spans: original_hashes(spans) & kept_bits
    ):
        positions = find_key_positions(
            Texts.of(pa.array([text])).words(), build_key_index(pa.array(keys))
        )
    assert positions.tolist() == [
        keys.index(word) if word in keys else -1 for word in text.split()
    ]
