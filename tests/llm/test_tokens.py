"""Tests for token IDs against full-text tokenizer output, and round-trip tests for the shard format."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetloom.llm.byte_bpe import build_corpus_encoder
from fleetloom.llm.elias_fano import EliasFano
from fleetloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    bpe_round_trip,
    token_file_index,
)
from fleetloom.llm.texts import Texts
from fleetloom.llm.token_files import TokenShard, read_token_files, write_token_files
from fleetloom.llm.tokenizer import get_tokenizer_path
from fleetloom.llm.word_bpe import decode_token_ids, encode_texts
from tests.llm.corpora import documents, sha256, read_rows
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0    　.,'!#|\x00s7éß…",
    "'ll",
    "ab",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def by_bytes():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def by_words():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(spark):
    return build_corpus_encoder(
        documents(spark, [(1, "ab ab ab. s.")]), get_tokenizer_path(BYTE_TOKENIZER_FILE)
    )


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(base_values, repeats, data):
    values = sorted(base_values * repeats)
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < 2.2 + np.log2(
        offsets[-1] / len(offsets)
    )
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of(offsets[::-1])


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_chunking_preserves_token_ids(encoder, by_bytes, texts):
    all_ids, bounds = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    assert [ids.tolist() for ids in np.split(all_ids, bounds[1:])[:-1]] == [
        encode_text(by_bytes, text) for text in texts
    ]


def test_shards_round_trip_edge_case_rows_in_order(
    spark, odd_documents, odd_rows, by_bytes, tmp_path, either_scale
):
    shard_dir = str(tmp_path / "token shards")
    write_token_files(
        odd_documents,
        shard_dir,
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=70_000,
        shard_tokens=2000,
    )
    actual = sorted(
        collect_sorted_rows(
            read_token_files(spark, shard_dir),
            "start",
            "doc_id",
            "n_tokens",
            "id_bytes",
        )
    )
    starts, doc_ids, lengths, packed_ids = zip(*actual, strict=True)
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    expected = Counter(
        (doc_id, pack_token_ids([*encode_text(by_bytes, text), 70_000]))
        for doc_id, text in odd_rows
    )
    assert Counter(zip(doc_ids, packed_ids, strict=True)) == expected

    first_shard, *other_shards = sorted(Path(shard_dir).glob("*.tokens"))
    with pa.OSFile(str(first_shard)) as file:
        assert (
            other_shards and pack_token_ids(TokenShard(file).ids(1, 2)) == packed_ids[1]
        )
    # Simulate a partial file left by a task that failed mid-write.
    Path(f"{first_shard}.lost.tokens").write_bytes(first_shard.read_bytes()[:50])
    assert read_token_files(spark, shard_dir).count() == len(odd_rows)
    with pytest.raises(FileExistsError):
        write_token_files(
            odd_documents, shard_dir, get_tokenizer_path(BYTE_TOKENIZER_FILE), end_id=0
        )


def test_token_file_index_matches_tokenizer_on_sample(spark, small_corpus, by_bytes):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(small_corpus)):
        ids = [*encode_text(by_bytes, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(token_file_index(spark, small_corpus), expected)


def test_word_lookup_matches_full_text_encoding_and_decoding(
    odd_documents, odd_rows, by_words, either_scale
):
    encoded_df = encode_texts(odd_documents, get_tokenizer_path(WORD_TOKENIZER_FILE))
    tokenized_rows = [
        (doc_id, encode_text(by_words, text)) for doc_id, text in odd_rows
    ]
    expected = [
        (doc_id, pack_token_ids(ids), by_words.decode(ids, skip_special_tokens=False))
        for doc_id, ids in tokenized_rows
    ]
    assert_same_rows(
        encoded_df.select(
            "*", decode_token_ids("id_bytes", get_tokenizer_path(WORD_TOKENIZER_FILE))
        ),
        expected,
    )


def test_bpe_round_trip_matches_tokenizer_on_sample(spark, sample, by_words):
    tokenized_rows = [
        (doc_id, encode_text(by_words, text)) for doc_id, text in read_rows(sample)
    ]
    expected = [
        (i, len(ids), sha256(pack_token_ids(ids)), sha256(by_words.decode(ids, False)))
        for i, ids in tokenized_rows
    ]
    assert_same_rows(bpe_round_trip(spark, sample), expected)


def test_encodes_when_common_word_count_exceeds_uint16(spark, by_words):
    rows = [(step, " ".join(map(str, range(0, 70_000, step)))) for step in (1, 7)] + [
        (9, None)
    ]
    expected = [
        (doc_id, pack_token_ids(encode_text(by_words, text))) for doc_id, text in rows
    ]
    assert_same_rows(
        encode_texts(documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER_FILE)),
        expected,
    )


def test_decoding_skips_unknown_ids_and_keeps_special_tokens(spark, by_words):
    df = spark.createDataFrame(
        [(1, None), (2, b""), (None, pack_token_ids([320, 99_999, 49_407]))],
        "row int, ids binary",
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, by_words.decode([320, 99_999, 49_407], skip_special_tokens=False)),
    ]
    assert_same_rows(
        df.select(
            "row", decode_token_ids("ids", get_tokenizer_path(WORD_TOKENIZER_FILE))
        ),
        expected,
    )


def test_rejects_incompatible_tokenizer(odd_documents):
    with pytest.raises(ValueError, match="drops white space"):
        encode_texts(odd_documents, get_tokenizer_path(BYTE_TOKENIZER_FILE))
    with pytest.raises(ValueError, match="byte-level"):
        build_corpus_encoder(odd_documents, get_tokenizer_path(WORD_TOKENIZER_FILE))
