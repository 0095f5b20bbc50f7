"""Byte-level BPE encoding for a corpus. All ids come from the tokenizer; frequent words are encoded once and cached."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetloom.llm.arrays import to_binary_array, lengths_to_offsets, from_bytes
from fleetloom.llm.corpus import materialize_to_scratch
from fleetloom.llm.texts import TextSpans, Texts, is_letter, is_space
from fleetloom.llm.tokenizer import load_tokenizer, encode_text
from fleetloom.llm.vocabulary import (
    is_frequent_key,
    build_key_index,
    compute_partial_counts,
    find_key_positions,
    sum_counts,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = np.array([0x80, 0x81, 0x9A, 0xC2], np.uint8)
_CHUNKS_PER_PIECE = 128


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets that no token can span: whitespace after a word, or non-letter ASCII after a letter.

    The pipe character is excluded so that special tokens such as <|endoftext|> are not split.
    """
    previous, current = data[:-1], data[1:]
    is_split = is_space(current) & (previous > ord(" "))
    after_multibyte = np.flatnonzero(is_split & (previous >= 0x80))
    is_split[after_multibyte] = ~np.isin(
        data[after_multibyte - 1], _MULTIBYTE_SPACE_BYTES
    )
    is_split |= (
        is_letter(previous)
        & ~is_letter(current)
        & (current < 0x80)
        & (current != ord("|"))
    )
    return np.concatenate([[True], is_split, [True]])


def _split_into_chunks(texts: Texts) -> TextSpans:
    is_split = _find_safe_splits(texts.data)
    is_split[texts.bounds] = is_split[texts.bounds[1:] - 1] = True
    splits = np.flatnonzero(is_split)
    newlines = np.searchsorted(splits, texts.bounds[1:] - 1)
    return texts.spans(
        np.delete(splits[:-1], newlines), np.delete(splits[1:], newlines)
    )


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    config = json.loads(tokenizer.to_str())
    pre_tok = config["pre_tokenizer"] or {}
    has_standard_split = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok["use_regex"]
        and not pre_tok["add_prefix_space"]
    )
    added = config["added_tokens"]
    n_chunks = len(
        _split_into_chunks(
            Texts.of(pa.array([token["content"] for token in added], pa.string()))
        ).starts
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in added
    )
    if (
        config["normalizer"]
        or not has_standard_split
        or is_context_sensitive
        or n_chunks != len(added)
    ):
        raise ValueError(
            "a byte-level BPE tokenizer with the usual split pattern and no normaliser is needed"
        )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token id."""
    lengths = {idx: len(token) for token, idx in tokenizer.get_vocab().items()}
    lengths |= {
        idx: len(token.content.encode())
        for idx, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


@dataclass(frozen=True)
class _ChunkEncoder:
    tokenizer: Broadcast
    token_bytes: np.ndarray

    def encode(self, chunks: pa.Array) -> pa.BinaryArray:
        """Return each chunk's token ids. Chunks that the tokenizer would split anyway are batched into one call."""
        data, offsets = from_bytes(chunks.cast(pa.binary()), np.uint8)
        is_split = ~_find_safe_splits(data)[offsets]
        is_split[::_CHUNKS_PER_PIECE] = is_split[-1] = True
        pieces = to_binary_array(data, offsets[is_split]).view(pa.string()).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(
                encode_text(self.tokenizer.value, piece) for piece in pieces
            ),
            np.int32,
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def encode_keys(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "ids": self.encode(batch["key"])}
            )


@dataclass(frozen=True)
class ByteBpeEncoder:
    """Encodes texts exactly as the tokenizer does, using a broadcast cache of ids for the most frequent chunks."""

    _encoder: _ChunkEncoder
    _common: Broadcast

    @property
    def vocabulary_size(self) -> int:
        return len(self._encoder.token_bytes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the per-text offsets."""
        index, cached_ids = self._common.value
        chunks = _split_into_chunks(texts)
        positions = find_key_positions(chunks, index)
        is_miss = positions < 0
        misses = chunks.strings(is_miss).dictionary_encode()
        positions[is_miss] = len(cached_ids) + misses.indices.to_numpy()
        all_ids = pa.concat_arrays(
            [cached_ids, self._encoder.encode(misses.dictionary)]
        )
        ids, offsets = from_bytes(all_ids.take(positions), np.int32)
        return ids, offsets[chunks.bounds]


def build_corpus_encoder(documents: DataFrame, tokenizer_file: str) -> ByteBpeEncoder:
    """Build an encoder that caches the frequent chunks of `documents`. It also encodes any other text correctly."""
    tokenizer = load_tokenizer(tokenizer_file)
    broadcast = documents.sparkSession.sparkContext.broadcast
    _validate_tokenizer(tokenizer)
    encoder = _ChunkEncoder(broadcast(tokenizer), _get_token_byte_lengths(tokenizer))
    repeated_df = compute_partial_counts(
        documents, lambda texts: _split_into_chunks(texts).strings(), "string"
    ).filter("count > 1")
    counts_df = materialize_to_scratch(sum_counts(repeated_df))
    cache = (
        counts_df.filter(is_frequent_key(counts_df))
        .mapInArrow(encoder.encode_keys, "key string, ids binary")
        .toArrow()
    )
    return ByteBpeEncoder(
        encoder,
        broadcast(
            (
                build_key_index(cache["key"].combine_chunks()),
                cache["ids"].combine_chunks(),
            )
        ),
    )
