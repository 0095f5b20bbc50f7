"""Flat byte buffers for splitting and hashing blocks of texts without allocating a Python object per word."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_bytes,
    group_start_mask,
    hash_pairs,
    find_true_runs,
)

BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_VECTORIZED_HASH_BYTES = 64


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


@dataclass(frozen=True)
class TextSpans:
    """Byte spans of a block's `data` in ascending order. Text i has the spans at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = hash_pairs(
            lengths.astype(np.uint64),
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_chunks = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = hash_pairs(hashes[pending], next_chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return hashes

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.StringArray:
        offsets = np.append(
            np.column_stack([self.starts[selection], self.ends[selection]]),
            len(self.data),
        )
        spans_and_gaps = to_binary_array(self.data, offsets)
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2)).view(
            pa.string()
        )


@dataclass(frozen=True)
class Texts:
    """A block of UTF-8 texts. Each is newline-terminated so that words never cross text boundaries."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(
            strings.cast(pa.string()).fill_null(""), "", "\n"
        )
        return cls(*from_bytes(terminated, np.uint8))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def bytes_of(self, row_id: int) -> bytes:
        return self.data[self.bounds[row_id] : self.bounds[row_id + 1] - 1].tobytes()

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(
            self.data | (is_upper.view(np.uint8) * np.uint8(0x20)), self.bounds
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> TextSpans:
        return TextSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> TextSpans:
        return self.spans(*find_true_runs(~is_space(self.data)))


def block_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows into consecutive (offset, length) blocks, each smaller than `limit` excluding its last row."""
    block_starts = np.flatnonzero(
        group_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return list(
        zip(
            block_starts.tolist(),
            np.diff(block_starts, append=len(sizes)).tolist(),
            strict=True,
        )
    )


def _get_text_block_ranges(
    strings: pa.Array, block_bytes: int
) -> list[tuple[int, int]]:
    return block_ranges(
        pc.binary_length(strings).fill_null(0).to_numpy() + 1, block_bytes
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into blocks of whole rows, and yield each block with its `text` column as `Texts`."""
    for batch in batches:
        for offset, length in _get_text_block_ranges(batch["text"], block_bytes):
            block = batch.slice(offset, length)
            yield block, Texts.of(block["text"])


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    text: Column | str,
    return_type: str,
    *other_cols: Column | str
) -> Column:
    """Apply `kernel` as an Arrow UDF that returns one value per text.

    The kernel receives a block of `Texts` and the corresponding rows of `other_cols`.
    """

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        results = []
        for block_range in _get_text_block_ranges(columns[0], BLOCK_BYTES) or [(0, 0)]:
            strings, *other_arrays = (column.slice(*block_range) for column in columns)
            results.append(kernel(Texts.of(strings), *other_arrays))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_blocks, return_type)(text, *other_cols)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
