"""NumPy helpers for ragged arrays, stored as a flat array of values plus `offsets` that delimit each row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 multipliers.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_ids_to_offsets(row_ids: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert per-element row ids, which must be in ascending order, to offsets."""
    return np.searchsorted(row_ids, np.arange(n_rows + 1))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row independently, so the result is unaffected by neighbouring rows."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Mark the first element and each element that differs from the previous one in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the elements of each row into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def from_bytes(rows: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into flat values and offsets. Null rows are treated as empty."""
    rows = rows.fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(rows).to_numpy())
    start = (
        np.frombuffer(rows.buffers()[1], np.int32)[rows.offset] if offsets[-1] else 0
    )
    values = np.frombuffer(rows.buffers()[2] or b"", np.uint8)[
        start : start + offsets[-1]
    ].view(dtype)
    return values, offsets // values.itemsize


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    row_ids = offsets_to_row_ids(offsets)
    is_first = group_start_mask(row_ids, values)
    return values[is_first], row_ids_to_offsets(row_ids[is_first], len(offsets) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return mix64(first * _GOLDEN + second)


def hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slots in a hash table of 2**bits entries."""
    return ((hashes * _GOLDEN) >> (64 - bits)).view(np.int64)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position in about log2(n) passes. The input is zero-padded at the end."""
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    ngrams, width = padded, 1
    for digit in f"{n:b}"[1:]:
        ngrams = hash_pairs(ngrams[:-width], ngrams[width:])
        width = 2 * width
        if digit == "1":
            ngrams = hash_pairs(ngrams[:-1], padded[width:])
            width = width + 1
    return ngrams[: len(hashes)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
