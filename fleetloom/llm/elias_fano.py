"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of all values are bit-packed. Value i sets bit `(value >> low_bits) + i` of a second bit vector,
so decoding it means selecting that vector's i-th set bit. A directory stores the 32-bit position of every
256th set bit, which costs an eighth of a bit per value and limits each search to one block.
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ONES_PER_BLOCK = 256


def _bits(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(data[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    directory: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned integers sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must be in ascending order")
        low_bits = (
            max((int(values[-1]) // len(values)).bit_length() - 1, 0)
            if len(values)
            else 0
        )
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(
            np.uint8
        ) & 1
        set_bits = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits.max(initial=0) + 1, bool)
        highs[set_bits] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (lows, highs))
        return cls(
            len(values), low_bits, set_bits[::_ONES_PER_BLOCK].astype("<u4"), *packed
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_bits, n_blocks = struct.unpack_from(_HEADER_FORMAT, data)
        directory = np.frombuffer(data, "<u4", n_blocks, _HEADER_BYTES)
        payload = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + directory.nbytes)
        return cls(
            count,
            low_bits,
            directory,
            *np.split(payload, [(count * low_bits + 7) // 8]),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_bits, len(self.directory)
        )
        return (
            header
            + self.directory.tobytes()
            + self.lows.tobytes()
            + self.highs.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values from index `start` to `stop` (exclusive), decoding only the blocks that contain them."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is not within {self.count} numbers")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_block, offset_in_block = divmod(start, _ONES_PER_BLOCK)
        stop_block = (stop - 1) // _ONES_PER_BLOCK + 1
        start_bit = int(self.directory[start_block])
        stop_bit = (
            int(self.directory[stop_block])
            if stop_block < len(self.directory)
            else 8 * len(self.highs)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_bits(self.highs, start_bit, stop_bit))[offset_in_block:][
                : stop - start
            ]
        )
        highs = (set_bits - np.arange(start, stop)).astype(np.uint64)
        lows = _bits(self.lows, start * self.low_bits, stop * self.low_bits).reshape(
            stop - start, self.low_bits
        )
        return (highs << self.low_bits) | (
            lows << np.arange(self.low_bits, dtype=np.uint64)
        ).sum(1, np.uint64)
