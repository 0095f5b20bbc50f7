"""Count keys extracted from texts and separate the frequent keys, which are broadcast, from the long tail."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.arrays import from_bytes, group_start_mask
from fleetloom.llm.texts import TextSpans, Texts, iter_text_blocks
from fleetloom.operators.skew import MAX_BROADCAST_ROWS

KeyIndex = tuple[pa.Array, np.ndarray, np.ndarray]

_MAX_BUFFER_BYTES = 16 << 20
_MAX_FREQUENT_KEY_LENGTH = 32
_BINS_PER_DOUBLING = 16


def _count_keys(keys: pa.Array) -> pa.Table:
    """Count occurrences per key using the fastest method for the type: sorting for integers, hashing for strings."""
    if pa.types.is_integer(keys.type):
        return pa.table(
            list(np.unique(keys.to_numpy(), return_counts=True)), ["key", "count"]
        )
    return pa.table(pc.value_counts(keys).flatten(), ["key", "count"])


def _merged(partial_counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(partial_counts)
    if pa.types.is_integer(combined["key"].type):
        keys, counts = (column.to_numpy() for column in combined.columns)
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(group_start_mask(keys[order]))
        return pa.table(
            {
                "key": keys[order[group_starts]],
                "count": np.add.reduceat(counts[order], group_starts),
            }
        )
    totals = combined.group_by("key", use_threads=False).aggregate([("count", "sum")])
    return totals.select(["key", "count_sum"]).rename_columns(["key", "count"])


def _count_keys_in_batches(
    batches: Iterable[pa.RecordBatch], keys_of: Callable[[Texts], pa.Array]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for _, texts in iter_text_blocks(batches):
        buffer.append(_count_keys(keys_of(texts)))
        if sum(counts.nbytes for counts in buffer) > _MAX_BUFFER_BYTES:
            buffer = [_merged(buffer)]
            if 4 * buffer[0].nbytes > 3 * _MAX_BUFFER_BYTES:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merged(buffer).to_batches()


def compute_partial_counts(
    documents_df: DataFrame, keys_of: Callable[[Texts], pa.Array], key_type: str
) -> DataFrame:
    """Compute a map-side partial `count` per `key`, flushing as needed to bound each task's memory."""
    return documents_df.select("text").mapInArrow(
        partial(_count_keys_in_batches, keys_of=keys_of), f"key {key_type}, count long"
    )


def sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def build_key_index(keys: pa.Array) -> KeyIndex:
    """Index distinct strings as broadcastable arrays: keys, hashes and a linear-probing hash table of positions."""
    data, offsets = from_bytes(keys.cast(pa.binary()), np.uint8)
    hashes = TextSpans(
        data, offsets[:-1], offsets[1:], np.array([0, len(keys)])
    ).hashes()
    hash_table = np.full(4 << len(keys).bit_length(), -1, np.int32)
    pending = np.arange(len(keys))
    slots = hashes.view(np.int64) & (len(hash_table) - 1)
    while len(pending):
        is_free = hash_table[slots] < 0
        hash_table[slots[is_free]] = pending[is_free]
        has_collision = hash_table[slots] != pending
        pending = pending[has_collision]
        slots = (slots[has_collision] + 1) & (len(hash_table) - 1)
    return keys, np.append(hashes, np.uint64(0)), hash_table


def find_key_positions(words: TextSpans, index: KeyIndex) -> np.ndarray:
    """Return each word's position in the indexed keys, or -1 if absent. Hash matches are verified byte for byte."""
    (keys, key_hashes, hash_table), hashes, strings = (
        index,
        words.hashes(),
        words.strings(),
    )
    slots = hashes.view(np.int64) & (len(hash_table) - 1)
    positions = hash_table[slots]
    pending = np.flatnonzero((positions >= 0) & (key_hashes[positions] != hashes))
    while len(pending):
        slots[pending] = (slots[pending] + 1) & (len(hash_table) - 1)
        positions[pending] = candidates = hash_table[slots[pending]]
        pending = pending[
            (candidates >= 0) & (key_hashes[candidates] != hashes[pending])
        ]
    collisions = np.flatnonzero(
        pc.not_equal(
            strings, keys.take(pa.array(positions, mask=positions < 0))
        ).fill_null(False)
    )
    if len(collisions):
        positions[collisions] = pc.index_in(strings.take(collisions), keys).fill_null(
            -1
        )
    return positions


def is_frequent_key(counts_df: DataFrame, key_col: str = "key") -> Column:
    """Build a predicate selecting the string keys with the highest `count` that fit within the broadcast limit.

    Both the number and the length of selected keys are capped. With a limit of N keys, any unselected
    key within the length cap accounts for at most roughly 1/N of all occurrences.
    """
    is_short = F.octet_length(key_col) <= _MAX_FREQUENT_KEY_LENGTH
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    histogram = (
        counts_df.filter(is_short)
        .groupBy(count_bin)
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    remaining_capacity = MAX_BROADCAST_ROWS.of(counts_df.sparkSession)
    condition = F.lit(False)
    for _, min_count, n_keys in sorted(histogram, reverse=True):
        remaining_capacity -= n_keys
        if remaining_capacity < 0:
            break
        condition = is_short & (F.col("count") >= min_count)
    return condition
