"""Exact counts of the bits that follow each context, computed from a table of distinct windows.

A window is an integer whose most significant byte is the prediction target and whose lower bytes are its
context, most recent first. The alphabet size bounds the number of contexts of up to two bytes, so their
counts are broadcast. Longer contexts grow with the corpus and stay distributed. Windows that share one also
share their three most recent context bytes, so bucketing by those bytes lets each task count it locally.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.vocabulary import sum_counts
from fleetloom.session import Limit

WINDOWS_PER_BUCKET = Limit("spark.fleetloom.llm.bucketWindows", 100_000)

_SHORT_ORDERS = 3
_ORDER_OFFSETS = arrays.lengths_to_offsets(256 ** np.arange(_SHORT_ORDERS))
_NUM_BRANCHES = 9
_ROWS_PER_BATCH = 10_000


def extract_bits_and_nodes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the target byte's eight bits and, for each, a node id from 1 to 255 that encodes the preceding bits."""
    with_sentinel = (windows >> 56).astype(np.int64)[:, None] | 256
    return (with_sentinel >> np.arange(7, -1, -1)) & 1, with_sentinel >> np.arange(
        8, 0, -1
    )


def _extract_context(windows: np.ndarray, order: int) -> np.ndarray:
    return windows << 8 >> 8 >> 8 * (7 - order)


def _short_context_index(windows: np.ndarray, order: int) -> np.ndarray:
    return _ORDER_OFFSETS[order] + _extract_context(windows, order).view(np.int64)


def _count_branches(
    windows: np.ndarray, counts: np.ndarray, is_wanted: np.ndarray, order: int
) -> np.ndarray:
    """Count the bytes after each wanted window's context by first bit differing from its target, exact matches last."""
    keys, inverse = np.unique(
        _extract_context(windows, order) << 8 | windows >> 56, return_inverse=True
    )
    totals = np.bincount(inverse, counts)
    wanted_indices = inverse[is_wanted]
    prefix_counts = np.zeros((_NUM_BRANCHES + 1, len(wanted_indices)))
    for prefix_len in range(_NUM_BRANCHES):
        prefix_ids = arrays.group_start_mask(keys >> 8 - prefix_len).cumsum()
        prefix_counts[prefix_len] = np.bincount(prefix_ids, totals)[
            prefix_ids[wanted_indices]
        ]
    return (prefix_counts[:-1] - prefix_counts[1:]).T


def _count_bucket(bucket: pa.Table, orders: range) -> pa.RecordBatch:
    keys, counts, is_wanted = (
        bucket[name].to_numpy() for name in ("key", "count", "is_wanted")
    )
    branches = np.zeros((is_wanted.sum(), _NUM_BRANCHES, len(orders)), np.float32)
    for i, order in enumerate(orders):
        branches[:, :, i] = _count_branches(
            keys.view(np.uint64), counts, is_wanted, order
        )
    packed = arrays.to_binary_array(
        branches.ravel(), np.arange(len(branches) + 1) * _NUM_BRANCHES * len(orders)
    )
    return pa.record_batch(
        {"key": keys[is_wanted], "count": counts[is_wanted], "long_counts": packed}
    )


def with_long_counts(
    windows_df: DataFrame,
    n_windows: int,
    max_order: int,
    postprocess: Callable[[pa.RecordBatch], pa.Table] = pa.table,
    output_schema: str = "key long, count long, long_counts binary",
) -> DataFrame:
    """Return `key` and `count` for each window flagged `is_wanted`, with `long_counts` computed over all windows.

    `postprocess` can transform each bucket's rows inside the same UDF, which avoids a second Python worker per task.
    """

    def process_bucket(bucket: pa.Table) -> pa.Table:
        result = postprocess(_count_bucket(bucket, range(_SHORT_ORDERS, max_order + 1)))
        return pa.Table.from_batches(result.to_batches(_ROWS_PER_BATCH), result.schema)

    n_buckets = max(
        1, math.ceil(n_windows / WINDOWS_PER_BUCKET.of(windows_df.sparkSession))
    )
    bucket_key = F.shiftright("key", 8 * (7 - _SHORT_ORDERS)).bitwiseAND(
        256**_SHORT_ORDERS - 1
    )
    by_bucket = windows_df.withColumn(
        "bucket", F.pmod(F.xxhash64(bucket_key), F.lit(n_buckets))
    ).groupBy("bucket")
    return by_bucket.applyInArrow(process_bucket, output_schema)


@dataclass(frozen=True)
class ShortCounts:
    """Counts by node and bit, with one row per short context. Unseen contexts map to row 0, which is all zeros."""

    longest: int
    rows: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, windows_df: DataFrame, max_order: int) -> "ShortCounts":
        short_key = F.col("key").bitwiseAND(-1 << 8 * (8 - _SHORT_ORDERS))
        totals = sum_counts(windows_df.withColumn("key", short_key)).toArrow()
        keys = totals["key"].to_numpy().view(np.uint64)
        counts = totals["count"].to_numpy()
        context_ids = np.stack(
            [_short_context_index(keys, order) for order in range(_SHORT_ORDERS)]
        )
        is_seen = np.bincount(context_ids.ravel(), minlength=_ORDER_OFFSETS[-1]) > 0
        rows = is_seen.cumsum() * is_seen
        level = np.zeros((is_seen.sum() + 1, 256), np.int64)
        for ids_for_order in context_ids:
            np.add.at(level, (rows[ids_for_order], (keys >> 56).view(np.int64)), counts)
        table = np.zeros((len(level), 512), np.float32)
        while (width := level.shape[1]) > 1:
            table[:, width : 2 * width], level = level, level[:, ::2] + level[:, 1::2]
        return cls(max_order, rows, table)

    def with_long(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of the observed bit and of the opposite bit, indexed by window, bit and context order."""
        windows = batch["key"].to_numpy().view(np.uint64)
        orders = range(self.longest + 1)
        bits, nodes = extract_bits_and_nodes(windows)
        rows = np.column_stack(
            [
                self.rows[_short_context_index(windows, order)]
                for order in orders[:_SHORT_ORDERS]
            ]
        )
        flat_indices = 512 * rows[:, None, :] + (2 * nodes + bits)[:, :, None]
        branches = arrays.from_bytes(batch["long_counts"], np.float32)[0]
        branches = branches.reshape(
            len(windows), _NUM_BRANCHES, len(orders[_SHORT_ORDERS:])
        )
        n_match = np.concatenate(
            [self.table.take(flat_indices), branches[:, :0:-1].cumsum(1)[:, ::-1]],
            axis=2,
        )
        return n_match, np.concatenate(
            [self.table.take(flat_indices ^ 1), branches[:, :-1]], axis=2
        )
