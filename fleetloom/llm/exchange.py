"""Packed shuffle for small numeric records, one per word of a corpus.

As individual Spark rows, the records would be many times larger than the text. Instead, all records from one
text block for one bucket are packed into a single row, with a binary column per field. If there are so many
buckets that these rows would be nearly empty, records are first shuffled to coarser bucket groups and repacked.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetloom.llm.arrays import to_binary_array, group_start_mask
from fleetloom.session import Limit

FAN_OUT = Limit("spark.fleetloom.llm.exchangeFanOut", 4096)

# Equal-length arrays keyed by field name. The `bucket` field holds each record's destination.
Records = dict[str, np.ndarray]
Fields = Mapping[str, type]
Sender = Callable[[Iterable[pa.RecordBatch]], Iterable[Records]]


def select_records(records: Records, selection: np.ndarray) -> Records:
    return {name: values[selection] for name, values in records.items()}


def _pack_records(
    records: Records, fields: Fields, buckets_per_route: int
) -> pa.RecordBatch:
    routes = records["bucket"].astype(np.int64) // buckets_per_route
    sorted_keys = np.sort(routes << 32 | np.arange(len(routes)))
    routes = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    offsets = np.append(np.flatnonzero(group_start_mask(routes)), len(order))
    columns = {
        name: to_binary_array(records[name][order].astype(dtype), offsets)
        for name, dtype in fields.items()
    }
    return pa.record_batch({"route": routes[offsets[:-1]], **columns})


def _unpack_records(packed: pa.RecordBatch | pa.Table, fields: Fields) -> Records:
    return {
        name: np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in fields.items()
    }


def _build_packed_schema(fields: Fields) -> str:
    return ", ".join(["route long", *(f"{name} binary" for name in fields)])


def _compute_hop_strides(df: DataFrame, n_buckets: int) -> list[int]:
    """Return the number of buckets per route for each shuffle hop."""
    fan_out = FAN_OUT.of(df.sparkSession)
    strides = [1]
    while strides[0] * fan_out < n_buckets:
        strides.insert(0, strides[0] * fan_out)
    return strides


class Exchange:
    """A shuffle of packed records into numbered buckets, each of which must fit in a single task's memory."""

    def __init__(self, packed: DataFrame, fields: Fields, n_buckets: int):
        def repack(
            batches: Iterable[pa.RecordBatch], stride: int
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pack_records(_unpack_records(batch, fields), fields, stride)
                for batch in batches
            )

        self._first_stride, *remaining_strides = _compute_hop_strides(packed, n_buckets)
        for stride in remaining_strides:
            shuffled = packed.hint("rebalance", "route").sortWithinPartitions("route")
            packed = shuffled.mapInArrow(
                partial(repack, stride=stride), _build_packed_schema(fields)
            )
        self._by_bucket = packed.groupBy("route")
        self._fields = fields
        self._buckets = n_buckets

    @classmethod
    def of(
        cls, df: DataFrame, map_fn: Sender, fields: Fields, n_buckets: int
    ) -> "Exchange":
        """Create an exchange from the records that `map_fn` produces for each partition of `df`."""
        pack = partial(
            _pack_records,
            fields=fields,
            buckets_per_route=_compute_hop_strides(df, n_buckets)[0],
        )
        return cls(
            df.mapInArrow(
                lambda batches: map(pack, map_fn(batches)), _build_packed_schema(fields)
            ),
            fields,
            n_buckets,
        )

    def deliver(
        self, reduce_fn: Callable[[Records], pa.Table | pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `reduce_fn` to each bucket's records and return the results as a DataFrame."""
        fields = self._fields
        return self._by_bucket.applyInArrow(
            lambda bucket: pa.table(reduce_fn(_unpack_records(bucket, fields))), schema
        )

    def forward(
        self, transform_fn: Callable[[Records], Records], fields: Fields
    ) -> "Exchange":
        """Apply `transform_fn` to each bucket's records and shuffle the results in a new exchange."""
        pack = partial(
            _pack_records, fields=fields, buckets_per_route=self._first_stride
        )
        return Exchange(
            self.deliver(
                lambda records: pack(transform_fn(records)),
                _build_packed_schema(fields),
            ),
            fields,
            self._buckets,
        )
