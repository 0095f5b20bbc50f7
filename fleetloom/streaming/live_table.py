"""Result tables that are incrementally updated by a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetloom.operators.keyed import last_per_key
from fleetloom.storage.increments import append_idempotently, is_replayed_batch
from fleetloom.storage.tables import VERSION_COLUMN, MergeFunction, Table
from fleetloom.streaming.runner import StreamRun


def keep_latest_version(key_cols: Sequence[str]) -> MergeFunction:
    """Return a merge function for upserts that keeps the most recently written row per key."""
    return lambda df: last_per_key(df, key_cols, [VERSION_COLUMN])


class LiveTable:
    """A merge-on-read table that a stream updates with either partial aggregates or upserts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold: MergeFunction,
        partition_by: Sequence[str] = (),
    ):
        self.table = Table(spark, folder, partition_by, fold=fold)

    def current(self) -> DataFrame:
        return self.table.read()

    def add_partial_results(
        self, partials_df: DataFrame, stream: StreamRun
    ) -> StreamingQuery:
        """Apply the merge function to each batch independently and append the result. The query is stateless."""

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            append_idempotently(self.table, batch_id, lambda: self.table.fold(batch_df))

        return stream.for_each_batch(partials_df, write_batch)

    def upsert_updates(
        self, aggregated_df: DataFrame, stream: StreamRun
    ) -> StreamingQuery:
        """Upsert the rows of a streaming aggregation that changed in each batch."""

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            if is_replayed_batch(self.table, batch_id):
                # Spark only commits a batch's state when its rows are computed, so force evaluation on replay.
                batch_df.write.format("noop").mode("append").save()
            append_idempotently(self.table, batch_id, lambda: batch_df)

        return stream.for_each_batch(aggregated_df, write_batch, mode="update")
