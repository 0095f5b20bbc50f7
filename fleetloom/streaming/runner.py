"""Helpers for starting streaming queries and awaiting their termination."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetloom.storage.files import Folder
from fleetloom.storage.scratch import scratch_scope

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    Without an interval (such as `10 seconds`), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def stage(self, name: str) -> "StreamRun":
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and a globally unique batch ID that is stable across replays."""
        checkpoint_folder = Folder(stream_df.sparkSession, self.checkpoint)

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new checkpoint, so prefix them with the checkpoint's unique query ID.
            write_batch(
                batch_df,
                f"{json.loads(checkpoint_folder.read_text('metadata'))['id']}/{batch_number}",
            )

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for any query to terminate, stop the others, and raise its error if it failed."""
    try:
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
