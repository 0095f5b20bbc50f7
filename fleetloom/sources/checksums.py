"""Content checksums for detecting changes in delivered files."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetloom.session import pickle_module_by_value
from fleetloom.storage.files import FileInfo, Folder

pickle_module_by_value(__name__)

_RANGE_BYTES = 32 << 20


def _hash_ranges(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = FileSystem.from_uri(row["address"])
        try:
            with file_system.open_input_file(path) as file:
                digest = hashlib.sha256(
                    file.read_at(min(_RANGE_BYTES, file.size()), row["offset"])
                ).hexdigest()
        except OSError:
            # Defer the error to the landing step, which reports it without blocking other files.
            digest = "unreadable"
        yield pyarrow.record_batch(
            {
                "name": [row["name"]],
                "digest": [f"{row['part']} {row['offset']} {digest}"],
            }
        )


def compute_content_checksums(
    spark: SparkSession, deliveries: Mapping[str, Sequence[FileInfo]]
) -> dict[str, str]:
    """Return a content checksum for each delivery.

    Uses the store's ETags if every file in the delivery has one. Otherwise, Spark tasks hash fixed-size byte ranges.
    """
    etag_checksums = {
        name: hashlib.sha256(" ".join(file.etag for file in files).encode()).hexdigest()
        for name, files in deliveries.items()
        if all(file.etag for file in files)
    }
    files_to_hash = [
        {
            "name": name,
            "part": part,
            "address": Folder(spark, file.path).arrow_address(),
            "size": file.size,
        }
        for name in deliveries.keys() - etag_checksums.keys()
        for part, file in enumerate(deliveries[name])
    ]
    if not files_to_hash:
        return etag_checksums
    files_df = spark.createDataFrame(pyarrow.Table.from_pylist(files_to_hash))
    ranges_df = files_df.withColumn(
        "offset", F.expr(f"explode(sequence(0, size, {_RANGE_BYTES}))")
    )
    num_partitions = 1 + sum(file["size"] for file in files_to_hash) // (
        4 * _RANGE_BYTES
    )
    digests_df = ranges_df.repartition(num_partitions).mapInArrow(
        _hash_ranges, "name string, digest string"
    )
    checksum = F.sum(F.xxhash64("digest").cast("decimal(20,0)")).cast("string")
    return etag_checksums | dict(digests_df.groupBy("name").agg(checksum).collect())
