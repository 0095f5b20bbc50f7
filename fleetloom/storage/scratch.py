"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fleetloom.session import is_local_mode
from fleetloom.storage.files import ScratchFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    """Return the fallback root for local sessions with no checkpoint folder. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="fleetloom-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise ValueError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(_get_local_temp_root().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique folder path in shared scratch space."""
    folder = ScratchFolder(spark, _get_shared_root(spark))
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block to limit storage use in long-running jobs."""
    scoped_folders: list[ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch space and read it back so it is computed only once.

    Besides truncating the lineage, the Parquet copy gives Spark accurate size statistics, so later joins
    broadcast it only if it is actually under `spark.sql.autoBroadcastJoinThreshold`.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
