"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and becomes visible once a small commit file references it. Readers see
a consistent snapshot, an interrupted write has no effect, and no data is ever deleted.
A commit also holds writer metadata (`notes`), such as the files processed, so data and progress
are committed atomically. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetloom.storage.files import Folder

log = logging.getLogger(__name__)

# Identifies the write that produced a row. Later writes have greater values.
VERSION_COLUMN = "version"

# The commit log: one file per commit, named by version number.
COMMITS_FOLDER = "_commits"

# Readings are stored in several tables and versions, and zstd uses a third less space than Spark's default codec.
COMPRESSION = "zstd"

_MAX_COMPACTIONS = 2

CommitMetadata = Mapping[str, Any]
MergeFunction = Callable[[DataFrame], DataFrame]


class MissingTableError(LookupError):
    """Raised when a job reads a table that no upstream job has written."""


@dataclass(frozen=True)
class _Part:
    """The data folder of one write, with the `replace_by` values it covers and those since overwritten."""

    name: str
    holds: Sequence[str] = ()
    replaced: Sequence[str] = ()
    compactions: int = 0


@dataclass(frozen=True)
class _Commit:
    action: str = "none"
    schema: Mapping[str, Any] = field(default_factory=dict)
    parts: Sequence[_Part] = ()
    notes: CommitMetadata = field(default_factory=dict)


class Table:
    """A versioned table that supports overwrite, append and merge-on-read.

    Setting `replace_by` allows selective overwrites by values of that column. Unless the table is also
    partitioned by that column, `replace_where` is the only supported write. A table created with
    `replace_where` rejects appends, since a rerun would then duplicate a value's rows.

    Setting `fold` enables merge-on-read: updates are appended and reads merge each key's rows into one, so
    an update's cost is proportional to the change. The merge function receives the rows with their
    `version` column and must be idempotent.

    Rows are rebalanced by partition before writing to avoid small files. For tables too large for that
    shuffle, set `sort_by`: each task then only sorts its own rows so that readers can skip pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        replace_by: str | None = None,
        fold: MergeFunction | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.replace_by = replace_by
        self.fold = fold or (lambda df: df)
        self._commits = Folder(spark, f"{path}/{COMMITS_FOLDER}")
        self._version = 0
        # Versions are immutable, so reuse the last DataFrame to avoid listing its files again.
        self._last_read: dict[int, DataFrame] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        # Streams commit every few seconds, so an exponential search is far cheaper than listing the commit log.
        version, step = self._version, 1
        while step:
            if self._commits.has(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return version

    def exists(self) -> bool:
        return self.version() > 0

    def note(self, name: str, default: Any = None) -> Any:
        return self._commit().notes.get(name, default)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        version = self.version() if version is None else version
        df = self._last_read.get(version)
        if df is None:
            commit = self._commit(version)
            df = self.fold(self._scan(commit, commit.parts)).drop(VERSION_COLUMN)
            self._last_read = {version: df}
        return df

    def added_in(self, version: int) -> DataFrame:
        commit = self._commit(version)
        return self._scan(commit, commit.parts[-1:]).drop(VERSION_COLUMN)

    def left_of(self, versions: Collection[int]) -> DataFrame:
        """Return the rows written by the given versions that have not since been overwritten or compacted."""
        commit = self._commit()
        prefixes = tuple(map(_part_prefix, versions))
        parts = [part for part in commit.parts if part.name.startswith(prefixes)]
        return (
            self._scan(commit, parts).drop(VERSION_COLUMN)
            if parts
            else self.read().limit(0)
        )

    def changed_between(self, from_version: int, to_version: int) -> list[str]:
        """Return the `replace_by` values whose rows may differ between the two versions."""
        before, after = (
            {
                (part.name, value)
                for part in self._commit(version).parts
                for value in {*part.holds} - {*part.replaced}
            }
            for version in (from_version, to_version)
        )
        return sorted({value for _, value in before ^ after})

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the whole table. `df` may be derived from the table's current contents."""
        self._write("replace", self.version(), [], df, notes)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        version = self.version()
        if version and self.replace_by and self._commit(1).action == "replace_where":
            raise ValueError(
                f"{self.path} was begun with replace_where, and so takes no appended rows"
            )
        self._write("append", version, self._commit(version).parts, df, notes)

    def replace_where(
        self,
        values: Collection[str],
        df: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the rows for the given `replace_by` values with `df`, even if it is empty."""
        version, retained_parts = self.version(), []
        for part in self._commit(version).parts:
            replaced = {*part.replaced, *values}.intersection(part.holds)
            if len(replaced) < len(part.holds):
                retained_parts.append(replace(part, replaced=sorted(replaced)))
        self._write(
            "replace_where", version, retained_parts, df, notes, holds=sorted(values)
        )

    def compact(self, at_parts: int) -> None:
        """Compact the latest `at_parts` folders into one, repeating while that many share a compaction level.

        Each row is rewritten at most twice, so a stream is never blocked by rewriting months of data.
        """
        while True:
            version = self.version()
            commit = self._commit(version)
            retained_parts = commit.parts[:-at_parts]
            candidates = commit.parts[-at_parts:]
            if (
                len(candidates) < at_parts
                or not candidates[0].compactions
                == candidates[-1].compactions
                < _MAX_COMPACTIONS
            ):
                return
            df = (
                self.fold(self._scan(commit, candidates))
                .drop(VERSION_COLUMN)
                .hint("rebalance", *self.partition_by)
            )
            self._write(
                "compact",
                version,
                retained_parts,
                df,
                None,
                compactions=candidates[0].compactions + 1,
            )

    def current_folders(self) -> list[str]:
        return [f"{self.path}/{part.name}" for part in self._commit().parts]

    def superseded_folders(self) -> list[str]:
        """List the folders from old versions and interrupted writes, for a retention policy to expire."""
        version = self.version()
        active_names = {part.name for part in self._commit(version).parts}
        names = (
            entry.name
            for entry in Folder(self.spark, self.path).entries()
            if entry.name not in active_names
        )
        return [
            f"{self.path}/{name}"
            for name in names
            if _part_prefix(1) <= name < _part_prefix(version + 1)
        ]

    def _commit(self, version: int | None = None) -> _Commit:
        version = self.version() if version is None else version
        if version == 0:
            return _Commit()
        payload = json.loads(self._commits.read_text(_commit_name(version)))
        return _Commit(
            **payload | {"parts": [_Part(**part) for part in payload["parts"]]}
        )

    def _scan(self, commit: _Commit, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            raise MissingTableError(f"no table is stored at {self.path}")
        schema = StructType.fromJson(commit.schema).add(VERSION_COLUMN, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{part.name}" for part in parts)).select(
            *schema.names
        )
        for part in parts:
            if part.replaced:
                is_other_part = F.col(VERSION_COLUMN) != part.name.removeprefix(
                    f"{VERSION_COLUMN}="
                )
                df = df.filter(
                    is_other_part
                    | ~F.col(self.replace_by).cast("string").isin(part.replaced)
                )
        return df

    def _write(
        self,
        action: str,
        base_version: int,
        retained_parts: Sequence[_Part],
        df: DataFrame,
        notes: CommitMetadata | None,
        **part_fields: Any,
    ) -> None:
        replaces_by_partition = self.replace_by in self.partition_by
        if not replaces_by_partition and bool(self.replace_by) != (
            "holds" in part_fields
        ):
            raise ValueError(
                f"{self.path} takes replace_where if it has replace_by, and then nothing else"
            )
        part = _Part(
            f"{_part_prefix(base_version + 1)}-{uuid.uuid4().hex[:8]}", **part_fields
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        elif self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(
            f"{self.path}/{part.name}",
            partitionBy=self.partition_by,
            compression=COMPRESSION,
        )
        if replaces_by_partition:
            pattern = f"{part.name}/{'*/' * self.partition_by.index(self.replace_by)}{self.replace_by}=*"
            names = Folder(self.spark, self.path).names_matching(pattern)
            written_values = {unquote(name.partition("=")[2]) for name in names}
            part = replace(part, holds=sorted(written_values.union(part.holds)))
        commit = _Commit(
            action,
            df.schema.jsonValue(),
            [*retained_parts, part],
            {**self._commit(base_version).notes, **(notes or {})},
        )
        self._commits.create_text(
            _commit_name(base_version + 1), json.dumps(asdict(commit))
        )
        log.info("%s is at version %d (%s)", self.path, base_version + 1, action)


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _part_prefix(version: int) -> str:
    return f"{VERSION_COLUMN}={version:012d}"
