"""Read delivered files as string records tagged with their source file and position.

Each reader returns the feed's columns, `file` as given by `file_key`, and a `position` that increases
monotonically within a file and is always less than the file size.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.keyed import union_all
from fleetloom.operators.skew import skew_aware_join
from fleetloom.storage.files import FileInfo, Folder
from fleetloom.storage.scratch import materialize


class BadDeliveryError(ValueError):
    """Raised when a file doesn't match its feed's expected format."""


@dataclass(frozen=True)
class Feed:
    """The landed rows of a feed and a mapping of file names to content fingerprints."""

    rows: DataFrame
    files: Mapping[str, str]

    @classmethod
    def of(cls, df: DataFrame) -> "Feed":
        """Build a feed by fingerprinting each source file. Collects one value per file to the driver."""
        # xxhash64 skips nulls, so include null flags to detect a value moving into a null column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        fingerprint = F.sum(row_hash.cast("decimal(20,0)")).cast("string")
        return cls(df, dict(df.groupBy("source_file").agg(fingerprint).collect()))

    def only(self, names: Sequence[str]) -> "Feed":
        return Feed(
            self.rows.filter(F.col("source_file").isin(*names)),
            {name: self.files[name] for name in names},
        )

    def not_in(self, processed: Mapping[str, str]) -> list[str]:
        """Return the files that are new or changed since they were processed, sorted by name (oldest first)."""
        return sorted(
            name
            for name, fingerprint in self.files.items()
            if processed.get(name) != fingerprint
        )


def list_deliveries(inbox: Folder, suffix: str) -> dict[str, list[FileInfo]]:
    """Map each delivery name to its files, ignoring hidden files and those with other suffixes.

    A delivery is a single file or a folder of part files with a `_SUCCESS` marker.
    """

    def list_matching_entries(folder: Folder) -> list[FileInfo]:
        visible = (
            entry for entry in folder.entries() if not entry.name.startswith((".", "_"))
        )
        return [entry for entry in visible if entry.name.lower().endswith(suffix)]

    def list_delivery_files(entry: FileInfo) -> list[FileInfo]:
        if not entry.is_folder:
            return [entry]
        folder = inbox.subfolder(entry.name)
        return list_matching_entries(folder) if folder.has("_SUCCESS") else []

    return {
        entry.name: files
        for entry in list_matching_entries(inbox)
        if (files := list_delivery_files(entry))
    }


def file_key(file: FileInfo) -> str:
    """Return `<parent folder>/<file name>`, which uniquely identifies the file within an inbox."""
    return "/".join(file.path.split("/")[-2:])


def _file_key_column() -> Column:
    return F.expr(
        "url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B')) AS file"
    )


def _escape_glob_paths(files: Sequence[FileInfo]) -> list[str]:
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", file.path) for file in files]


def _find_multiline_files(spark: SparkSession, files: Sequence[FileInfo]) -> set[str]:
    """Return the keys of files that contain a line with unbalanced quotes."""
    lines_df = spark.read.text(_escape_glob_paths(files))
    unbalanced_df = lines_df.filter(
        F.col("value").contains('"') & (F.regexp_count("value", F.lit('"')) % 2 == 1)
    )
    return {
        row.file
        for row in unbalanced_df.select(_file_key_column()).distinct().collect()
    }


def _read_header(spark: SparkSession, file: FileInfo) -> tuple[str, ...]:
    line = Folder(spark, file.path.removesuffix(file.name)).first_line(file.name)
    return tuple(field.strip().lower() for field in next(csv.reader([line]), []))


def read_csv_files(
    spark: SparkSession, files: Sequence[FileInfo], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files as string columns. Header matching ignores order, case and surrounding whitespace.

    A large file is split across tasks unless it contains multiline values.
    """
    multiline_files = _find_multiline_files(spark, files)
    files_by_format = defaultdict(list)
    for file in files:
        header = _read_header(spark, file)
        if missing := [column for column in columns if column not in header]:
            raise BadDeliveryError(
                f"{file.path} lacks the columns {', '.join(missing)}"
            )
        files_by_format[header, file_key(file) in multiline_files].append(file)

    def read_file_group(
        header: Sequence[str], multi_line: bool, group: Sequence[FileInfo]
    ) -> DataFrame:
        schema = ", ".join(f"field_{index} string" for index in range(len(header)))
        raw_df = spark.read.csv(
            _escape_glob_paths(group),
            schema,
            header=True,
            escape='"',
            multiLine=multi_line,
        )
        return raw_df.select(
            _file_key_column(),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_counter"),
            *(
                F.col(f"field_{header.index(column)}").alias(column)
                for column in columns
            ),
        )

    indexed_df = materialize(
        union_all(
            [read_file_group(*fmt, group) for fmt, group in files_by_format.items()]
        )
    )
    block_starts_df = materialize(
        indexed_df.groupBy("file", "_block").agg(F.min("_counter").alias("_first"))
    )
    # Each record is at least one byte, so block offset plus row index never overlaps the next block.
    position = F.expr("_block + _counter - _first AS position")
    return skew_aware_join(indexed_df, block_starts_df, ["file", "_block"]).select(
        "file", position, *columns
    )


def read_json_files(
    spark: SparkSession, files: Sequence[FileInfo], columns: Sequence[str]
) -> DataFrame:
    """Read JSON files, each containing an array of objects or a single object, as string columns.

    Field matching ignores case and surrounding spaces. Missing fields are null and extra fields are ignored.
    """
    documents_df = spark.read.text(_escape_glob_paths(files), wholetext=True).select(
        _file_key_column(),
        F.regexp_replace("value", r"\A[\x{FEFF}\s]+", "").alias("text"),
    )
    json_array = F.expr("if(startswith(text, '{'), concat('[', text, ']'), text)")
    objects = F.from_json(json_array, "array<map<string,string>>", {"mode": "FAILFAST"})
    records_df = documents_df.select(
        "file", F.posexplode(objects).alias("position", "record")
    )
    column_exprs = (
        f"get(filter(map_entries(record), field -> lower(trim(field.key)) = '{column}'), 0).value AS {column}"
        for column in columns
    )
    return materialize(
        records_df.selectExpr("file", "bigint(position) AS position", *column_exprs)
    )
