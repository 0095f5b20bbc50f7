"""Exact deduplication: select one canonical document per distinct text, using Patricia tries over the full bytes.

Each task first deduplicates its own input (a map-side combine), so a text with a billion copies is shuffled
once per task. Texts are then partitioned by length and content hash, and a second trie deduplicates each
partition. The hash is only used for partitioning; equality is checked on the bytes. A trie that exceeds its
memory budget spills subtrees to shared storage, and another pass with finer partitions deduplicates those.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.corpus import (
    unwrap_and_deduplicate,
    materialize_to_scratch,
    text_or_empty,
    wrap_rows,
)
from fleetloom.llm.texts import BLOCK_BYTES
from fleetloom.llm.trie import TrieEntry, DedupTrie
from fleetloom.operators.keyed import union_all
from fleetloom.operators.skew import skew_aware_join
from fleetloom.session import Limit

MAX_TRIE_BYTES = Limit("spark.fleetloom.llm.trieBytes", 64 << 20)

KeepStrategy = Literal["smallest", "largest"]

# Finalized entries carry only the text's digest; pending entries keep the full content.
_ENTRY_SCHEMA = "content binary, text_sha256 string, rank long, group_size long"
_ENTRY_TYPES = {
    "content": pa.binary(),
    "text_sha256": pa.string(),
    "rank": pa.int64(),
    "group_size": pa.int64(),
}
_ROW_BYTES = 400


def _deduplicate_with_trie(
    batches: Iterable[pa.RecordBatch], budget_bytes: int, sees_all_copies: bool
) -> Iterator[tuple]:
    def to_row(entry: TrieEntry, is_final: bool) -> tuple:
        text_fields = (
            (None, hashlib.sha256(entry.key).hexdigest())
            if is_final
            else (entry.key, None)
        )
        return (
            *text_fields,
            None if entry.rank == math.inf else entry.rank,
            entry.copies,
        )

    trie = DedupTrie(budget_bytes)
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in ("content", "rank", "group_size")
        )
        for content, rank, copies in zip(*columns, strict=True):
            for spilled in trie.insert(
                TrieEntry(content, math.inf if rank is None else rank, copies)
            ):
                yield to_row(spilled, False)
    for entry in trie.entries():
        yield to_row(entry, sees_all_copies)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)],
        schema=pa.schema(_ENTRY_TYPES),
    )


def _merge_duplicates(
    batches: Iterable[pa.RecordBatch], budget_bytes: int, sees_all_copies: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in _deduplicate_with_trie(batches, budget_bytes, sees_all_copies):
        buffer.append(row)
        buffer_bytes += len(row[0] or b"") + _ROW_BYTES
        if buffer_bytes >= BLOCK_BYTES:
            yield _to_record_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def find_canonical_ids(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return one row per distinct text: `text_sha256`, its canonical `keep_id` and its row count `group_size`.

    Null text is treated as empty. The canonical id is null only if every row with that text has a null id.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Bitwise NOT reverses the sort order of ids, and applying it again restores the id.
    rank_transform = F.bitwise_not if keep == "largest" else F.col
    budget_bytes = MAX_TRIE_BYTES.of(documents.sparkSession)
    merge = partial(_merge_duplicates, budget_bytes=budget_bytes)
    entries = documents.select(
        text_or_empty().cast("binary").alias("content"),
        rank_transform("doc_id").alias("rank"),
        F.lit(1).alias("group_size"),
    )
    pending = entries.mapInArrow(partial(merge, sees_all_copies=False), _ENTRY_SCHEMA)
    pass_results, partition_args = [], []
    for pass_index in count():
        partitioned = pending.repartition(
            *partition_args,
            F.length("content"),
            F.xxhash64(F.lit(pass_index), "content"),
        )
        pass_results.append(
            materialize_to_scratch(
                partitioned.mapInArrow(
                    partial(merge, sees_all_copies=True), _ENTRY_SCHEMA
                )
            )
        )
        pending = pass_results[-1].filter("content IS NOT NULL")
        spilled_bytes = pending.agg(F.sum(F.length("content") + _ROW_BYTES)).first()[0]
        if not spilled_bytes:
            break
        partition_args = [math.ceil(2 * spilled_bytes / budget_bytes)]
    finalized = union_all(pass_results).filter("text_sha256 IS NOT NULL")
    return finalized.select(
        "text_sha256", rank_transform("rank").alias("keep_id"), "group_size"
    )


def _with_canonical_ids(
    df: DataFrame, documents: DataFrame, keep: KeepStrategy
) -> DataFrame:
    duplicate_groups = find_canonical_ids(documents, keep).filter("group_size > 1")
    keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return skew_aware_join(df, duplicate_groups, ["text_sha256"]).withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": F.equal_null("doc_id", keep_id),
        }
    )


def mark_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` (whether the id is canonical) and `text_sha256` for each row.

    Duplicate rows each count toward `group_size` and get the same result. Other columns are ignored.
    """
    hashed = documents.select(
        "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return _with_canonical_ids(hashed, documents, keep).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, even if the canonical row is duplicated."""
    hashed = wrap_rows(
        documents, doc_id=F.col("doc_id"), text_sha256=F.sha2(text_or_empty(), 256)
    )
    return unwrap_and_deduplicate(
        _with_canonical_ids(hashed, documents, keep).filter("kept"),
        ["text_sha256"],
        F.col("group_size") > 1,
    )
