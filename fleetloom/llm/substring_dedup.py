"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

1. Index and probe. Each text is split into blocks of half a window, so every window contains a whole block.
   The blocks form the index, which is probed with the n-gram at every word position.
2. Extend. Every full window around a hit, on both sides, gets a 128-bit digest. A window is a duplicate
   if its digest occurs under a smaller doc_id. No pairs are generated, however many texts share a passage.
3. Merge. Adjacent or overlapping duplicate windows are merged into maximal repeats.

In the first two steps, each block of texts resolves its own duplicates locally and shuffles one
representative per hash, which avoids hot buckets.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.corpus import (
    get_shuffle_partitions,
    materialize_to_scratch,
    text_variant,
)
from fleetloom.llm.exchange import Exchange, Records, select_records
from fleetloom.llm.texts import (
    TextSpans,
    Texts,
    apply_text_kernel,
    make_struct_array,
    iter_text_blocks,
)
from fleetloom.operators.keyed import lookup_join
from fleetloom.session import Limit

SETTLED_BLOCK_BYTES = Limit("spark.fleetloom.llm.passageBlockBytes", 2 << 20)

_KEY_COLUMNS = ("doc_id", "variant")
_TEXT_BYTES_PER_BUCKET = 6 << 20
_HIT_FIELDS = {"bucket": np.int32, "doc_id": np.int64, "block": np.int32}
_PROBE_FIELDS = _HIT_FIELDS | {"key": np.uint32, "role": np.uint8}
_POSITION_FIELDS = {
    "bucket": np.int32,
    "doc_id": np.int64,
    "variant": np.int64,
    "start": np.int32,
}
_WINDOW_FIELDS = _POSITION_FIELDS | {
    "high": np.uint64,
    "low": np.uint64,
    "is_settled": np.bool_,
}
_PROBE, _ANCHOR, _SETTLED = range(3)


def _factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group elements by key, and return each element's group id and one representative index per group."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    is_group_start = arrays.group_start_mask(*(key[order] for key in keys))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


def _deduplicate_records(records: Records, *keys: str) -> Records:
    """Return one record per distinct key, sorted by key."""
    return select_records(records, _factorize_keys(*(records[key] for key in keys))[1])


def _group_into_lists(
    records: Records, keys: Sequence[str], **value_columns: np.ndarray | pa.Array
) -> pa.Table:
    """Return one row per run of equal keys, collecting each value column into a list."""
    group_starts = np.flatnonzero(
        arrays.group_start_mask(*(records[key] for key in keys))
    )
    list_columns = {
        name: arrays.to_list_array(values, np.append(group_starts, len(values)))
        for name, values in value_columns.items()
    }
    return pa.table({key: records[key][group_starts] for key in keys} | list_columns)


def _has_earlier_occurrence(windows: Records) -> np.ndarray:
    group_ids, unique_indices = _factorize_keys(windows["high"], windows["low"])
    min_doc_ids = windows["doc_id"][unique_indices]
    np.minimum.at(min_doc_ids, group_ids, windows["doc_id"])
    return windows["doc_id"] > min_doc_ids[group_ids]


def _get_word_positions(words: TextSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row id, its position within the row, and the row's word count."""
    row_ids = arrays.offsets_to_row_ids(words.bounds)
    return (
        row_ids,
        np.arange(len(row_ids)) - words.bounds[row_ids],
        np.diff(words.bounds)[row_ids],
    )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    buckets: int
    settled_bytes: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets) >> 32

    def _own_bucket(self, records: Records) -> np.ndarray:
        return self._bucket(arrays.mix64(records["doc_id"].view(np.uint64)))

    def send_probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch, texts in iter_text_blocks(batches, self.settled_bytes):
            words = texts.words()
            row_ids, positions, lengths = _get_word_positions(words)
            is_valid_start = (lengths >= self.window) & (
                positions + self.block <= lengths
            )
            hashes = arrays.hash_ngrams(words.hashes(), self.block)[is_valid_start]
            blocks, offsets = np.divmod(positions[is_valid_start], self.block)
            probes = {
                "key": hashes,
                "doc_id": batch["doc_id"].to_numpy()[row_ids[is_valid_start]],
                "block": blocks,
            }
            group_ids, unique_indices = _factorize_keys(hashes)

            unique_indices = np.sort(unique_indices)
            roles = np.where(
                np.bincount(group_ids, offsets == 0)[group_ids[unique_indices]] > 0,
                _ANCHOR,
                _PROBE,
            )
            yield select_records(probes, unique_indices) | {
                "bucket": self._bucket(hashes[unique_indices]),
                "role": roles,
            }

            hits = select_records(probes, np.bincount(group_ids)[group_ids] > 1)
            hits = select_records(
                hits, arrays.group_start_mask(hits["doc_id"], hits["block"])
            )
            yield hits | {
                "bucket": self._own_bucket(hits),
                "role": np.full(len(hits["key"]), _SETTLED),
            }

    def find_hits(self, probes: Records) -> Records:
        group_ids, _ = _factorize_keys(probes["key"])
        matches_anchor = (np.bincount(group_ids) > 1) & (
            np.bincount(group_ids, probes["role"] == _ANCHOR) > 0
        )
        hits = _deduplicate_records(
            select_records(
                probes, matches_anchor[group_ids] | (probes["role"] == _SETTLED)
            ),
            "doc_id",
            "block",
        )
        return hits | {"bucket": self._own_bucket(hits)}

    @staticmethod
    def list_hits(hits: Records) -> pa.Table:
        hits = _deduplicate_records(hits, "doc_id", "block")
        return _group_into_lists(hits, ["doc_id"], blocks=hits["block"])

    def send_windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch, texts in iter_text_blocks(batches, self.settled_bytes):
            words = texts.words()
            row_ids, positions, lengths = _get_word_positions(words)
            doc_ids = batch["doc_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            blocks, block_offsets = arrays.from_list_array(batch["blocks"])
            row_starts, row_ends = (
                bounds[arrays.offsets_to_row_ids(block_offsets)]
                for bounds in (words.bounds[:-1], words.bounds[1:])
            )
            hit_starts = row_starts + self.block * blocks.to_numpy().astype(np.int64)
            candidate_ranges = np.clip(
                [hit_starts - self.block + 1, hit_starts + self.block],
                row_starts,
                row_ends,
            )
            is_candidate = arrays.ranges_to_mask(*candidate_ranges, len(row_ids)) & (
                positions + self.window <= lengths
            )
            is_candidate &= arrays.group_start_mask(doc_ids, variants)[row_ids]

            hashes = words.hashes()
            windows = {
                "high": arrays.hash_ngrams(hashes, self.window)[is_candidate],
                "low": arrays.hash_ngrams(arrays.hash_pairs(hashes, 1), self.window)[
                    is_candidate
                ],
                "doc_id": doc_ids[row_ids[is_candidate]],
                "variant": variants[row_ids[is_candidate]],
                "start": positions[is_candidate],
            }
            windows["is_settled"] = is_local_duplicate = _has_earlier_occurrence(
                windows
            )
            windows["bucket"] = np.where(
                is_local_duplicate,
                self._own_bucket(windows),
                self._bucket(windows["high"]),
            )
            windows["high"][is_local_duplicate] = windows["low"][is_local_duplicate] = 0
            yield windows

    def find_repeated(self, windows: Records) -> Records:
        duplicates = select_records(
            windows, windows["is_settled"] | _has_earlier_occurrence(windows)
        )
        return duplicates | {"bucket": self._own_bucket(duplicates)}

    def merge_repeats(self, duplicates: Records) -> pa.Table:
        duplicates = _deduplicate_records(duplicates, *_KEY_COLUMNS, "start")
        starts = duplicates["start"]
        is_range_start = arrays.group_start_mask(
            *(duplicates[key] for key in _KEY_COLUMNS)
        )
        is_range_start[1:] |= np.diff(starts) > self.window
        repeats = make_struct_array(
            start=starts[is_range_start],
            end=starts[np.roll(is_range_start, -1)] + self.window,
        )
        return _group_into_lists(
            select_records(duplicates, is_range_start), _KEY_COLUMNS, repeats=repeats
        )


def _find_maximal_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return `repeats` as word ranges for each `doc_id` and `variant` that has any."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), get_shuffle_partitions(spark)
    )
    search = _RepeatSearch(window, num_buckets, SETTLED_BLOCK_BYTES.of(spark))

    # Local deduplication depends on which rows share a block. Sort so that task retries are deterministic.
    probes = Exchange.of(
        texts.sortWithinPartitions(*_KEY_COLUMNS),
        search.send_probes,
        _PROBE_FIELDS,
        num_buckets,
    )
    hits = probes.forward(search.find_hits, _HIT_FIELDS).deliver(
        search.list_hits, "doc_id long, blocks array<int>"
    )

    # Use a sort-merge join: the lists compress so well that file size is a poor basis for choosing a broadcast.
    texts_with_hits = lookup_join(
        texts, materialize_to_scratch(hits).hint("merge"), ["doc_id"], "inner"
    )
    windows = Exchange.of(
        texts_with_hits.sortWithinPartitions(*_KEY_COLUMNS),
        search.send_windows,
        _WINDOW_FIELDS,
        num_buckets,
    )
    output_schema = (
        "doc_id long, variant long, repeats array<struct<start: int, end: int>>"
    )
    return materialize_to_scratch(
        windows.forward(search.find_repeated, _POSITION_FIELDS).deliver(
            search.merge_repeats, output_schema
        )
    )


def _remove_repeats(
    texts: Texts, repeats: pa.ListArray, keep_layout: bool
) -> pa.StructArray:
    words = texts.words()
    ranges, offsets = arrays.from_list_array(repeats)
    row_ids = arrays.offsets_to_row_ids(offsets)
    starts, ends = (
        words.bounds[row_ids] + ranges.field(name).to_numpy()
        for name in ("start", "end")
    )
    if keep_layout:
        byte_ends = np.minimum(
            np.append(words.starts, len(texts.data))[ends],
            texts.bounds[1:][row_ids] - 1,
        )
        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[
            arrays.concat_ranges(words.starts[starts], byte_ends - words.starts[starts])
        ] = False
        keep_mask[texts.bounds[1:] - 1] = False
        lengths = arrays.row_sums(keep_mask, texts.bounds, np.int64)
        text = arrays.to_binary_array(
            texts.data[keep_mask], arrays.lengths_to_offsets(lengths)
        ).view(pa.string())
    else:
        keep_mask = ~arrays.ranges_to_mask(starts, ends, len(words.starts))
        text = pc.binary_join(
            arrays.to_list_array(
                words.strings(keep_mask),
                arrays.lengths_to_offsets(keep_mask)[words.bounds],
            ),
            " ",
        )
    return make_struct_array(
        text=text,
        n_words=np.diff(words.bounds),
        n_removed=arrays.row_sums(ends - starts, offsets),
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller doc_id.

    Returns each row's `doc_id`, its `repeats` as end-exclusive word ranges, the remaining `text`,
    `n_words` before removal, and `n_removed`. Whitespace following a repeat is removed with it; if
    `keep_layout` is false, the remaining words are joined by single spaces. Windows are matched against the
    original input. Repeats within one document, or among rows with the same id, are kept. Rows with a null
    id are excluded from matching, and null text is treated as empty. Other columns are ignored.
    """
    texts = documents.select("doc_id", text_variant().alias("variant"), "text")
    repeats = _find_maximal_repeats(texts.filter("doc_id IS NOT NULL"), window)
    texts_with_repeats = lookup_join(texts, repeats.hint("merge"), _KEY_COLUMNS)
    output_schema = "text string, n_words long, n_removed long"
    deduplicated = apply_text_kernel(
        partial(_remove_repeats, keep_layout=keep_layout),
        "text",
        output_schema,
        "repeats",
    )
    result = texts_with_repeats.select(
        "doc_id",
        F.coalesce("repeats", F.array()).alias("repeats"),
        deduplicated.alias("cut"),
    )
    return result.select("doc_id", "repeats", "cut.*")
