"""Near-duplicate detection using circulant MinHash (Li and Li, "C-MinHash", 2022), LSH banding and exact Jaccard.

Each document is represented by its set of word shingles, with ASCII letters lowercased. A text shorter
than the shingle size forms a single shingle. Null or blank text has no shingles and never matches.
"""

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.corpus import (
    unwrap_and_deduplicate,
    materialize_to_scratch,
    text_variant,
    wrap_rows,
)
from fleetloom.llm.set_links import cluster_similar_sets
from fleetloom.llm.texts import Texts, apply_text_kernel, make_struct_array
from fleetloom.operators.skew import skew_aware_join

_DOCUMENT_KEY = ("doc_id", "variant")
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH candidate generation settings for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands. With the defaults,
    this false negative rate is 5e-6 at the threshold and 5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    universe_bits: int = 20
    seed: int = 0

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets."""
        words = texts.lowered().words()
        lengths = np.diff(words.bounds)
        # Zero-pad each text so that short texts still produce one shingle.
        starts = words.bounds[:-1] + self.shingle_words * np.arange(len(texts))
        padded = np.zeros(words.bounds[-1] + self.shingle_words * len(texts), np.uint64)
        padded[arrays.concat_ranges(starts, lengths)] = words.hashes()
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        ngrams = arrays.hash_ngrams(padded, self.shingle_words)[
            arrays.concat_ranges(starts, counts)
        ]
        return arrays.sorted_unique_per_row(ngrams, arrays.lengths_to_offsets(counts))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(np.arange(1 << self.universe_bits, dtype=np.uint32))
            for _ in range(2)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute signatures: permute the shingles, then take entry k as their minimum under the second permutation shifted by k."""
        initial_perm, circulant_perm = self._permutations
        n_hashes = self.bands * self.band_rows
        # All shifts of a position are contiguous in the second permutation, so a single row read fetches them.
        shifts = sliding_window_view(
            np.concatenate([circulant_perm[-n_hashes:], circulant_perm]), n_hashes
        )
        positions = initial_perm[arrays.hashes_to_slots(shingles, self.universe_bits)]
        minima = np.full((len(offsets) - 1, n_hashes), len(circulant_perm), np.uint32)
        for row_minima, start, end in zip(
            minima, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row_minima,
                    shifts[
                        positions[
                            batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)
                        ]
                    ].min(0),
                    out=row_minima,
                )
        return minima[:, ::-1]

    def sets(self, texts: Texts) -> pa.ListArray:
        shingles, offsets = self.shingles(texts)
        return arrays.to_list_array(shingles.view(np.int64), offsets)

    def sketches(self, texts: Texts) -> pa.StructArray:
        shingles, offsets = self.shingles(texts)
        band_keys = np.tile(np.arange(self.bands, dtype=np.uint64), len(texts))
        for min_hashes in (
            self.signatures(shingles, offsets).reshape(-1, self.band_rows).T
        ):
            band_keys = arrays.hash_pairs(band_keys, min_hashes)
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in np.split(shingles, offsets[1:])[:-1]
        ]
        return make_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            bands=arrays.to_list_array(
                band_keys.view(np.int64), self.bands * np.arange(len(texts) + 1)
            ),
        )


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = apply_text_kernel(
        minhash.sketches, "text", "n_shingles long, digest binary, bands array<long>"
    )
    sketches = documents.select(
        "doc_id", text_variant().alias("variant"), sketch.alias("sketch")
    )
    return materialize_to_scratch(sketches.select(*_DOCUMENT_KEY, "sketch.*"))


def _groups_by_digest(
    documents: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the `group` and `component_id` of each shingle set `digest` whose group has more than one row."""
    # Collapse documents with identical shingle sets into one node before LSH bucketing.
    nodes = materialize_to_scratch(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*_DOCUMENT_KEY, "bands")).alias("one"),
            F.min("doc_id").alias("least_id"),
            F.count("*").alias("n"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "one.*",
            "least_id",
            "n",
        )
    )

    def compute_shingle_sets(requested_nodes: DataFrame) -> DataFrame:
        representatives = materialize_to_scratch(
            skew_aware_join(nodes, requested_nodes, ["node"], "inner").select(
                "node", *_DOCUMENT_KEY
            )
        )
        texts = documents.select("doc_id", text_variant().alias("variant"), "text")
        node_texts = skew_aware_join(
            texts, representatives, _DOCUMENT_KEY, "inner", row_keys=sketches
        ).select("node", "text")
        elements = apply_text_kernel(minhash.sets, "text", "array<long>")
        return (
            node_texts.groupBy("node")
            .agg(F.first("text").alias("text"))
            .select("node", elements.alias("elements"))
        )

    clusters = cluster_similar_sets(
        nodes.select("node", F.explode("bands").alias("bucket")),
        compute_shingle_sets,
        minhash.percent,
    )
    members = skew_aware_join(nodes, clusters, ["node"]).filter(
        "group IS NOT NULL OR n > 1"
    )
    members = materialize_to_scratch(
        members.select(
            "digest", F.coalesce("group", "node").alias("group"), "least_id", "n"
        )
    )
    components = members.groupBy("group").agg(
        F.min("least_id").alias("component_id"), F.sum("n").alias("n_rows")
    )
    duplicate_groups = materialize_to_scratch(components.filter("n_rows > 1"))
    return skew_aware_join(members, duplicate_groups, ["group"], "inner").select(
        "digest", "group", "component_id"
    )


def mark_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if the row has that id.
    Duplicate rows get the same result, and different texts that share an id are evaluated independently.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    sketches = _compute_sketches(documents, minhash)
    groups = materialize_to_scratch(_groups_by_digest(documents, sketches, minhash))
    component_id = F.when(F.isnull("group"), F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    return skew_aware_join(sketches, groups, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (the one with the smallest id), plus all ungrouped rows."""
    sketches = _compute_sketches(documents, minhash)
    groups = materialize_to_scratch(_groups_by_digest(documents, sketches, minhash))
    members = (
        skew_aware_join(sketches, groups, ["digest"], "inner")
        .select(*_DOCUMENT_KEY, "group", "component_id")
        .distinct()
    )
    wrapped = wrap_rows(documents, doc_id=F.col("doc_id"), variant=text_variant())
    joined = skew_aware_join(
        wrapped, materialize_to_scratch(members), _DOCUMENT_KEY, row_keys=sketches
    )
    return unwrap_and_deduplicate(
        joined.filter("group IS NULL OR doc_id <=> component_id"),
        ["group"],
        F.isnotnull("group"),
    )
