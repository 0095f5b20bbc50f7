"""Document fingerprints from spot signatures (Theobald et al., "SpotSigs", 2008).

Common words indicate running prose and serve as anchors. Each anchor, with the chain of content words that
follows it, forms a signature, and a text's fingerprint is its set of signatures. Short menus and other boilerplate
have few anchors and barely affect the fingerprint. In a long run without anchors, such as a list or a
table, every word starts a chain, so that no large part of a text is missing from its fingerprint.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.corpus import materialize_to_scratch
from fleetloom.llm.set_links import (
    are_similar,
    cluster_similar_sets,
    build_prefix_postings,
)
from fleetloom.llm.texts import TextSpans, Texts, is_alphanumeric, apply_text_kernel
from fleetloom.llm.vocabulary import compute_partial_counts, sum_counts
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.skew import skew_aware_join

_SIGNATURE_BITS = 48
_MAX_ANCHOR_LENGTH = 16


def _extract_terms(texts: Texts) -> TextSpans:
    """Split texts into alphanumeric terms, lowercasing ASCII letters."""
    return texts.lowered().spans(*arrays.find_true_runs(is_alphanumeric(texts.data)))


def _extract_terms_and_symbols(texts: Texts) -> TextSpans:
    """Return the terms and punctuation-only words in text order."""
    terms = _extract_terms(texts)
    words = texts.words()
    insert_indices = terms.starts.searchsorted(words.starts)
    is_symbol = np.diff(insert_indices, append=len(terms.starts)) == 0
    starts = np.insert(terms.starts, insert_indices[is_symbol], words.starts[is_symbol])
    ends = np.insert(terms.ends, insert_indices[is_symbol], words.ends[is_symbol])
    return TextSpans(terms.data, starts, ends, starts.searchsorted(texts.bounds))


def find_most_frequent_words(documents: DataFrame, top_k: int = 64) -> tuple[str, ...]:
    """Return the most frequent short words, for use as anchors in any language. Ties are broken by code point order."""
    counts = compute_partial_counts(
        documents, lambda texts: _extract_terms(texts).strings(), "string"
    )
    ranked = sum_counts(
        counts.filter(F.octet_length("key") <= _MAX_ANCHOR_LENGTH)
    ).orderBy(F.desc("count"), "key")
    return tuple(
        sorted(row.key for row in materialize_to_scratch(ranked.limit(top_k)).collect())
    )


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor.

    A chain consists of `chain_words` content words after an anchor, taken with a stride of `spot_distance`.
    In a run of `stretch_words` or more words without an anchor, every word acts as a fallback anchor.
    """

    anchors: tuple[str, ...]
    chain_words: int = 2
    spot_distance: int = 1
    stretch_words: int = 20

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        return _extract_terms(Texts.of(pa.array(self.anchors, pa.string()))).hashes()

    def _chains(
        self,
        words: TextSpans,
        hashes: np.ndarray,
        is_anchor: np.ndarray,
        is_content: np.ndarray,
    ) -> np.ndarray:
        """Return the row id and signature of each anchor. Chains are truncated at the end of their text."""
        row_ids = arrays.offsets_to_row_ids(words.bounds)[is_anchor]
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_offsets = arrays.lengths_to_offsets(is_content)
        chain_starts = content_offsets[1:][is_anchor]
        row_ends = content_offsets[words.bounds[1:]][row_ids]
        signatures = hashes[is_anchor]
        for step in range(1, self.chain_words + 1):
            indices = chain_starts + step * self.spot_distance - 1
            signatures = arrays.hash_pairs(
                signatures, content_hashes[np.where(indices < row_ends, indices, -1)]
            )
        return np.stack([row_ids, arrays.hashes_to_slots(signatures, _SIGNATURE_BITS)])

    def _stand_ins(self, words: TextSpans, is_anchor: np.ndarray) -> np.ndarray:
        """Return a mask of fallback anchors: words in an anchor-free run that reaches `stretch_words` or spans the text."""
        row_ids = arrays.offsets_to_row_ids(words.bounds)
        run_ids = np.cumsum(is_anchor | arrays.group_start_mask(row_ids))
        run_lengths = np.bincount(run_ids, ~is_anchor)[run_ids]
        return ~is_anchor & (
            run_lengths
            >= np.minimum(np.diff(words.bounds), self.stretch_words)[row_ids]
        )

    def _signatures(self, texts: Texts) -> pa.ListArray:
        words = _extract_terms_and_symbols(texts)
        hashes = words.hashes()
        is_anchor = np.isin(hashes, self._anchor_hashes)
        anchor_chains = self._chains(
            words,
            hashes,
            is_anchor,
            ~is_anchor & is_alphanumeric(words.data[words.starts]),
        )
        all_chains = np.hstack(
            [
                anchor_chains,
                self._chains(
                    words, hashes, self._stand_ins(words, is_anchor), ~is_anchor
                ),
            ]
        )
        row_ids, signatures = all_chains[:, np.argsort(all_chains[0], kind="stable")]
        return arrays.to_list_array(
            *arrays.sorted_unique_per_row(
                signatures, arrays.row_ids_to_offsets(row_ids, len(texts))
            )
        )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the distinct signatures of the whole text in ascending order.

        In a text without anchors, however short, every word starts a chain, so only null and blank texts
        have an empty fingerprint.
        """
        return apply_text_kernel(self._signatures, text, "array<long>")


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with twelve digits per signature."""
    return F.array_join(
        F.transform(
            fingerprint, lambda value: F.lpad(F.hex(value), _SIGNATURE_BITS // 4, "0")
        ),
        "",
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1.0 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
    )


def length_partition(size: Column, threshold_pct: int) -> Column:
    """Map a set size to a log-scale partition, so that sets meeting the threshold are in the same or adjacent partitions."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(100.5 / threshold_pct))


def fingerprints_match(
    left: Column | str, right: Column | str, threshold_pct: int = 75
) -> Column:
    """Check whether two fingerprints meet the similarity threshold.

    The intersection is skipped unless their length partitions are the same or adjacent.
    """
    partition_gap = length_partition(F.size(left), threshold_pct) - length_partition(
        F.size(right), threshold_pct
    )
    return (F.abs(partition_gap) <= 1) & are_similar(left, right, threshold_pct)


def group_by_fingerprint(
    documents: DataFrame, spot_sigs: SpotSigs, threshold_pct: int = 75
) -> DataFrame:
    """Cluster documents by fingerprint similarity and return each row's `doc_id` and `component_id`.

    The `component_id` is the smallest id in the connected component. The search is exact: it checks the
    same and the next length partition, using only each fingerprint's rarest signatures. Empty fingerprints
    never match, duplicate rows get the same result, and `component_id` is null only if every id in the
    component is null.
    """
    fingerprints = documents.select("doc_id", spot_sigs.fingerprint().alias("elements"))
    fingerprints = materialize_to_scratch(
        fingerprints.withColumn("digest", F.sha2(fingerprint_to_hex("elements"), 256))
    )
    nodes = materialize_to_scratch(
        fingerprints.filter("size(elements) > 0")
        .groupBy("digest")
        .agg(F.first("elements").alias("elements"), F.min("doc_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    sets = nodes.select("node", "elements")
    partition = length_partition(F.col("size"), threshold_pct)
    buckets = F.explode(
        F.array(*(F.xxhash64("element", partition + offset) for offset in (0, 1)))
    ).alias("bucket")
    postings = materialize_to_scratch(
        build_prefix_postings(sets, threshold_pct).select("node", buckets)
    )
    clusters = cluster_similar_sets(
        postings,
        lambda candidates: skew_aware_join(sets, candidates, ["node"], "inner"),
        threshold_pct,
    )

    grouped = lookup_join(nodes, clusters, ["node"]).select(
        "digest", "least_id", F.coalesce("group", "node").alias("group")
    )
    components = lookup_join(
        grouped,
        grouped.groupBy("group").agg(F.min("least_id").alias("component_id")),
        ["group"],
    )
    assignments = skew_aware_join(
        fingerprints.drop("elements"),
        materialize_to_scratch(components.select("digest", "component_id")),
        ["digest"],
    )
    return assignments.select(
        "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )
