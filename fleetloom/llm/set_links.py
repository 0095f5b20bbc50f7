"""Cluster sets by Jaccard similarity, given buckets of candidate sets.

Buckets are never expanded into all pairs. Members are first compared with the bucket's most central
node, which merges large groups of near-duplicates in linear time. Buckets that still span multiple
groups are then searched exactly, by prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008), and only for cross-group edges. Bucket sizes and candidate counts are not capped.

A table of sets has a `node` and its distinct `elements`. `threshold_pct` is the minimum similarity
for an edge, as a percentage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.corpus import materialize_to_scratch
from fleetloom.operators.components import connected_components
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.skew import skew_aware_join


def are_similar(left: Column | str, right: Column | str, threshold_pct: int) -> Column:
    """Check whether two sets meet the Jaccard threshold. The intersection is skipped if the length filter fails."""
    sizes = F.size(left).cast("long"), F.size(right).cast("long")
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    passes_length_filter = 100 * F.least(*sizes) >= threshold_pct * F.greatest(*sizes)
    return passes_length_filter & (
        (100 + threshold_pct) * overlap >= threshold_pct * (sizes[0] + sizes[1])
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    joined = pairs
    for side in ("source", "target"):
        joined = lookup_join(
            joined,
            sets.selectExpr(f"node AS {side}", f"elements AS {side}_set"),
            [side],
            "inner",
        )
    return materialize_to_scratch(
        joined.filter(are_similar("source_set", "target_set", threshold_pct)).select(
            *pairs.columns
        )
    )


def build_prefix_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return a posting for each `element` that could be the rarest one a set shares with a similar set.

    Each posting has the set's other columns, its `size`, and `reach`, the maximum size of such a matching set.
    """
    other_cols = [name for name in sets.columns if name != "elements"]
    sets_with_size = sets.withColumn("size", F.size("elements").cast("long"))
    postings = sets_with_size.select(
        *other_cols, "size", F.explode("elements").alias("element")
    )
    shared_elements = (
        postings.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "element")
    max_overlap = F.row_number().over(frequency_window).cast("long")
    return (
        lookup_join(postings, shared_elements, ["element"], "inner")
        .withColumn("overlap", max_overlap)
        .filter(f"100 * overlap >= {threshold_pct} * size")
        .selectExpr(
            *other_cols,
            "element",
            "size",
            f"{100 + threshold_pct} * overlap DIV {threshold_pct} - size AS reach",
        )
    )


def _find_cross_group_candidates(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all pairs of sets from different `group`s that pass the length and prefix filters."""
    postings = materialize_to_scratch(build_prefix_postings(sets, threshold_pct))
    group_stats = postings.groupBy("element", "group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    element_stats = group_stats.groupBy("element").agg(
        F.max(F.struct("members", "group"))["group"].alias("main_group"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        F.count("*").alias("groups"),
    )
    candidate_postings = materialize_to_scratch(
        lookup_join(postings, element_stats.filter("groups > 1"), ["element"], "inner")
        .filter("reach >= least_size AND size <= greatest_reach")
        .selectExpr(*postings.columns, "group = main_group AS is_main")
    )
    minority_postings = candidate_postings.filter("NOT is_main").select(
        "element", F.struct("node", "group", "size", "reach").alias("stray")
    )
    join_condition = F.expr(
        "(is_main OR group < stray.group) AND size <= stray.reach AND stray.size <= reach"
    )
    pairs = skew_aware_join(
        candidate_postings, minority_postings, ["element"], "inner", join_condition
    )
    return pairs.selectExpr(
        "node AS source",
        "stray.node AS target",
        "group AS source_group",
        "stray.group AS target_group",
    ).distinct()


def _with_bucket_leaders(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each bucket's `leader`: its node with the most collisions across all buckets."""
    collision_counts = materialize_to_scratch(
        buckets.groupBy("bucket")
        .agg((F.count("*") - 1).alias("company"))
        .filter("company > 0")
    )
    members = materialize_to_scratch(
        skew_aware_join(buckets, collision_counts, ["bucket"], "inner").withColumn(
            "company", F.sum("company").over(Window.partitionBy("node"))
        )
    )
    leaders = materialize_to_scratch(
        members.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("leader")
        )
    )
    return skew_aware_join(members, leaders, ["bucket"]).select(
        "bucket", "node", "leader"
    )


def _merge_linked_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the node `group`s connected by `edges`, which should already be materialized."""
    if edges.isEmpty():
        return nodes
    components = materialize_to_scratch(
        connected_components(edges).withColumnRenamed("node", "group")
    )
    return materialize_to_scratch(
        skew_aware_join(nodes, components, ["group"]).select(
            "node", F.coalesce("component", "group").alias("group")
        )
    )


def cluster_similar_sets(
    buckets: DataFrame, load_sets: Callable[[DataFrame], DataFrame], threshold_pct: int
) -> DataFrame:
    """Assign a `group` to each `node` that shares a `bucket`. Similar sets in the same bucket always get the same group.

    Every edge is verified against the full sets, which `load_sets` returns for a materialized table of nodes.
    """
    members = _with_bucket_leaders(buckets)
    nodes = materialize_to_scratch(members.select("node").distinct())
    sets = materialize_to_scratch(load_sets(nodes))
    non_leaders = members.filter("node != leader")
    leader_edges = _verify_candidate_pairs(
        non_leaders.selectExpr("node AS source", "leader AS target").distinct(),
        sets,
        threshold_pct,
    )
    node_groups = _merge_linked_groups(
        nodes.withColumn("group", F.col("node")), leader_edges
    )

    member_groups = skew_aware_join(non_leaders, node_groups, ["node"])
    multi_group_buckets = (
        member_groups.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("is_divided"))
        .filter("is_divided")
    )
    unresolved_nodes = materialize_to_scratch(
        lookup_join(member_groups, multi_group_buckets, ["bucket"], "inner")
        .select("node", "group")
        .distinct()
    )
    if unresolved_nodes.isEmpty():
        return node_groups
    pairs = _find_cross_group_candidates(
        skew_aware_join(sets, unresolved_nodes, ["node"], "inner"), threshold_pct
    )
    cross_group_edges = _verify_candidate_pairs(pairs, sets, threshold_pct).selectExpr(
        "source_group AS source", "target_group AS target"
    )
    return _merge_linked_groups(node_groups, cross_group_edges)
