"""Detect conflicting claims on the same resource without materializing every conflicting pair.

A claim has a unique `line_id`, a `driver_id`, a `daily_rate`, and an interval from `start_date` to
`end_date` (null if open-ended). Two claims with the same keys are rivals if their drivers differ
and each starts before the other ends. The same rule applies to claims that end before they start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.operators.keyed import groups_larger_than, union_all
from fleetloom.operators.ordered import preceding_max, running_sum, scan
from fleetloom.operators.skew import measure_skew, skew_aware_join
from fleetloom.session import Limit
from fleetloom.storage.scratch import materialize

# Maximum group size for pairwise comparison.
MAX_COMPARED_CLAIMS = Limit("spark.fleetloom.maxComparedClaims", 512)

_UNBOUNDED_TIME = 2**62


def with_bounds(claims: DataFrame) -> DataFrame:
    """Add `_from` and `_until`, the claim's interval bounds as non-null epoch microseconds."""
    end_micros = F.coalesce(F.unix_micros("end_date"), F.lit(_UNBOUNDED_TIME))
    return claims.withColumns(
        {"_from": F.unix_micros("start_date"), "_until": end_micros}
    )


def _find_rivals_pairwise(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare claims pairwise within each group. Callers must ensure no group exceeds `MAX_COMPARED_CLAIMS`."""
    competitor = F.when(F.isnotnull("_bid"), F.struct("_bid", "_from", "_until"))
    rivals_expr = "filter(_group, c -> c._from < _until AND _from < c._until AND c._bid.driver_id != driver_id)"
    return (
        claims.withColumn(
            "_group", F.collect_list(competitor).over(Window.partitionBy(*keys))
        )
        .withColumn("_rivals", F.expr(rivals_expr))
        .withColumns(
            {
                "rivals": F.expr("bigint(size(_rivals))"),
                "_best": F.expr("array_max(_rivals)._bid"),
            }
        )
    )


def _find_rivals_by_bisection(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same result as `_find_rivals_pairwise` for groups of any size, using O(n log n) rows.

    With competitors ranked by start time, those that start before a claim ends form a prefix of the
    ranking. Any prefix decomposes into aligned blocks, one per set bit of its length. Within a block
    sorted by descending end time, those that end after the claim starts also form a prefix, so
    running counts and maxima give the number of rivals and the highest bid.
    """
    columns = [*keys, "line_id", "driver_id", "group_size"]
    bids = claims.filter("_bid IS NOT NULL").selectExpr(
        *columns, "_bid", "1 AS _offers", "_from AS _starts", "-_until AS _ends"
    )
    queries = claims.selectExpr(
        *columns, "0 AS _offers", "_until AS _starts", "-_from AS _ends"
    )
    ranked = scan(
        union_all([bids, queries]),
        keys,
        ["_starts", "_offers", "line_id"],
        {"_seen": running_sum("_offers")},
    )
    blocks = materialize(
        ranked.withColumn("_rank", F.expr("_seen - _offers"))
        .withColumn(
            "_level", F.expr("explode(sequence(0, length(bin(group_size)) - 1))")
        )
        .filter("getbit(_rank, _level) != _offers")
        .withColumn("_node", F.expr("shiftright(_rank, _level + 1)"))
        .select(
            *keys, "line_id", "driver_id", "_bid", "_offers", "_ends", "_level", "_node"
        )
    )
    block_keys = [*keys, "_level", "_node"]
    order_by = ["_ends", "_offers", "line_id"]
    skew = measure_skew(blocks, block_keys)
    scanned = scan(
        blocks,
        block_keys,
        order_by,
        {"_all": running_sum("_offers"), "_top": preceding_max("_bid")},
        skew,
    )
    # When a bid and the preceding maximum belong to different drivers, the lower is a runner-up candidate.
    # The highest candidate is the best bid from any other driver, which the top driver's claims are compared with.
    runner_up_bid = F.expr(
        "if(_bid.driver_id != _top.driver_id, least(_bid, _top), NULL)"
    )
    scanned = scan(
        scanned, block_keys, order_by, {"_second": preceding_max(runner_up_bid)}, skew
    )
    best_rival_bid = F.expr(
        "max(if(_top.driver_id = driver_id, _second, _top)) AS _best"
    )
    overlaps = (
        scanned.filter("_offers = 0")
        .groupBy("line_id")
        .agg(F.sum("_all").alias("_all"), best_rival_bid)
    )
    same_driver_counts = scan(
        blocks,
        [*block_keys, "driver_id"],
        order_by,
        {"_own": running_sum("_offers")},
        skew,
    )
    same_driver_counts = (
        same_driver_counts.filter("_offers = 0")
        .groupBy("line_id")
        .agg(F.sum("_own").alias("_own"))
    )
    joined = claims.join(overlaps, "line_id", "left").join(
        same_driver_counts, "line_id", "left"
    )
    return joined.withColumn("rivals", F.expr("coalesce(_all - _own, 0)"))


def with_rivals(
    claims: DataFrame,
    keys: Sequence[str],
    competes: Column | None = None,
    all_small: bool = False,
) -> DataFrame:
    """Add the `rivals` count, and the highest-bidding rival's `best_rival_rate` and `best_rival_line`.

    Only claims that satisfy `competes` count as rivals. Pass `all_small=True` if it is known that
    no group exceeds `MAX_COMPARED_CLAIMS`; otherwise a Spark job checks the group sizes.
    """
    outputs = [
        *claims.columns,
        "rivals",
        "_best.daily_rate AS best_rival_rate",
        "-_best.seniority AS best_rival_line",
    ]
    # Bids are ordered by rate, with ties broken in favour of the lowest `line_id`.
    bid = F.expr(
        "named_struct('daily_rate', daily_rate, 'seniority', -line_id, 'driver_id', driver_id)"
    )
    bounded = with_bounds(claims).withColumn(
        "_bid", bid if competes is None else F.when(competes, bid)
    )
    large_groups = groups_larger_than(
        claims, keys, MAX_COMPARED_CLAIMS.of(claims.sparkSession)
    )
    if all_small or large_groups.isEmpty():
        return _find_rivals_pairwise(bounded, keys).selectExpr(*outputs)
    with_group_size = materialize(
        skew_aware_join(bounded, materialize(large_groups), keys)
    )
    pairwise_results = _find_rivals_pairwise(
        with_group_size.filter("group_size IS NULL"), keys
    )
    bisection_results = _find_rivals_by_bisection(
        with_group_size.filter("group_size IS NOT NULL"), keys
    )
    return pairwise_results.selectExpr(*outputs).unionByName(
        bisection_results.selectExpr(*outputs)
    )
