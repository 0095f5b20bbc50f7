"""Minimum-cost bipartite matching, where each pair costs `fixed` + `factor` * `load`.

For any selection of offers, the highest factor is matched to the smallest load, and offers with equal
factors are selected by lowest fixed cost. The problem therefore reduces to choosing a quota per factor.
Total cost is discretely convex in the cumulative quotas, so a local minimum is also a global minimum.
The search adjusts all cumulative quotas at once, with a step size that shrinks to one. Each iteration looks
up a few cumulative costs per factor, so task size scales with a group's distinct factors, not its row count.
"""

import math

import numpy
import pyarrow
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.ordered import running_sum, scan
from fleetloom.session import Limit, pickle_module_by_value
from fleetloom.storage.scratch import materialize

pickle_module_by_value(__name__)

QUOTA_STEPS_PER_PASS = Limit("spark.fleetloom.quotaStepsPerPass", 64)

# Use decimals so that running totals don't depend on how the rows are partitioned.
_COST_TYPE = "decimal(28,8)"
# Minimum saving per step, so that ties and rounding errors can't prevent convergence.
_SHIFT_PENALTY = 1e-6


def _find_best_shifts(candidates: pyarrow.Table) -> pyarrow.Table:
    """Find the optimal shift, in steps, of each cumulative quota by dynamic programming over the factors."""
    candidates = candidates.sort_by([("factor", "descending"), ("shift", "ascending")])
    max_shift = candidates["shift"][-1].as_py() // 2
    shifts = numpy.arange(-max_shift, max_shift + 1)
    quota_cost_matrix, load_cost_matrix = (
        candidates[name].fill_null(math.inf).to_numpy().reshape(-1, 4 * max_shift + 1)
        for name in ("by_quota", "by_sum")
    )
    min_costs = numpy.where(shifts == 0, 0, math.inf)
    backpointers = []
    for quota_costs, load_costs in zip(
        quota_cost_matrix, load_cost_matrix, strict=True
    ):
        path_costs = (
            min_costs[:, None] + quota_costs[2 * max_shift + shifts - shifts[:, None]]
        )
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = (
            path_costs.min(axis=0)
            + load_costs[2 * max_shift + shifts]
            + _SHIFT_PENALTY * abs(shifts)
        )
    # Backtrack from a zero shift: the last cumulative quota is the total number of pairs, which is fixed.
    shift_indices = [max_shift]
    for predecessors in reversed(backpointers):
        shift_indices.append(predecessors[shift_indices[-1]])
    best_shifts = shifts[shift_indices[::-1]]
    factors = candidates.select(["group", "factor", "quota", "through"])[
        :: 4 * max_shift + 1
    ]
    return factors.append_column("shift", [best_shifts[1:]]).append_column(
        "gain", [numpy.diff(best_shifts)]
    )


def _improve_quotas(
    quotas_df: DataFrame,
    offers_df: DataFrame,
    loads_df: DataFrame,
    step_size: int,
    max_shift: int,
) -> DataFrame:
    shifted_df = quotas_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(-2 * max_shift), F.lit(2 * max_shift)))
    )
    lookup_keys_df = shifted_df.selectExpr(
        "*",
        f"quota + shift * {step_size}L AS place",
        f"through + shift * {step_size}L AS rank",
    )
    totals_df = lookup_join(
        lookup_keys_df,
        offers_df.select("group", "factor", "place", "spent"),
        ["group", "factor", "place"],
    )
    totals_df = lookup_join(
        totals_df, loads_df.select("group", "rank", "carried"), ["group", "rank"]
    )

    def delta_sql(total_sql: str) -> str:
        return f"double({total_sql} - max(if(shift = 0, {total_sql}, NULL)) OVER (PARTITION BY group, factor))"

    candidates_df = totals_df.repartition("group").selectExpr(
        *shifted_df.columns,
        f"{delta_sql('if(place = 0, 0, spent)')} AS by_quota",
        f"gap * {delta_sql('if(rank = 0, 0, carried)')} AS by_sum",
    )
    output_schema = (
        quotas_df.select("group", "factor", "quota", "through")
        .schema.add("shift", "long")
        .add("gain", "long")
    )
    best_shifts_df = candidates_df.groupBy("group").applyInArrow(
        _find_best_shifts, output_schema
    )
    updates = {
        "quota": F.expr(f"quota + gain * {step_size}"),
        "through": F.expr(f"through + shift * {step_size}"),
    }
    return materialize(best_shifts_df.withColumns(updates))


def find_min_cost_matching(
    offers_df: DataFrame, loads_df: DataFrame, offer_id: str, load_id: str
) -> DataFrame:
    """Return a minimum-cost maximum matching within each `group`, with the columns of both inputs.

    Offers have a `fixed` cost and a positive `factor`, which should have bounded cardinality.
    """
    offer_totals = {
        "place": running_sum(F.lit(1)),
        "spent": running_sum(F.col("fixed").cast(_COST_TYPE)),
    }
    load_totals = {
        "rank": running_sum(F.lit(1)),
        "carried": running_sum(F.col("load").cast(_COST_TYPE)),
    }
    ranked_offers_df = materialize(
        scan(offers_df, ["group", "factor"], ["fixed", offer_id], offer_totals)
    )
    ranked_loads_df = materialize(
        scan(loads_df, ["group"], ["load", load_id], load_totals)
    )

    factor_window = Window.partitionBy("group").orderBy(F.desc("factor"))
    load_counts_df = ranked_loads_df.groupBy("group").agg(F.count("*").alias("n"))
    factors_df = (
        ranked_offers_df.groupBy("group", "factor")
        .count()
        .join(load_counts_df, "group")
    )
    offer_counts = {
        "so_far": F.sum("count").over(factor_window),
        "offered": F.sum("count").over(Window.partitionBy("group")),
    }
    proportional_share = F.expr(
        "CAST(so_far AS decimal(19)) * least(n, offered) DIV offered"
    )
    initial_quotas_df = factors_df.withColumns(offer_counts).withColumn(
        "through", proportional_share
    )
    quotas_df = materialize(
        initial_quotas_df.withColumn(
            "quota", F.col("through") - F.lag("through", 1, 0).over(factor_window)
        )
    )

    max_shift = max(2, QUOTA_STEPS_PER_PASS.of(offers_df.sparkSession))
    step_size = math.ceil(
        (quotas_df.agg(F.expr("max(least(n, offered - n))")).first()[0] or 0)
        / max_shift
    )
    factor_gap = (F.col("factor") - F.lead("factor", 1, 0).over(factor_window)).alias(
        "gap"
    )
    while step_size > 0:
        quotas_df = _improve_quotas(
            quotas_df.select("group", "factor", "quota", "through", factor_gap),
            ranked_offers_df,
            ranked_loads_df,
            step_size,
            max_shift,
        )
        if quotas_df.filter(F.abs("shift") == max_shift).isEmpty():
            step_size = min(step_size - 1, math.ceil(step_size / math.sqrt(max_shift)))

    selected_df = lookup_join(
        ranked_offers_df,
        quotas_df.select("group", "factor", "quota", "through"),
        ["group", "factor"],
    )
    selected_df = selected_df.filter("place <= quota").select(
        *offers_df.columns, F.expr("through - quota + place AS rank")
    )
    return selected_df.join(ranked_loads_df.drop("carried"), ["group", "rank"]).drop(
        "rank"
    )
