"""Resolve conflicting claims so that a claim can only be displaced by one that is itself accepted."""

from collections.abc import Iterator, Sequence

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import union_all
from fleetloom.operators.ordered import preceding_max, running_sum, scan
from fleetloom.operators.rivals import with_bounds, with_rivals
from fleetloom.operators.skew import measure_skew
from fleetloom.session import Limit, pickle_module_by_value
from fleetloom.storage.scratch import materialize

pickle_module_by_value(__name__)

CLAIMS_PER_TASK = Limit("spark.fleetloom.settledClaimsPerTask", 50_000)

_CLAIMS_PER_REFRESH = 512


def _find_block_starts(claims: pyarrow.Table) -> numpy.ndarray:
    return numpy.flatnonzero(claims["_place"].to_numpy() == 1)


def _find_displacing_claims(
    rate: numpy.ndarray, driver: numpy.ndarray, start: numpy.ndarray, end: numpy.ndarray
) -> numpy.ndarray:
    """Return the index of the first accepted claim that displaces each claim, or -1 if there is none.

    Claims must be sorted by descending rate. Two binary searches over the unresolved claims, ordered
    by start time, bound the range of possible overlaps.
    """
    displacers = numpy.full(len(rate), -1)
    by_start = numpy.argsort(start)
    for offset in range(0, len(rate), _CLAIMS_PER_REFRESH):
        by_start = by_start[(by_start >= offset) & (displacers[by_start] < 0)]
        chunk = slice(offset, offset + _CLAIMS_PER_REFRESH)
        lower_bounds = numpy.maximum.accumulate(end[by_start]).searchsorted(
            start[chunk], side="right"
        )
        upper_bounds = start[by_start].searchsorted(end[chunk])
        for i, (low, high) in enumerate(
            zip(lower_bounds.tolist(), upper_bounds.tolist(), strict=True), offset
        ):
            if displacers[i] < 0:
                candidates = by_start[low:high]
                outbid = (
                    (start[i] < end[candidates])
                    & (rate[candidates] < rate[i])
                    & (driver[candidates] != driver[i])
                )
                displacers[candidates[outbid & (displacers[candidates] < 0)]] = i
    return displacers


def _settle_whole_blocks(claims: pyarrow.Table) -> pyarrow.RecordBatch:
    """Accept each block's claims in descending rate order, skipping those displaced by an accepted claim."""
    line_ids, rate, start, end = (
        claims[name].to_numpy() for name in ("line_id", "daily_rate", "_from", "_until")
    )
    driver = claims["driver_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_accepted = numpy.ones(len(line_ids), bool)
    displaced_by = numpy.zeros(len(line_ids), numpy.int64)
    block_starts = _find_block_starts(claims)
    for block in map(slice, block_starts, [*block_starts[1:], len(line_ids)]):
        if block.stop - block.start > 1:
            displacers = _find_displacing_claims(
                rate[block], driver[block], start[block], end[block]
            )
            is_accepted[block], displaced_by[block] = (
                displacers < 0,
                line_ids[block][displacers],
            )
    return pyarrow.record_batch(
        {
            "line_id": line_ids,
            "displaced_by": pyarrow.array(displaced_by, mask=is_accepted),
        }
    )


def _settle_batches(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    """Settle complete blocks, buffering each batch's last block because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        claims = pyarrow.Table.from_batches([*buffered, batch])
        if last_block_start := _find_block_starts(claims)[-1]:
            yield _settle_whole_blocks(claims.slice(0, last_block_start))
        buffered = claims.slice(last_block_start).to_batches()
    if buffered:
        yield _settle_whole_blocks(pyarrow.Table.from_batches(buffered))


def _settle_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_claims = (
        with_bounds(blocks).repartition(*keys).sortWithinPartitions(*keys, "_place")
    )
    projected = sorted_claims.select(
        "line_id", "driver_id", "daily_rate", "_from", "_until", "_place"
    )
    return projected.mapInArrow(_settle_batches, "line_id long, displaced_by long")


def with_episodes(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_episode`, numbering each group's islands of overlapping claims. Rivals always share an episode."""
    order_by = ["_from", "line_id"]
    skew = measure_skew(claims, keys)
    scanned = scan(
        with_bounds(claims), keys, order_by, {"_reached": preceding_max("_until")}, skew
    )
    follows_gap = F.expr("int(coalesce(_from >= _reached, true))")
    return scan(
        scanned, keys, order_by, {"_episode": running_sum(follows_gap)}, skew
    ).select(*claims.columns, "_episode")


def settle_claims(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `line_id` with `displaced_by`: the highest-rate accepted rival that outbids it, or null.

    Groups are split at time gaps into episodes, which are settled in parallel. A claim depends only on
    claims with higher rates, so each episode is processed in descending rate order, one bounded block
    per task and iteration. Beyond that block, claims that no unresolved claim outbids are also accepted,
    such as duplicates of an accepted claim. Claims displaced by any accepted claim are then removed from
    the remainder. Only episodes larger than one block need more than the first step.
    """
    claims, keys = materialize(with_episodes(claims, keys)), [*keys, "_episode"]
    block_size = CLAIMS_PER_TASK.of(claims.sparkSession)
    columns = [*keys, "line_id", "driver_id", "daily_rate", "start_date", "end_date"]
    is_outbid = F.expr("coalesce(best_rival_rate > daily_rate, false)")
    unresolved, results = claims.select(*columns), []

    def remove_displaced(candidates: DataFrame, accepted: DataFrame) -> DataFrame:
        combined = union_all(
            [
                accepted.select(*columns, F.lit(True).alias("_stands")),
                candidates.select(*columns),
            ]
        )
        checked = materialize(
            with_rivals(combined, keys, competes=F.col("_stands")).filter(
                "_stands IS NULL"
            )
        )
        results.append(
            checked.filter(is_outbid).selectExpr(
                "line_id", "best_rival_line AS displaced_by"
            )
        )
        return checked.filter(~is_outbid).select(*columns)

    while True:
        with_sort_key = unresolved.withColumn("_cheapness", -F.col("daily_rate"))
        ranked = materialize(
            scan(
                with_sort_key,
                keys,
                ["_cheapness", "line_id"],
                {"_place": running_sum(F.lit(1))},
            )
        )
        top = ranked.filter(f"_place <= {block_size}")
        remaining = ranked.filter(f"_place > {block_size}")
        if remaining.isEmpty():
            return union_all([_settle_blocks(top, keys), *results])
        settled = materialize(_settle_blocks(top, keys))
        remaining = remove_displaced(
            remaining,
            top.join(settled.filter("displaced_by IS NULL"), "line_id", "left_semi"),
        )
        compared = materialize(with_rivals(remaining, keys))
        newly_accepted = compared.filter(~is_outbid)
        unresolved = remove_displaced(compared.filter(is_outbid), newly_accepted)
        results += [settled, newly_accepted.select("line_id")]
