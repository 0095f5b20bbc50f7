"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

A document can be sampled up to `max_copies` times. Among all random mixes whose expected word counts match
the per-source targets, the maximum-entropy mix multiplies the odds of each possible copy by
exp(tilt * size), with one tilt per source. The tilts minimise the convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  tilt * target

and are found with Newton's method. As a result, upsampled sources favour long documents and downsampled
sources favour short ones. Per-source state stays in DataFrames, so the number of sources is not limited.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.corpus import (
    WORD_PATTERN,
    materialize_to_scratch,
    text_or_empty,
    wrap_rows,
)
from fleetloom.operators.keyed import lookup_join, with_computed_once
from fleetloom.operators.ordered import with_row_number, running_sum, scan
from fleetloom.operators.skew import skew_aware_join

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup_join(sources, weight_lookup, ["source"]).fillna(
            float(default), ["weight"]
        )

    return assign_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that repeats `pattern` across the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources.withColumn("is_null", F.isnull("source")),
            ["is_null", "source"],
            "place",
        )
        pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit(list(map(float, pattern))), pattern_index).alias("weight"),
        )

    return assign_weights


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and bit-identical across reruns."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight (water-filling), redistributing the excess until no more sources reach capacity."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * level)
            )
        level = next_level


def _copy_probability() -> Column:
    """Return the inclusion probability of each possible copy of a document."""
    return 1 / (1 + F.exp(-F.col("tilt") * F.col("size")))


def _expected_copies(max_copies: int) -> Column:
    """Return a document's expected copy count. Zero and full-capacity targets are special-cased, as their tilt would be infinite."""
    return (
        F.when((F.col("size") == 0) | (F.col("target") <= 0), 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(max_copies * _copy_probability())
    )


def _with_tilts(doc_sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's `tilt` using Newton's method.

    Each step is one aggregation over the distinct document sizes of the sources that have not converged.
    The dual's gradient flattens on both sides of zero tilt, so steps starting from zero never overshoot.
    """
    size_counts = materialize_to_scratch(
        doc_sizes.filter("size > 0").groupBy("source", "size").count()
    )
    needs_solving = (F.col("target") > 0) & (
        F.col("target") < F.col("source_size") * max_copies
    )
    state = materialize_to_scratch(
        targets.drop("weight").withColumns(
            {"tilt": F.lit(0.0), "is_open": needs_solving}
        )
    )
    expected_words = F.col("count") * F.col("size") * max_copies * _copy_probability()
    for _ in range(_MAX_NEWTON_STEPS):
        unconverged = state.filter("is_open")
        if unconverged.isEmpty():
            return state.drop("is_open")
        moments = (
            skew_aware_join(size_counts, unconverged, ["source"], "inner")
            .groupBy("source", "source_size", "target", "tilt")
            .agg(
                _deterministic_sum(expected_words).alias("words"),
                _deterministic_sum(
                    expected_words * F.col("size") * (1 - _copy_probability())
                ).alias("bend"),
            )
        )
        gradient = F.col("words") - F.col("target")
        updated = moments.withColumns(
            {
                "tilt": F.col("tilt")
                - F.coalesce(F.try_divide(gradient, F.col("bend")), F.lit(0.0)),
                "is_open": F.abs(gradient)
                > F.greatest(_TOLERANCE * F.col("target"), F.lit(0.5)),
            }
        )
        state = materialize_to_scratch(
            updated.select(*state.columns).union(state.filter("NOT is_open"))
        )
    raise ArithmeticError(f"the tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _pareto_priority(rate: Column) -> Column:
    """Return the Pareto sampling priority. Rounding rates up in ascending priority order respects their fractional parts."""
    fraction = rate - F.floor(rate)
    draw = F.col("draw")
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _with_cutoffs(doc_sizes: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Add `cutoff`, the largest priority to round up, chosen to bring each source closest to its target."""
    rate = _expected_copies(max_copies)
    priority_totals = materialize_to_scratch(
        skew_aware_join(doc_sizes, tilts, ["source"])
        .groupBy("source", _pareto_priority(rate).alias("priority"))
        .agg(
            F.sum("size").alias("words"),
            F.sum(F.floor(rate) * F.col("size")).alias("sure_words"),
        )
    )
    guaranteed = priority_totals.groupBy("source").agg(
        F.sum("sure_words").alias("sure_words")
    )
    shortfalls = materialize_to_scratch(
        lookup_join(tilts, guaranteed, ["source"]).selectExpr(
            "source", "target - sure_words AS missing"
        )
    )
    running_totals = scan(
        priority_totals.filter("priority IS NOT NULL"),
        ["source"],
        ["priority"],
        {"through": running_sum("words")},
    )
    selected = skew_aware_join(
        running_totals, shortfalls, ["source"], row_keys=priority_totals
    ).filter("through - words / 2 <= missing")
    return materialize_to_scratch(
        lookup_join(
            tilts,
            selected.groupBy("source").agg(F.max("priority").alias("cutoff")),
            ["source"],
        )
    )


def _sampling_columns(seed: int) -> dict[str, Column]:
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2.0**52
    return {
        "source": F.col("source"),
        "size": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        "draw": draw,
    }


class SourceMix:
    """A resampled corpus with `budget_share` times the input word count, allocated across sources by weight.

    Each source is capped at `max_copies` times its word count. Excess budget is redistributed by weight, or
    left unused once every source is capped. Each source lands within half a document of its target. Null is
    treated as a regular source, documents without words are never sampled, and duplicate rows get the same
    copy count. The result is deterministic for the same rows and seed, regardless of partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: WeightFunction,
        budget_share: float = 1.0,
        max_copies: int = 2,
        seed: int = 0,
    ):
        self._documents = documents
        self._max_copies = max_copies
        self._seed = seed
        self._sized = materialize_to_scratch(
            wrap_rows(
                documents, doc_id=F.col("doc_id"), **_sampling_columns(seed)
            ).drop("row")
        )
        sources = materialize_to_scratch(
            weights(
                materialize_to_scratch(
                    self._sized.groupBy("source").agg(
                        F.sum("size").alias("source_size")
                    )
                )
            )
        )
        tilts = _with_tilts(
            self._sized, _with_targets(sources, budget_share, max_copies), max_copies
        )
        self._sources = _with_cutoffs(self._sized, tilts, max_copies)

    def _with_copies(self, df: DataFrame) -> DataFrame:
        rate = _expected_copies(self._max_copies)
        extra_copy = F.when(_pareto_priority(rate) <= F.col("cutoff"), 1).otherwise(0)
        joined = skew_aware_join(df, self._sources, ["source"], row_keys=self._sized)
        return joined.withColumns(
            {"rate": rate, "copies": (F.floor(rate) + extra_copy).cast("int")}
        )

    def plan(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and integer `copies` for each row."""
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )
        return self._with_copies(self._sized).select(*columns)

    def rows(self) -> DataFrame:
        """Return each input row, with all its columns, once per sampled copy."""
        with_sizes = with_computed_once(
            wrap_rows(self._documents, **_sampling_columns(self._seed)),
            "size",
            F.col("size"),
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(with_sizes).select("row", copies).select("row.*")
