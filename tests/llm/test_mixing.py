"""Test that source targets match a reference budget allocation and that the mix satisfies its constraints."""

import math
import random
from collections import Counter

import pytest

from fleetloom.llm.mixing import SourceMix, named_weights
from fleetloom.llm.queries import source_mix, build_standard_mix
from tests.llm.corpora import documents, read_rows, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows(plan.select(["doc_id", "size", "source_size", "target"]), expected)
    for source, target in targets.items():
        source_rows = [
            row[1:]
            for row in collect_sorted_rows(plan, "source", "size", "rate", "copies")
            if row[0] == source
        ]
        assert sum(size * rate for size, rate, _ in source_rows) == pytest.approx(
            target, rel=1e-4, abs=0.5
        )
        assert (
            abs(sum(size * copies for size, _, copies in source_rows) - target)
            <= max(size for size, _, _ in source_rows) / 2 + 1
        )
        assert all(
            copies in (math.floor(rate), math.ceil(rate)) and copies <= 2
            for _, rate, copies in source_rows
        )


def test_sample_meets_targets_without_python_on_executors(spark, sample):
    mix = source_mix(spark, sample)
    assert_meets_targets(
        mix.toArrow(), read_rows(sample, columns=["doc_id", "text", "source"])
    )
    assert mix.filter("taken != size * copies").isEmpty()
    assert not any(
        keyword in mix._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )


def test_edge_cases_meet_targets_and_match_planned_copy_counts(
    odd_documents, either_scale
):
    mix = build_standard_mix(odd_documents)
    plan, mixed_df = mix.plan().toArrow(), mix.rows()
    assert_meets_targets(
        plan, collect_sorted_rows(odd_documents, "doc_id", "text", "source")
    )
    planned_counts = Counter(
        (i, size)
        for i, size, copies in collect_sorted_rows(plan, "doc_id", "size", "copies")
        for _ in range(copies)
    )
    assert mixed_df.columns == odd_documents.columns
    assert (
        Counter(
            (i, len(split_words(text)))
            for i, text in collect_sorted_rows(mixed_df, "doc_id", "text")
        )
        == planned_counts
    )


def test_rates_are_exponentially_tilted_and_plan_is_deterministic(spark):
    rng = random.Random(2)
    rows = [
        (i, "w " * rng.randint(1, 60), rng.choice(["up", "down", "down", "unlisted"]))
        for i in range(400)
    ]
    weights = named_weights({"up": 3, "down": 2})
    plan, rerun_plan = (
        SourceMix(df, weights, budget_share=1.1, max_copies=3).plan().toArrow()
        for df in (documents(spark, rows), documents(spark, rows[::-1]).repartition(7))
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(rerun_plan)
    tilts = {
        (s, round(math.log(r / (3 - r)) / n, 8))
        for s, n, r in collect_sorted_rows(plan, "source", "size", "rate")
        if r
    }
    assert len(tilts) == 2 and dict(tilts)["down"] < 0 < dict(tilts)["up"]
