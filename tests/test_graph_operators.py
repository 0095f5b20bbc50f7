"""Tests for conflict resolution, event spacing, connected components and shortest paths against brute force."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from fleetloom.operators import paths
from fleetloom.operators.components import connected_components
from fleetloom.operators.paths import cheapest_paths
from fleetloom.operators.rivals import with_rivals
from fleetloom.operators.settlement import CLAIMS_PER_TASK, settle_claims, with_episodes
from fleetloom.operators.spacing import with_blocker
from fleetloom.queries import bookings
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    utc,
)

START = utc("2026-01-01")
CLAIMS_SCHEMA = "vin string, line_id long, driver_id string, daily_rate double, start_date timestamp, end_date timestamp"


def make_random_claims(count):
    """Generate claims that are often adjacent, tied or duplicated; some are open-ended, zero-length or inverted."""
    rng, claims = random.Random(5), []
    for line_id in range(count):
        start = rng.randrange(40)
        duration = rng.choice([None, -9, -1, 0, 1, 1, 2, 2, 3, 5])
        end = None if duration is None else START + timedelta(days=start + duration)
        vin = rng.choice(["hot"] * 8 + ["a", str(line_id)])
        driver = rng.choice("xxyz")
        claims.append(
            (
                vin,
                line_id,
                driver,
                float(rng.randrange(6)),
                START + timedelta(days=start),
                end,
            )
        )
    return claims


def find_conflicting_claims(claim, claims):
    """Return other drivers' overlapping claims on the same vehicle, highest daily rate first."""
    vin, _, driver, _, start, end = claim
    candidates = [other for other in claims if other[0] == vin and other[2] != driver]
    conflicts = [
        other
        for other in candidates
        if (end is None or other[4] < end) and (other[5] is None or start < other[5])
    ]
    return sorted(conflicts, key=lambda other: (-other[3], other[1]))


def reference_claim_resolution(claims):
    accepted, rejected_by = [], {}
    for claim in sorted(claims, key=lambda claim: -claim[3]):
        higher_rate_conflicts = [
            other
            for other in find_conflicting_claims(claim, accepted)
            if other[3] > claim[3]
        ]
        rejected_by[claim[1]] = (
            higher_rate_conflicts[0][1] if higher_rate_conflicts else None
        )
        if not higher_rate_conflicts:
            accepted.append(claim)
    return rejected_by


def test_counts_conflicts_and_finds_highest_rate_conflict(spark, either_path):
    claims, expected = make_random_claims(150), []
    for claim in claims:
        conflicts = find_conflicting_claims(claim, claims)
        expected.append(
            (
                claim[1],
                len(conflicts),
                *((conflicts[0][3], conflicts[0][1]) if conflicts else (None, None)),
            )
        )
    result_df = with_rivals(spark.createDataFrame(claims, CLAIMS_SCHEMA), ["vin"])
    assert_same_rows(
        result_df.select("line_id", "rivals", "best_rival_rate", "best_rival_line"),
        expected,
    )


def test_claim_resolution_matches_sequential_reference(spark, either_path):
    claims = make_random_claims(70)
    assert_same_rows(
        settle_claims(spark.createDataFrame(claims, CLAIMS_SCHEMA), ["vin"]),
        reference_claim_resolution(claims).items(),
    )


def test_resolves_duplicate_claims_exceeding_per_task_limit(spark, settings):
    settings({CLAIMS_PER_TASK.setting: "5"})
    claims = [
        (vin, 100 * copy + line_id, *rest)
        for copy in range(12)
        for vin, line_id, *rest in make_random_claims(12)
    ]
    assert_same_rows(
        settle_claims(spark.createDataFrame(claims, CLAIMS_SCHEMA), ["vin"]),
        reference_claim_resolution(claims).items(),
    )


def test_chained_claim_outcomes_alternate_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    day = timedelta(days=1)
    claims = [
        (
            vin,
            line_offset + step,
            f"driver {step}",
            float(-step),
            START + step * day,
            START + (step + 2) * day,
        )
        for vin, line_offset in (("a", 0), ("b", 1000), ("c", 2000))
        for step in range(200)
    ]
    expected = [
        (line_id, line_id - 1 if line_id % 2 else None) for _, line_id, *_ in claims
    ]
    assert_same_rows(
        settle_claims(spark.createDataFrame(claims, CLAIMS_SCHEMA), ["vin"]), expected
    )


def test_conflict_resolution_on_edge_case_data(spark, awkward):
    columns = [
        "source_file",
        "vin",
        "line_id",
        "driver_id",
        "daily_rate",
        "start_date",
        "end_date",
    ]
    rows = collect_sorted_rows(
        run_reference_query("assignment_values", awkward), *columns
    )
    claims = [((row[0], row[1]), *row[2:]) for row in rows if None not in row[:-1]]
    rejected_by = reference_claim_resolution(claims)
    lower_rate_claims = [
        claim
        for claim in claims
        if any(other[3] > claim[3] for other in find_conflicting_claims(claim, claims))
    ]
    expected = [
        (line_id, vin, rejected_by[line_id] is None, rejected_by[line_id])
        for (_, vin), line_id, *_ in lower_rate_claims
    ]
    assert_same_rows(bookings.assignment_conflict_resolution(spark, awkward), expected)


def test_enforces_minimum_spacing_for_key_with_dense_events(spark, either_path):
    rng = random.Random(2)
    minute_offsets = [("dense", rng.randrange(0, 900, 10)) for _ in range(200)]
    minute_offsets += [("few", offset) for offset in (0, 40, 80, 140, 500)]
    events = [
        (key, START + timedelta(minutes=offset), line_id)
        for line_id, (key, offset) in enumerate(minute_offsets)
    ]
    last_accepted, expected = {}, []
    for key, event_time, line_id in sorted(events):
        is_blocked = key in last_accepted and event_time - last_accepted[key][
            0
        ] < timedelta(hours=1)
        expected.append((line_id, last_accepted[key][1] if is_blocked else None))
        if not is_blocked:
            last_accepted[key] = event_time, line_id
    events_df = spark.createDataFrame(
        events, "key string, time timestamp, line_id long"
    )
    result_df = with_blocker(events_df, "key", "time", 3600)
    assert_same_rows(result_df.select("line_id", "blocked_by"), expected)


def reference_components(edges):
    components = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return components


@pytest.mark.parametrize("node_type", [int, str])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, either_path, node_type
):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(1001, 1080)]
    edges = [
        tuple(map(node_type, edge))
        for edge in chain + star + [(7000, 7000), (8000, 8001), (8001, 8000)]
    ]
    random.Random(1).shuffle(edges)
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, ["source", "target"]))
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_pools_contain_driver_and_vehicle_of_every_assignment(spark, sample):
    assignments = collect_sorted_rows(
        run_reference_query("assignment_history", sample), "driver_id", "vin"
    )
    expected = []
    for pool in reference_components(
        [(("DRIVER", driver), ("VEHICLE", vin)) for driver, vin in assignments]
    ):
        vins = [
            member_id for member_type, member_id in pool if member_type == "VEHICLE"
        ]
        expected += [
            (*member, min(vins), len(vins), len(pool) - len(vins)) for member in pool
        ]
    assert_same_rows(bookings.driver_vehicle_pools(spark, sample), expected)


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(9), range(40)
    edge_costs = {
        edge: float(rng.randint(1, 9))
        for edge in itertools.permutations(nodes, 2)
        if rng.random() < 0.05
    }
    min_costs = defaultdict(lambda: math.inf, edge_costs)
    for via, a, b in itertools.product(nodes, repeat=3):
        min_costs[a, b] = min(min_costs[a, b], min_costs[a, via] + min_costs[via, b])
    sampled_pairs = rng.sample(list(itertools.permutations(nodes, 2)), 300)
    pairs = [("whole", *pair) for pair in sampled_pairs] + [("no links", 1, 2)]
    edges = [
        ("whole", *edge, cost, 1.0, False) for edge, cost in edge_costs.items()
    ] + [("no pairs", 1, 2, 1.0, 1.0, False)]
    pairs += [("with a way out", 100, target) for target in (101, 102, 103)]
    edges += [
        ("with a way out", 100, 100 + step, float(step % 7), 1.0, step == 8)
        for step in (1, 2, 8)
    ]
    pair_schema = "area string, source long, target long"
    result_df = cheapest_paths(
        spark.createDataFrame(pairs, pair_schema),
        spark.createDataFrame(
            edges, f"{pair_schema}, cost double, length double, leaves boolean"
        ),
        ["area"],
    )
    expected = [
        (*pair, min_costs[pair] if min_costs[pair] < math.inf else None, True)
        for pair in sampled_pairs
    ] + [(1, 2, None, True)]
    expected += [(100, 101, 1.0, True), (100, 102, 2.0, False), (100, 103, None, False)]
    assert_same_rows(result_df.drop("length", "path"), expected)
    for source, target, cost, length, path, _ in collect_sorted_rows(
        result_df.filter("source < 100 AND cost IS NOT NULL")
    ):
        assert (path[0], path[-1], len(path) - 1) == (source, target, length)
        assert sum(edge_costs[edge] for edge in itertools.pairwise(path)) == cost


def test_path_searches_in_one_area_are_spread_across_partitions(spark):
    pair_exprs = "'depot' AS area", "id AS source", "id + 1 AS target"
    pairs_df, edges_df = (spark.range(1000).selectExpr(*pair_exprs) for _ in range(2))
    result_df = cheapest_paths(
        pairs_df,
        edges_df.selectExpr("*", "1D AS cost", "1D AS length", "false AS leaves"),
        ["area"],
    )
    partition_sizes = [
        count
        for _, count in result_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 500


def test_edge_replication_stays_bounded_with_many_sources(spark, monkeypatch):
    original_search = paths._AreaGraph.paths
    monkeypatch.setattr(
        paths._AreaGraph, "paths", lambda *args: original_search(*args)[:1]
    )
    pairs_df = spark.range(100).selectExpr(
        "id AS area", "explode(sequence(0L, 319L)) AS source", "source + 1 AS target"
    )
    edges_df = pairs_df.filter("source = 0").selectExpr(
        "*", "1D AS cost", "1D AS length", "false AS leaves"
    )
    one_row_per_replica_df = cheapest_paths(pairs_df, edges_df, ["area"])
    assert 100 <= one_row_per_replica_df.count() < 200


def test_non_overlapping_claim_groups_form_separate_episodes(spark):
    day_offsets = [(0, 2), (1, 3), (3, 5), (4, 4), (9, 8), (10, None), (90, 91)]
    intervals = [
        [None if day is None else START + timedelta(days=day) for day in bounds]
        for bounds in day_offsets
    ]
    claims_df = spark.createDataFrame(
        [
            ("hot", line_id, "x", 1.0, *bounds)
            for line_id, bounds in enumerate(intervals)
        ],
        CLAIMS_SCHEMA,
    )
    episodes = collect_sorted_rows(
        with_episodes(claims_df, ["vin"]), "line_id", "_episode"
    )
    assert [episode_id for _, episode_id in episodes] == [1, 1, 2, 2, 3, 4, 4]
