"""Tests for estimates, predictions and recommendations against held-out data and brute-force references."""

import itertools
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from fleetloom.analytics.refuelling import get_plausible_legs
from fleetloom.analytics.workshop import workshop_visits
from fleetloom.cleaning.telemetry import usable_readings
from fleetloom.models import crewing, driving, fuel_use, routes, service_interval
from fleetloom.operators import paths
from fleetloom.queries import forecasts
from fleetloom.queries.driving import approx_active_vehicles
from fleetloom.queries.lineage import Fleet
from fleetloom.sources.schemas import READING_SCHEMA
from tests.support import (
    assert_same_rows,
    data_folder,
    run_reference_query,
    collect_sorted_rows,
    utc,
)

APRIL = utc("2026-04-01")
LARGE_DATA_FOLDER = data_folder("sf0.1")


def test_approx_active_vehicle_counts_are_within_five_percent(spark):
    readings_pdf = run_reference_query("usable_readings", LARGE_DATA_FOLDER).to_pandas()
    timestamps = readings_pdf.moment.dt
    periods = {
        "DAY": timestamps.strftime("%Y-%m-%d"),
        "MONTH": timestamps.strftime("%Y-%m"),
        "ALL": lambda _: "ALL",
    }
    exact_counts = {
        (level, period): (len(group), group.vin.nunique(), group.known_driver.nunique())
        for level, labels in periods.items()
        for period, group in readings_pdf.groupby(labels)
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_active_vehicles(spark, LARGE_DATA_FOLDER))
    }
    assert estimates.keys() == exact_counts.keys()
    for period, (count, *distinct_counts) in exact_counts.items():
        assert estimates[period][0] == count
        assert list(estimates[period][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_fuel_predictions_outperform_global_median_baseline(spark, sample):
    legs_pdf = run_reference_query("refuel_legs", sample).to_pandas()
    legs_pdf = legs_pdf.query("0 < distance_km <= 5000 and 1 <= fuel_liters <= 1000")
    train_pdf = legs_pdf[legs_pdf.fill_time < "2026-04-01"]
    predictions_pdf = forecasts.fuel_use_prediction(spark, sample).toPandas()
    assert sorted(predictions_pdf.line_id) == sorted(
        legs_pdf.drop(train_pdf.index).line_id
    )

    def median_relative_error(liters):
        return (liters / predictions_pdf.actual_liters - 1).abs().median()

    baseline_liters = (
        predictions_pdf.distance_km
        / (train_pdf.distance_km / train_pdf.fuel_liters).median()
    )
    assert median_relative_error(predictions_pdf.predicted_liters) < min(
        0.05, median_relative_error(baseline_liters) / 3
    )


def test_fuel_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward
):
    fleet = Fleet(spark, awkward)
    legs_df = get_plausible_legs(fleet.raw("fuel_transactions"))
    altered_df = legs_df.withColumn(
        "fuel_liters",
        F.when(F.col("fill_time") < APRIL, F.col("fuel_liters")).otherwise(77.0),
    )
    original_predictions, altered_predictions = (
        collect_sorted_rows(
            fuel_use.predict_fuel_use(df, fleet.registry, APRIL),
            "line_id",
            "predicted_liters",
        )
        for df in (legs_df, altered_df.repartition(7))
    )
    assert original_predictions == altered_predictions and all(
        0 < liters < math.inf for _, liters in original_predictions
    )
    untrained_predictions_df = fuel_use.predict_fuel_use(
        legs_df, fleet.registry, utc("1900-01-01")
    )
    assert all(
        0 < liters < math.inf
        for (liters,) in collect_sorted_rows(
            untrained_predictions_df, "predicted_liters"
        )
    )


def test_service_predictions_outperform_median_baseline_without_data_leakage(
    spark, sample
):
    visits_pdf = run_reference_query("workshop_visits", sample).to_pandas(
        date_as_object=False
    )
    history_pdf = visits_pdf.query("service_day < '2026-01-01'")
    interval_days = (
        history_pdf.sort_values("service_day").groupby("vin").service_day.diff().dt.days
    )
    result_df = forecasts.next_service_prediction(spark, sample)
    predictions_pdf = result_df.toPandas()
    assert set(predictions_pdf.vin) == set(
        history_pdf.vin[interval_days.dropna().index]
    )
    mae = (predictions_pdf.actual_days - predictions_pdf.predicted_days).abs().mean()
    assert (
        mae < 0.65 * (predictions_pdf.actual_days - interval_days.median()).abs().mean()
    )
    history_df = workshop_visits(Fleet(spark, sample).schedule()).where(
        "service_date < '2026-01-01'"
    )
    history_only_result_df = service_interval.predict_next_service(
        history_df, date(2026, 1, 1)
    )
    assert collect_sorted_rows(
        history_only_result_df, "vin", "predicted_days"
    ) == collect_sorted_rows(result_df, "vin", "predicted_days")


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_auc_matches_speeding_rate_baseline_without_data_leakage(spark):
    readings_pdf = (
        run_reference_query("usable_readings", LARGE_DATA_FOLDER)
        .to_pandas()
        .query("0 <= speed <= 200 and moment < '2026-04-01'")
    )
    speeding_stats_pdf = (
        (readings_pdf.speed > 110)
        .groupby(readings_pdf.known_driver)
        .agg(["mean", "size"])
    )
    result_df = forecasts.driver_speeding_risk(spark, LARGE_DATA_FOLDER)
    scored_pdf = (
        result_df.toPandas()
        .set_index("driver_id")
        .join(speeding_stats_pdf, how="outer")
    )
    assert (
        scored_pdf.risk.between(0, 1).all()
        and (scored_pdf.history_readings == scored_pdf["size"]).all()
    )
    labeled_pdf = scored_pdf.dropna()
    labels = labeled_pdf.sped_in_april.astype(bool)
    assert (
        area_under_curve(labeled_pdf.risk, labels)
        > area_under_curve(labeled_pdf["mean"], labels) - 0.01
    )
    history_only_result_df = driving.predict_speeding_risk(
        Fleet(spark, LARGE_DATA_FOLDER)
        .readings()
        .where(F.col("event_timestamp") < APRIL),
        APRIL.date(),
    )
    assert collect_sorted_rows(
        history_only_result_df, "driver_id", "risk"
    ) == collect_sorted_rows(result_df, "driver_id", "risk")


def test_segments_have_lower_inertia_than_speed_quartiles(spark, sample):
    drivers_pdf = forecasts.driver_behaviour_segments(spark, sample).toPandas()
    features = drivers_pdf[["mean_speed", "speeding_share", "night_share"]]
    scaled = features / features.std(ddof=0)

    def compute_inertia(cluster_labels):
        return (
            ((scaled - scaled.groupby(cluster_labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled.groupby(drivers_pdf.segment).mean()
    nearest_segment = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.mean_speed.is_monotonic_increasing
    )
    assert (nearest_segment == drivers_pdf.segment).mean() >= 0.95
    assert compute_inertia(drivers_pdf.segment) < compute_inertia(
        pandas.qcut(drivers_pdf.mean_speed, 4, labels=False)
    )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.driver_behaviour_segments,
        forecasts.driver_speeding_risk,
        forecasts.route_optimisation,
    ],
)
def test_models_return_rows_on_small_edge_case_dataset(spark, awkward, query):
    assert collect_sorted_rows(query(spark, awkward))


@pytest.mark.parametrize("speeders", [0, 4, 5])
def test_risk_stays_bounded_with_few_positive_labels(spark, speeders):
    def make_monthly_readings(driver, month, speeding_count):
        speeds = [150] * speeding_count + [60] * (40 - speeding_count)
        return [
            ("AB123456", f"DRV_{driver}", speed, None, None, f"2026-{month:02d}-05")
            for speed in speeds
        ]

    rows = [
        row
        for driver in range(30)
        for row in make_monthly_readings(driver, 2, 15 - driver // 2)
    ]
    rows += [
        row
        for driver in range(30)
        for row in make_monthly_readings(driver, 3, 5 if driver < speeders else 4)
    ]
    risks_pdf = driving.predict_speeding_risk(
        usable_readings(spark.createDataFrame(rows, READING_SCHEMA)), APRIL.date()
    ).toPandas()
    assert risks_pdf.risk.between(0, 1, inclusive="neither").all()
    assert risks_pdf.risk.mean() < (speeders + 1) / 30


def make_cell_edges_df(spark, rows, extra_schema=""):
    coordinate_rows = [
        (*(index / routes.CELLS_PER_DEGREE for index in (*a, *b)), *rest)
        for a, b, *rest in rows
    ]
    df = spark.createDataFrame(
        coordinate_rows, f"y double, x double, to_y double, to_x double{extra_schema}"
    )
    source = routes.get_cell_id("y", "x").alias("source")
    target = routes.get_cell_id("to_y", "to_x").alias("target")
    return df.select(source, target, *df.columns[4:])


def make_roads_df(spark, edges):
    rows = [(*edge, 1.0, seconds) for edge, seconds in edges.items()]
    return make_cell_edges_df(spark, rows, ", km double, seconds double")


def test_fastest_routes_across_tiles_match_floyd_warshall(spark):
    rng = random.Random(9)
    cells = [(20 * y, 20 * x) for y in range(-4, 5) for x in range(-2, 7)]
    adjacent_pairs = [
        pair for pair in itertools.permutations(cells, 2) if math.dist(*pair) < 30
    ]
    edges = {
        pair: rng.uniform(1, 10) ** 3 for pair in adjacent_pairs if rng.random() < 0.35
    }
    min_seconds = defaultdict(lambda: math.inf, edges)
    for via, a, b in itertools.product(cells, repeat=3):
        min_seconds[a, b] = min(
            min_seconds[a, b], min_seconds[a, via] + min_seconds[via, b]
        )
    pairs = [(a, b) for a, b in itertools.permutations(cells, 2) if rng.random() < 0.2]
    result_df = routes.find_fastest_routes(
        make_cell_edges_df(spark, pairs * 2), make_roads_df(spark, edges)
    )
    expected = [
        (*pair, min_seconds[pair]) for pair in pairs if min_seconds[pair] < math.inf
    ]
    assert_same_rows(
        result_df.drop("route_km", "route"),
        make_cell_edges_df(spark, expected, ", route_seconds double"),
    )


def test_finds_long_detour_and_prefers_it_to_slow_direct_road(spark):
    detour = [(y, 0) for y in range(71)] + [(y, 1) for y in range(70, -1, -1)]
    edges = dict.fromkeys(itertools.pairwise(detour), 1.0)
    for direct_edge in ({}, {((0, 0), (0, 1)): 500.0}):
        result_df = routes.find_fastest_routes(
            make_cell_edges_df(spark, [((0, 0), (0, 1))]),
            make_roads_df(spark, edges | direct_edge),
        )
        assert collect_sorted_rows(result_df, "route_seconds") == [(141.0,)]


def test_areas_over_edge_limit_skip_in_memory_search_and_return_same_routes(
    spark, settings, monkeypatch
):
    highway = [(0, 0), (0, 40), (0, 80), (0, 160), (0, 320)]
    edges = dict.fromkeys(itertools.pairwise(highway), 1.0)
    edges |= {
        ((0, 0), (0, 320)): 9.0,
        ((0, 80), (0, 0)): 1.0,
        ((900, 0), (900, 1)): 2.0,
    }
    pairs = [
        ((0, 0), (0, 320)),
        ((0, 40), (0, 320)),
        ((0, 0), (900, 1)),
        ((900, 0), (900, 1)),
    ]
    requests_df = make_cell_edges_df(spark, pairs)
    roads_df = make_roads_df(spark, edges)
    expected = collect_sorted_rows(routes.find_fastest_routes(requests_df, roads_df))
    original_search = routes.cheapest_paths
    edge_counts = []

    def search_spy(pairs_df, edges_df, area_keys):
        edge_counts.extend(
            row["count"]
            for row in edges_df.join(pairs_df, area_keys, "left_semi")
            .groupBy(*area_keys)
            .count()
            .collect()
        )
        return original_search(pairs_df, edges_df, area_keys)

    monkeypatch.setattr(routes, "cheapest_paths", search_spy)
    settings({"spark.fleetloom.maxAreaLinks": "3"})
    result_df = routes.find_fastest_routes(requests_df, roads_df)
    assert_same_rows(result_df, expected)
    assert collect_sorted_rows(result_df, "route_seconds") == [(2.0,), (3.0,), (4.0,)]
    assert max(edge_counts) <= 3


def test_skips_search_for_target_in_another_connected_component(spark, monkeypatch):
    edges = dict.fromkeys(
        itertools.pairwise((0, 30 * step) for step in range(9)), 1.0
    ) | {((5, 0), (5, 1)): 1.0}
    requests_df = make_cell_edges_df(spark, [((0, 0), (5, 1)), ((0, 0), (0, 30))])
    original_search = routes.cheapest_paths
    pair_counts = []

    def search_spy(pairs_df, edges_df, area_keys):
        pair_counts.append(pairs_df.count())
        return original_search(pairs_df, edges_df, area_keys)

    monkeypatch.setattr(routes, "cheapest_paths", search_spy)
    assert collect_sorted_rows(
        routes.find_fastest_routes(requests_df, make_roads_df(spark, edges)),
        "route_seconds",
    ) == [(1.0,)]
    assert pair_counts == [1]


def test_long_routes_in_dense_network_are_exact_with_bounded_materializations(
    spark, settings, monkeypatch
):
    rng = random.Random(4)
    cells = list(itertools.product(range(3), range(150)))
    edges = {
        pair: rng.uniform(1, 9)
        for pair in itertools.permutations(cells, 2)
        if math.dist(*pair) < 1.5
    }
    requests_df = make_cell_edges_df(
        spark, itertools.permutations([(0, 0), (1, 64), (2, 90), (2, 149)], 2)
    )
    roads_df = make_roads_df(spark, edges)
    original_materialize = paths.materialize
    call_counter = itertools.count()
    expected = collect_sorted_rows(routes.find_fastest_routes(requests_df, roads_df))

    def materialize_spy(df):
        assert next(call_counter) < 40
        return original_materialize(df)

    monkeypatch.setattr(paths, "materialize", materialize_spy)
    settings({paths.AREA_LINKS.setting: "1800"})
    assert_same_rows(routes.find_fastest_routes(requests_df, roads_df), expected)
    assert len(expected) == 12


def cell_centre(cell_index):
    return (cell_index + 0.5) / routes.CELLS_PER_DEGREE


def make_trip_rows(vin, cells, interval_minutes):
    timestamps = (
        datetime(2026, 1, 1) + timedelta(minutes=interval_minutes * step)
        for step in itertools.count()
    )
    return [
        (vin, "DRV_1", 60, cell_centre(y), cell_centre(x), str(ts))
        for (y, x), ts in zip(cells, timestamps, strict=False)
    ]


def test_reroutes_around_restricted_zone_and_infers_roads_from_sparse_readings(spark):
    detour = [(0, 0), (1, 1), (1, 2), (1, 3), (0, 4)]
    sparse_cells = [(50, 0), (50, 4), (50, 8)]
    rows = (
        make_trip_rows("THROUGH1", [(0, x) for x in range(5)], 2)
        + make_trip_rows("QUICK001", detour, 1.5)
        + make_trip_rows("SLOW0001", detour, 5)
    )
    rows += make_trip_rows("TRAPPED1", [(0, 1), (0, 2)], 2) + make_trip_rows(
        "SPARSE01", sparse_cells, 6
    )
    zone_rows = [
        (
            "Depot",
            cell_centre(0) - 0.001,
            cell_centre(0) + 0.001,
            cell_centre(2) - 0.001,
            cell_centre(2) + 0.001,
        )
    ]
    zones_df = spark.createDataFrame(
        zone_rows, ["zone_name", "min_lat", "max_lat", "min_long", "max_long"]
    )
    proposals_df = routes.propose_routes(
        spark.createDataFrame(rows, READING_SCHEMA), zones_df
    )
    detour_route, sparse_route = (
        " ".join(f"{cell_centre(y)},{cell_centre(x)}" for y, x in cells)
        for cells in (detour, sparse_cells)
    )
    assert collect_sorted_rows(proposals_df, "vin", "advice", "route") == [
        ("QUICK001", "KEEP", detour_route),
        ("SLOW0001", "FASTER", detour_route),
        ("SPARSE01", "KEEP", sparse_route),
        ("THROUGH1", "REROUTE", detour_route),
        ("TRAPPED1", "NO_ROUTE", None),
    ]


def paired(spark, drivers, vehicles):
    return crewing.match_drivers_to_vehicles(
        spark.createDataFrame(
            drivers,
            ["region", "driver_id", "daily_rate", "strikes_per_day", "fuel_factor"],
        ),
        spark.createDataFrame(
            vehicles, "region string, vin string, liters_per_km double"
        ),
    ).toPandas()


def test_assigns_expensive_fuel_efficient_driver_to_high_consumption_vehicle(spark):
    drivers = [
        ("R", "dear", 1000.0, 0.0, 0.8),
        ("R", "cheap 1", 300.0, 0.0, 1.0),
        ("R", "cheap 2", 300.0, 0.0, 1.0),
    ]
    matches_pdf = paired(
        spark, drivers, [("R", "frugal", 0.05), ("R", "thirsty", 0.45)]
    )
    assert dict(zip(matches_pdf.vin, matches_pdf.driver_id, strict=True)) == {
        "frugal": "cheap 1",
        "thirsty": "dear",
    }
    assert matches_pdf.expected_daily_cost.sum() == pytest.approx(6835)


def test_driver_vehicle_matching_minimizes_total_cost(spark, either_path):
    rng, costs = random.Random(6), crewing.Costs()
    region_sizes = {
        "EVEN": (5, 5),
        "MORE DRIVERS": (14, 4),
        "FEW SPARE": (9, 6),
        "MORE VEHICLES": (3, 30),
        "NOBODY": (0, 2),
    }
    drivers = [
        (
            region,
            f"{region} {i}",
            rng.uniform(300, 900),
            rng.random(),
            rng.randint(6, 14) / 10,
        )
        for region, (count, _) in region_sizes.items()
        for i in range(count)
    ]
    vehicles = [
        (region, f"{region} {i}", rng.uniform(0.05, 0.5))
        for region, (_, count) in region_sizes.items()
        for i in range(count)
    ]
    matches_pdf = paired(spark, drivers, vehicles)
    assert matches_pdf.vin.is_unique and matches_pdf.driver_id.is_unique
    assert matches_pdf.region.value_counts().to_dict() == {
        region: min(size) for region, size in region_sizes.items() if min(size)
    }
    for region, pairs in matches_pdf.groupby("region"):
        fuel_costs = (
            numpy.array([row[2] for row in vehicles if row[0] == region])
            * costs.km_per_day
            * costs.fuel_per_liter
        )
        cost_matrix = numpy.array(
            [
                row[2] + row[3] * costs.per_strike + row[4] * fuel_costs
                for row in drivers
                if row[0] == region
            ]
        )
        cost_matrix = cost_matrix if len(cost_matrix) == len(pairs) else cost_matrix.T
        candidate_matchings = numpy.array(
            list(itertools.permutations(range(cost_matrix.shape[1]), len(pairs)))
        )
        assert pairs.expected_daily_cost.sum() == pytest.approx(
            cost_matrix[range(len(pairs)), candidate_matchings].sum(axis=1).min()
        )
