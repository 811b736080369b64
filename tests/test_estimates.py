"""Tests that approximate and randomised jobs stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, run_sql, make_trip
from tripclock.operators.sketches import frequent_values
from tripclock.plans import preparation, profiling
from tripclock.plans.profiling_sql import TIME_UNITS_CTE
from tripclock.plans.shared_sql import CLEANED_CTES, TRIPS_CTE


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    return run_sql(data_dir, f"WITH {TRIPS_CTE} FROM train").to_pandas()


def assert_rank_within(values, estimate, q, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (q - rank_error) * len(values) - 1


def test_column_percentiles(spark, data_dir, trips):
    rows = collect_rows(profiling.approx_trip_quantiles(spark, data_dir))
    assert len(rows) == 36
    for row in rows:
        values = trips[row["column_name"]].dropna()
        assert row["value_count"] == len(values)
        assert_rank_within(values, row["estimate"], row["percent"] / 100, 0.001)


def test_zone_and_hour_percentiles(spark, data_dir, trips):
    grouped = trips.dropna(subset="trip_duration").groupby(
        ["pickup_zone", "pickup_hour"]
    )
    groups = {key: values.to_numpy() for key, values in grouped.trip_duration}
    for row in collect_rows(profiling.approx_zone_hour_medians(spark, data_dir)):
        values = groups.pop((row["pickup_zone"], row["pickup_hour"]))
        assert row["trips"] == len(values)
        assert_rank_within(values, row["median_seconds"], 0.5, 0.01)
        assert_rank_within(values, row["p90_seconds"], 0.9, 0.01)
    assert not groups


def test_distinct_counts(spark, data_dir, trips):
    months = trips.pickup_datetime.dt.strftime("%Y-%m").fillna("unknown")
    periods = dict(list(trips.groupby(months))) | {"all": trips}
    for period, count, *estimates in profiling.approx_level_counts(
        spark, data_dir
    ).collect():
        rows = periods.pop(period)
        assert count == len(rows)
        exact = rows[["id", "pickup_zone", "route_zone"]].nunique().tolist()
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)
    assert not periods


def test_distinct_counts_ignore_duplicates(spark, medium_dir, tables):
    duplicated_dir = tables.copy(medium_dir, "trips_train", "trips_train").dir
    estimates = (
        profiling.approx_level_counts(spark, path)
        for path in (medium_dir, duplicated_dir)
    )
    assert_same_rows(*(df.drop("trips") for df in estimates))


def test_frequent_routes(spark, data_dir, trips):
    exact = trips.route_zone.value_counts()
    total = exact.sum()
    rows = collect_rows(profiling.approx_frequent_routes(spark, data_dir))
    assert {row["route_zone"] for row in rows} >= set(
        exact[exact >= total / 1000].index
    )
    for row in rows:
        assert row["total_trips"] == total
        assert exact[row["route_zone"]] >= total / 2000
        assert abs(row["estimated_trips"] - exact[row["route_zone"]]) <= total / 2000


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CAST(CASE WHEN id % 1000 < 3 THEN id % 1000 ELSE id + 1000 END AS string) AS value"
    df = spark.range(0, 10**6, numPartitions=3).selectExpr(value_expr)
    result = frequent_values(df, "value", share=0.001)
    rows = collect_rows(result)
    assert [row["value"] for row in rows] == ["0", "1", "2"]
    assert all(1000 <= row["estimate"] <= 1250 for row in rows)


def test_median_confidence_intervals_match_bootstrap(spark, data_dir):
    durations = (
        run_sql(data_dir, f"WITH {TRIPS_CTE}, {TIME_UNITS_CTE} FROM timed")
        .to_pandas()
        .dropna()
    )
    groups = dict(list(durations.groupby(["time_unit", "unit_value"]).trip_duration))
    rng = np.random.default_rng(0)
    for row in collect_rows(profiling.median_duration_intervals(spark, data_dir)):
        values = np.sort(groups.pop((row["time_unit"], row["unit_value"])))
        n = len(values)
        assert (row["trips"], row["median_seconds"]) == (n, np.median(values))
        assert row["low_seconds"] <= row["median_seconds"] <= row["high_seconds"]
        bootstrap_ranks = np.median(rng.integers(0, n, (1000, n)), axis=1)
        tolerance = 0.2 * math.sqrt(n) + 1
        interval_ranks = np.quantile(bootstrap_ranks, [0.025, 0.975])
        for name, rank in zip(("low_seconds", "high_seconds"), interval_ranks):
            min_rank = max(int(rank - tolerance), 0)
            max_rank = min(math.ceil(rank + tolerance), n - 1)
            assert values[min_rank] <= row[name] <= values[max_rank]
    assert not groups


def test_density_curve(spark, data_dir):
    sql = f"WITH {CLEANED_CTES} SELECT haversine_distance FROM cleaned_train"
    values = run_sql(data_dir, sql).column(0).to_numpy()
    curve = (
        profiling.distance_density_curve(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    points = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2)
    exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))
    assert curve.distance_km.tolist() == pytest.approx(points)
    assert curve.bandwidth.tolist() == pytest.approx([bandwidth] * 200)
    assert curve.density.tolist() == pytest.approx(exact, abs=exact.max() / 1000)


def test_map_points_match_source_pickups_and_dropoffs(spark, data_dir, trips):
    points = profiling.map_point_sample(spark, data_dir).toPandas()
    for kind, sampled_points in points.groupby("point_kind"):
        assert sorted(sampled_points.sample_no) == list(range(1, 1001))
        source_points = trips[
            ["id", f"{kind}_latitude", f"{kind}_longitude", f"{kind}_datetime"]
        ]
        source_points = source_points.drop_duplicates().set_axis(
            points.columns[2:], axis=1
        )
        assert len(sampled_points.merge(source_points)) == 1000
    pickup_times = (
        points[points.point_kind == "pickup"].point_time,
        trips.pickup_datetime,
    )
    sample_freq, source_freq = (
        times.dt.month.value_counts(normalize=True) for times in pickup_times
    )
    assert (sample_freq - source_freq).abs().max() < 0.07


def test_scatter_sample_returns_all_rows_of_small_table(spark, data_dir):
    sql = f"""WITH {TRIPS_CTE} SELECT id, haversine_distance, trip_duration,
        coalesce(haversine_distance > 0 AND trip_duration > 0, false) AS plottable FROM train"""
    assert_same_rows(profiling.scatter_sample(spark, data_dir), run_sql(data_dir, sql))


def test_large_scatter_sample_has_exact_size_and_proportional_duplicates(spark, tables):
    unique_trips = [
        make_trip(id=f"t{i}", trip_duration=float(i)) for i in range(100_000)
    ]
    tables.add("trips_train", unique_trips).add(
        "trips_train", [make_trip(id="copy")] * 50_000
    )
    sample = profiling.scatter_sample(spark, tables.dir).toArrow().to_pandas()
    non_duplicates = sample[sample.id != "copy"]
    assert len(sample) == 100_000 and non_duplicates.id.is_unique
    assert len(non_duplicates) / len(sample) == pytest.approx(2 / 3, abs=0.005)
    assert non_duplicates.trip_duration.mean() == pytest.approx(50_000, rel=0.01)


def test_holdout_split_keeps_valid_trips_and_is_balanced_across_months(spark, data_dir):
    split = preparation.holdout_split(spark, data_dir)
    sql = "SELECT id, pickup_datetime, trip_duration FROM trips_train WHERE isfinite(trip_duration)"
    assert_same_rows(split.drop("subset"), run_sql(data_dir, sql))
    rows = split.toPandas()
    is_holdout = rows.subset == "holdout"
    assert is_holdout.sum() == math.ceil(len(rows) / 5)
    by_month = is_holdout.groupby(rows.pickup_datetime.dt.month).agg(["size", "mean"])
    assert by_month[by_month["size"] >= 500]["mean"].between(0.14, 0.26).all()
