"""Test reports against hand-computed results on small datasets, including ties and thresholds."""

import json
import math
from datetime import date, datetime

import pytest

from tests.support import INF, NAN, make_trip
from tripclock.operators.distances import distribution_distances
from tripclock.plans import analysis, monitoring, preparation, profiling, runs
from tripclock.schema import REQUEST_COLUMNS
from tripclock.session import temporary_options

KM_PER_DEGREE = 6371 * math.pi / 180
USUAL_ZONE = "40.76_-73.99"
USUAL_ROUTE = "40.76_-73.99_to_40.78_-73.97"
NOON = datetime(2016, 3, 14, 12)


def assert_rows(result_df, *expected):
    actual = sorted(result_df.collect(), key=lambda row: str(row[:3]))
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def log(tables, *entries):
    """Write a prediction log and return the data directory.

    Each entry is a batch label, a residual (actual minus predicted) and optional column overrides.
    """
    defaults = make_trip(
        model_used="m", predicted_seconds=500.0, logged_at=datetime(2021, 1, 1)
    )
    rows = [
        defaults
        | {"id": n, "batch_label": label, "actual_seconds": 500 + residual}
        | dict(*overrides)
        for n, (label, residual, *overrides) in enumerate(entries)
    ]
    return tables.add("prediction_log", rows).dir


def make_northbound_trip(degrees, seconds, **overrides):
    coordinates = {
        "pickup_latitude": 40.6,
        "dropoff_latitude": 40.6 + degrees,
        "dropoff_longitude": -73.9855,
    }
    return make_trip(trip_duration=seconds, **coordinates, **overrides)


def make_request(request_id, **overrides):
    body = {name: make_trip(**overrides)[name] for name in REQUEST_COLUMNS}
    return {"request_id": request_id, "body": json.dumps(body, default=str)}


def point(run_id, value, step=0, day=1, name="mae"):
    logged_at = datetime(2021, 1, day)
    return dict(
        run_id=run_id,
        metric_name=name,
        step=step,
        metric_value=value,
        logged_at=logged_at,
    )


def test_drift_requires_error_ratio_strictly_above_threshold(spark, tables):
    entries = [
        ("baseline", 10),
        ("baseline", -30),
        ("at", 30),
        ("Baseline", -31),
        ("open", NAN),
    ]
    assert_rows(
        monitoring.drift_report(spark, log(tables, *entries)),
        ("Baseline", 1, 31, 20, 1.55, True),
        ("at", 1, 30, 20, 1.5, False),
        ("open", 0, None, 20, None, False),
    )


def test_rolling_drift_uses_seven_calendar_day_window(spark, tables):
    daily_errors = [
        ("baseline", 10, 1),
        ("x", 20, 7),
        ("x", 2, 8),
        ("x", 26, 8),
        ("x", INF, 9),
        ("x", 1, 15),
    ]
    entries = [
        (label, error, {"logged_at": datetime(2021, 1, day)})
        for label, error, day in daily_errors
    ]
    assert_rows(
        monitoring.rolling_drift(spark, log(tables, *entries)),
        ("m", date(2021, 1, 1), 1, 10, 10, False),
        ("m", date(2021, 1, 15), 1, 1, 10, False),
        ("m", date(2021, 1, 7), 2, 15, 10, False),
        ("m", date(2021, 1, 8), 3, 16, 10, True),
    )


def test_zone_drift_requires_positive_baseline(spark, tables):
    null_pickup = {"pickup_latitude": None}
    north_pickup = {"pickup_latitude": 40.9}
    entries = [
        ("baseline", 10),
        ("festival_surge", 16),
        ("live", 999),
        ("festival_surge", 5, null_pickup),
    ]
    entries += [("baseline", 0, north_pickup), ("festival_surge", 50, north_pickup)]
    assert_rows(
        monitoring.zone_drift(spark, log(tables, *entries)),
        (USUAL_ZONE, 1, 1, 10, 16, True),
        ("40.9_-73.99", 1, 1, 0, 50, False),
        ("unknown", 0, 1, None, 5, False),
    )


def test_residuals_by_segment(spark, tables):
    overrides = {
        "pickup_datetime": None,
        "pickup_latitude": 40.9,
        "dropoff_latitude": 40.9,
    }
    log(
        tables.add("trips_train", [make_trip()]),
        ("a", 10),
        ("b", -20),
        ("c", 40),
        ("a", -5, overrides),
    )
    assert_rows(
        monitoring.residuals_by_segment(spark, tables.dir),
        ("m", 0, 0, 1, -5, 5, 5, 5),
        ("m", 1, 1, 3, 10, 70 / 3, 20, 36),
    )


def test_recent_predictions_are_ordered_by_id_not_timestamp(spark, tables):
    log(tables, ("a", 1, {"logged_at": datetime(2030, 1, 1)}), ("b", -2), ("c", NAN))
    recent_df = monitoring.recent_predictions(spark, tables.dir, count=2)
    assert_rows(recent_df["position", "id", "absolute_error"], (1, 2, None), (2, 1, 2))


def test_best_run_per_dataset_breaks_ties_by_lowest_run_id(spark, tables):
    def make_run(run_id, dataset_md5, status="FINISHED", **tags):
        tags = list((tags | {"dataset_md5": dataset_md5}).items())
        return {
            "run_id": run_id,
            "run_name": "m",
            "run_status": status,
            "run_tags": tags,
        }

    history = [
        make_run(1, "a"),
        make_run(2, "a"),
        make_run(3, "a"),
        make_run(4, "a", "FAILED"),
        make_run(5, "b"),
        make_run(6, "b"),
    ]
    tables.add(
        "training_runs",
        [*history, make_run(7, "a", backfilled="true"), make_run(8, None)],
    )
    errors = {1: 9.0, 2: 5.0, 3: 5.0, 4: 1.0, 5: 7.0, 7: 1.0, 8: 1.0}
    tables.add(
        "run_metrics",
        [*map(point, errors, errors.values()), point(3, 8.0, name="rmse")],
    )
    best_runs_df = runs.best_run_per_dataset(spark, tables.dir)[
        "dataset_md5", "runs", "best_run_id", "mae", "rmse"
    ]
    assert_rows(best_runs_df, ("a", 3, 2, 5, None), ("b", 1, 5, 7, None))


def test_convergence_uses_latest_metric_per_step(spark, tables):
    curve = [
        point(1, 1.0, 0),
        point(1, 2.0, 25),
        point(1, 9.0, 25, day=2),
        point(1, 5.0, 50),
    ]
    curve += [
        point(1, 5.0, 75),
        point(1, 4.0, 100),
        point(1, 6.0, 100),
        point(1, NAN, 125),
    ]
    tables.add("run_metrics", [*curve, point(2, 3.0, 25), point(2, 3.0, 50)])
    assert_rows(
        runs.run_convergence(spark, tables.dir),
        (1, 4, 50, 5, 100, 6, True),
        (2, 2, 25, 3, 50, 3, False),
    )


def test_value_at_iqr_boundary_is_not_an_outlier(spark, tables):
    tables.add(
        "trips_train",
        [make_trip(passenger_count=n) for n in (-2, -1, 2, 3, 3, 3, 4, 7, 8, None)],
    )
    assert_rows(
        profiling.boxplot_stats(spark, tables.dir).filter(
            "column_name = 'passenger_count'"
        ),
        ("cleaned", "passenger_count", 10, 2.25, 3, 3.75, 1, 6, 0, 0),
        ("processed", "passenger_count", 9, 2, 3, 4, -1, 7, 1, 1),
    )


def test_z_scores_use_imputed_labelled_training_data(spark, tables):
    train = [make_trip(passenger_count=n) for n in (1, 1, 3, 3, 3, 5, 5, None)]
    tables.add(
        "trips_train", [*train, make_trip(passenger_count=99, trip_duration=None)]
    )
    tables.add(
        "trips_test",
        [
            make_trip(id="a", passenger_count=5, vendor_id=4),
            make_trip(passenger_count=None),
        ],
    )
    scores_df = preparation.standardise_features(spark, tables.dir)[
        "id", "z_passenger_count", "z_vendor_id"
    ]
    assert_rows(scores_df, ("a", math.sqrt(2), 3), ("t1", 0, 0))


def test_unseen_levels_are_encoded_as_zeros_and_counted(spark, tables):
    july_night = datetime(2016, 7, 1, 3)
    unseen_pickup = {"pickup_latitude": 40.9}
    tables.add(
        "trips_train",
        [
            make_trip(),
            make_trip(pickup_datetime=NOON),
            make_trip(trip_duration=None, **unseen_pickup),
        ],
    )
    tables.add(
        "trips_test",
        [
            make_trip(id="a"),
            make_trip(id="b", pickup_datetime=july_night, **unseen_pickup),
        ]
        * 2,
    )
    tables.add("trip_requests", [])
    encoded_df = preparation.one_hot_encode(spark, tables.dir).distinct()
    assert sorted(encoded_df.collect()) == [("a", 5, [0, 2, 3, 4]), ("b", 5, [])]
    assert_rows(
        preparation.unseen_level_rates(spark, tables.dir).filter(
            "feature = 'route_zone'"
        ),
        ("requests", "route_zone", 0, 0, 0, 0, None),
        ("test", "route_zone", 4, 2, 2, 1, 0.5),
    )


def test_fits_duration_linearly_on_capped_distance(spark, tables):
    linear_trips = [
        make_northbound_trip(km / KM_PER_DEGREE, seconds)
        for km, seconds in [(0, 60), (10, 160), (500, 1060)]
    ]
    tables.add(
        "trips_train",
        [*linear_trips, make_northbound_trip(1, NAN), make_trip(pickup_datetime=NOON)],
    )
    assert_rows(
        analysis.distance_duration_fit(spark, tables.dir),
        (12, 1, None, None, None),
        (9, 3, 60, 10, 1),
    )


def test_route_duration_profile_and_rush_hour_slowdown(spark, tables):
    duration_by_hour = {7: 300.0, 19: 500.0, 10: 200.0}
    default_route_trips = [
        make_trip(pickup_datetime=NOON.replace(hour=hour), trip_duration=s)
        for hour, s in duration_by_hour.items()
    ]
    tables.add(
        "trips_train",
        [
            *default_route_trips,
            make_northbound_trip(0.1, 0, pickup_datetime=NOON),
            make_northbound_trip(0.1, 50),
        ],
    )
    assert_rows(
        analysis.route_duration_profile(spark, tables.dir).drop("avg_distance_km"),
        ("40.6_-73.99_to_40.7_-73.99", 2, 25, 45, 0),
        (USUAL_ROUTE, 3, 300, 460, 1),
    )
    assert_rows(
        analysis.rush_hour_slowdown(spark, tables.dir),
        ("40.6_-73.99", 1, 1, 50, 0, None),
        (USUAL_ZONE, 2, 1, 400, 200, 2),
    )


def test_external_joins_use_first_reading_per_timestamp_and_are_null_safe(
    spark, tables
):
    readings = [
        (2, "2016-03-14 09:30:00", "snow", 9.0),
        (1, "2016-03-14 09:30:00", "rain", 2.0),
    ]
    columns = "line_no", "pickup_datetime", "weather_type", "precipitation"
    tables.add(
        "weather",
        [dict(zip(columns, row)) for row in [*readings, (3, None, "RAIN", NAN)]],
    )
    tables.add(
        "traffic",
        [{"line_no": 1, "pickup_zone": USUAL_ZONE, "dropoff_zone": "40.78_-73.97"}],
    )
    other_trips = [
        make_trip(pickup_datetime=None),
        make_northbound_trip(0.1, 10, pickup_datetime=NOON),
    ]
    tables.add(
        "trips_train", [make_trip(), make_northbound_trip(0.1, 80), *other_trips]
    ).add("trips_test", [])
    assert_rows(
        analysis.duration_by_weather(spark, tables.dir),
        ("RAIN", "unknown", 0, 1, 720, None),
        ("rain", "morning", 0, 2, 400, 2),
        ("unknown", "afternoon", 0, 1, 10, None),
    )
    assert_rows(
        analysis.external_match_rates(spark, tables.dir),
        ("train", "2016-03", 3, 2, 1, 1, 1),
        ("train", "unknown", 1, 1, 1, 1, 0),
    )


def test_preview_sorts_nan_after_numbers_and_nulls_last(spark, tables):
    tables.add(
        "trips_train",
        [make_trip(trip_duration=s) for s in (None, NAN, INF, 1.0, 1.0)]
        + [make_trip(id="T")],
    )
    preview = profiling.preview_trips(spark, tables.add("trips_test", []).dir).collect()
    assert [f"{row.position} {row.id} {row.trip_duration}" for row in preview] == [
        "1 T 720.0",
        "2 t1 1.0",
        "3 t1 1.0",
        "4 t1 inf",
        "5 t1 nan",
    ]


def test_feature_drift_compares_cleaned_training_trips_with_valid_requests(
    spark, tables
):
    train = [make_trip(passenger_count=n) for n in (1, 2, 9, None)]
    tables.add(
        "trips_train", [*train, make_trip(passenger_count=4, trip_duration=None)]
    )
    requests = [
        make_request(1, passenger_count=6),
        make_request(2, passenger_count=3, pickup_datetime=NOON),
    ]
    tables.add(
        "trip_requests", [*requests, requests[0], make_request(3, passenger_count=10)]
    )
    report_df = monitoring.feature_drift_report(spark, tables.dir)
    assert report_df.count() == 25
    assert_rows(
        report_df.filter("feature RLIKE 'passenger|part_of_day|vendor'"),
        ("passenger_count", "number", 4, 2, 3, 4.5, 0.5),
        ("pickup_part_of_day", "category", 4, 2, None, None, 0.5),
        ("vendor_id", "number", 4, 2, 1, 1, 0),
    )


def test_distribution_distances_are_correct_across_range_partitions(spark):
    df = spark.range(1000).selectExpr(
        "id AS x", "double(NULL) AS y", "string(id) AS level"
    )
    with temporary_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        distances_df = distribution_distances(
            {"a": df, "b": df.filter("x >= 700")}, ["x", "y"], ["level"]
        )
    assert_rows(
        distances_df,
        ("level", "category", 1000, 300, None, None, 0.7),
        ("x", "number", 1000, 300, 499.5, 849.5, 0.7),
        ("y", "number", 0, 0, None, None, None),
    )
