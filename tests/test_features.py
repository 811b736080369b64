import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from tests.support import (
    INF,
    NAN,
    make_table_df,
    collect_rows,
    make_trip,
    make_trips_df,
)
from tripclock.operators import enrichment, features
from tripclock.operators.cleaning import derive_features
from tripclock.operators.zones import find_busy_zones
from tripclock.plans.features import request_features, weather_enrichment
from tripclock.schema import TARGET


def derive_feature_rows(spark, *trips):
    return collect_rows(
        derive_features(features.process_trips(make_trips_df(spark, *trips)))
    )


def test_derives_expected_features_for_known_trip(spark):
    (row,) = derive_feature_rows(spark, make_trip())
    assert row["haversine_distance"] == pytest.approx(3.245, abs=0.001)
    assert row["manhattan_distance"] == pytest.approx(0.045)
    assert row["bearing"] == pytest.approx(31.4, abs=0.1)
    assert [row[f"pickup_{part}"] for part in features.DATE_PARTS] == [9, 0, 3, 14, 1]
    assert (row["pickup_season"], row["pickup_part_of_day"]) == ("spring", "morning")
    assert row["route_zone"] == "40.76_-73.99_to_40.78_-73.97"
    assert row["distance_hour_interaction"] == row["haversine_distance"] * 9
    assert not [name for name in row if name.startswith("dropoff_")]


def test_distance_is_symmetric_and_handles_extreme_coordinates(spark):
    def make_trip_between(trip_id, pickup, dropoff):
        columns = (
            "pickup_latitude",
            "pickup_longitude",
            "dropoff_latitude",
            "dropoff_longitude",
        )
        return make_trip(id=trip_id, **dict(zip(columns, (*pickup, *dropoff))))

    origin, destination = (40.7, -74.0), (40.8, -73.9)
    trips = make_trips_df(
        spark,
        make_trip_between("a out", origin, destination),
        make_trip_between("b back", destination, origin),
        make_trip_between("c stay", origin, origin),
        make_trip_between("d antipode", origin, (-40.7, 106.0)),
        make_trip_between("e absurd", (1e308, -1e308), (-1e308, 1e308)),
    )
    rows = collect_rows(features.add_location_features(features.process_trips(trips)))
    outbound, inbound, stationary, antipode, extreme = rows
    assert outbound["haversine_distance"] == inbound["haversine_distance"]
    assert (
        stationary["haversine_distance"],
        stationary["bearing"],
        stationary["same_zone"],
    ) == (0, 0, 1)
    assert antipode["haversine_distance"] == pytest.approx(math.pi * 6371)
    assert math.isfinite(extreme["haversine_distance"] + extreme["manhattan_distance"])
    assert all(0 <= row["bearing"] < 360 for row in rows)


def test_zones_follow_binary_half_to_even_rounding(spark):
    rng = random.Random(1)
    latitudes = [step / 200 for step in range(-36_000, 36_001)]
    latitudes += [rng.uniform(-90, 90) for _ in range(2000)] + [
        -0.0,
        -0.004,
        12345678.9,
        3e12,
    ]
    trips = make_trips_df(
        spark, *(make_trip(pickup_latitude=value) for value in latitudes)
    )
    zones_df = features.add_zones(trips).select("pickup_latitude", "pickup_zone")
    for latitude, zone in zones_df.collect():
        rounded_latitude = math.copysign(round(latitude * 100) / 100, latitude)
        assert zone == f"{rounded_latitude!r}_-73.99"


def test_holidays_match_us_federal_calendar(spark):
    days = [datetime(1980, 1, 1, 23) + timedelta(days=n) for n in range(61 * 365)]
    trips = make_trips_df(spark, *(make_trip(pickup_datetime=day) for day in days))
    holidays = features.add_calendar_features(trips).where("pickup_is_holiday = 1")
    expected = USFederalHolidayCalendar().holidays(pd.Timestamp(1980, 1, 1), days[-1])
    assert {row["pickup_datetime"].date() for row in collect_rows(holidays)} == set(
        expected.date
    )


def test_feature_steps_skip_missing_columns(spark):
    trips = make_trips_df(spark, make_trip())
    no_latitude_df = trips.drop("dropoff_latitude")
    assert (
        features.add_location_features(no_latitude_df).columns == no_latitude_df.columns
    )
    assert features.add_interaction_features(trips).columns == trips.columns
    no_dropoff_time_df = features.add_calendar_features(trips.drop("dropoff_datetime"))
    assert "pickup_season" in no_dropoff_time_df.columns
    assert "dropoff_season" not in no_dropoff_time_df.columns


def test_clipping_runs_after_derivation_and_preserves_nulls_and_target(spark):
    outlier, missing = derive_feature_rows(
        spark,
        make_trip(id="a", pickup_latitude=10.0, passenger_count=0, trip_duration=-5.0),
        make_trip(
            id="b", pickup_latitude=NAN, pickup_longitude=INF, passenger_count=None
        ),
    )
    assert (outlier["pickup_latitude"], outlier["pickup_zone"]) == (40.5, "10.0_-73.99")
    assert (outlier["haversine_distance"], outlier["distance_hour_interaction"]) == (
        100,
        2400,
    )
    assert (outlier["passenger_count"], outlier[TARGET]) == (1, -5)
    assert (
        missing["pickup_latitude"]
        is missing["pickup_longitude"]
        is missing["passenger_count"]
        is None
    )


def test_flag_encoding(spark):
    flags = {"Y": 1, " y ": 1, "\xa0Y\t": 1, "N": 0, "yes": 0, "Ｙ": 0, "": 0, None: 0}
    rows = derive_feature_rows(
        spark, *(make_trip(id=repr(flag), store_and_fwd_flag=flag) for flag in flags)
    )
    assert {row["id"]: row["store_and_fwd_flag"] for row in rows} == {
        repr(flag): code for flag, code in flags.items()
    }


def test_enrich_is_noop_for_unusable_lookup_tables(spark):
    trips = make_trips_df(spark, make_trip())
    weather = make_table_df(spark, "weather", [{"line_no": 1, "temperature": 3.0}])
    unusable = [
        None,
        weather.limit(0),
        weather.drop("pickup_datetime"),
        weather.select("station"),
    ]
    assert all(enrichment.enrich(trips, lookup_df) is trips for lookup_df in unusable)


def test_enrich_supports_route_and_time_join_keys(spark):
    trips = features.add_zones(
        make_trips_df(spark, make_trip(), make_trip(id="t2", pickup_datetime=None))
    )
    lookup_df = spark.createDataFrame(
        [("40.76_-73.99_to_40.78_-73.97", "2016-03-14 09:30:00", 17.0, 1.0)],
        "route_zone string, pickup_datetime string, average_speed double, trip_duration double",
    )
    enriched = enrichment.enrich(trips, lookup_df)
    assert [(r["average_speed"], r[TARGET]) for r in collect_rows(enriched)] == [
        (17, 720),
        (None, 720),
    ]
    with pytest.raises(ValueError, match="average_speed"):
        enrichment.enrich(enriched, lookup_df)


def test_weather_csv_is_deduplicated_keeping_first_row_per_key(spark, tables, tmp_path):
    tables.add("trips_train", [make_trip()])
    lines = [
        "pickup_datetime,temperature",
        "2016-03-14 09:30:00,9",
        "2016-03-14 09:30:00,1",
    ]
    (tmp_path / "data" / "weather.csv").write_text("\n".join(lines))
    (row,) = collect_rows(weather_enrichment(spark, tables.dir))
    assert (row["temperature"], row["weather_type"]) == (9, None)


def test_find_busy_zones_keeps_ties(spark):
    trips = make_trips_df(
        spark, make_trip(), make_trip(pickup_latitude=41.0, dropoff_latitude=None)
    )
    assert find_busy_zones(trips, 0.9).count() == 3
