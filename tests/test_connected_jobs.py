"""Integration tests for dependent jobs, from file ingestion to model serving and error monitoring."""

import json
from datetime import date, datetime

import pytest

from tests.support import make_trip
from tests.test_sources import HEADER
from tripclock.models.tracking import Tracker
from tripclock.models.training import Trainer
from tripclock.operators.frames import union_with_label
from tripclock.plans import training
from tripclock.schema import REQUEST_COLUMNS
from tripclock.settings import SQUARED, BoostingSettings, Settings
from tripclock.streaming.predictions import stream_batch_summary

FAST_SETTINGS = Settings(
    boosting=BoostingSettings(trees=3, learning_rate=0.9, loss=SQUARED)
)


def make_csv_bytes(*lines):
    return "\n".join([HEADER, *lines]).encode()


def make_request(request_id, **overrides):
    trip = make_trip(**overrides)
    body = {
        name: trip[name] for name in (*REQUEST_COLUMNS, "algorithm") if name in trip
    }
    return {"request_id": request_id, "body": json.dumps(body, default=str)}


def test_backtest_trains_only_on_earlier_months(spark, tables, workspace):
    durations = {1: [100, 200, 900], 3: [300, 5000], 4: [7000], 5: [None]}
    rows = [
        make_trip(pickup_datetime=datetime(2021, month, 1), trip_duration=seconds)
        for month in durations
        for seconds in durations[month]
    ]
    tables.add("trips_train", rows[:3])
    assert training.backtest_models(
        spark, tables.dir, workspace.path, FAST_SETTINGS
    ).isEmpty()
    tables.add("trips_train", [*rows[3:], make_trip(pickup_datetime=None)])
    result = sorted(
        training.backtest_models(spark, tables.dir, workspace.path, FAST_SETTINGS)
        .drop("id")
        .collect()
    )
    march, april = date(2021, 3, 1), date(2021, 4, 1)
    assert [row[:4] for row in result] == [
        (march, 300, 3, 200),
        (march, 5000, 3, 200),
        (april, 7000, 5, 300),
    ]
    assert result[0][4:] == result[1][4:] == pytest.approx((400, 399.8))
    assert Tracker(workspace).runs().count() == 4 and not workspace.has("models")
