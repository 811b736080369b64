"""Streams give the batch answer however their input is cut, ordered and interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import read_arrow, make_trip
from tripclock.sources.inputs import MAX_BYTES_PER_TRIGGER_KEY, read_table
from tripclock.sources.tables import Table
from tripclock.streaming import (
    predictions,
    trips,
)
from tripclock.streaming.runner import TRIGGER_INTERVAL_KEY


@pytest.fixture
def run_in_portions(spark, awkward_dir, tables, out_dir, monkeypatch):
    """Deliver a third of each table and run; deliver the rest, crash once, and run to the end.

    The crash comes at the worst moment: a batch is stored, but the stream has not yet noted that.
    """

    def then_crash(write):
        def write_and_crash(*arguments, **notes):
            write(*arguments, **notes)
            raise OSError("lost")

        return write_and_crash

    def run(job, *names):
        def deliver(third):
            for name in names:
                rows = read_arrow(awkward_dir, name)
                tables.add(name, rows.take(list(range(third, len(rows), 3))))

        deliver(2)
        job(spark, tables.dir, out_dir)
        deliver(0)
        deliver(1)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            for write in (Table.append, Table.replace):
                patched.setattr(Table, write.__name__, then_crash(write))
            job(spark, tables.dir, out_dir)
        return job(spark, tables.dir, out_dir)

    spark.conf.set(MAX_BYTES_PER_TRIGGER_KEY, "1")
    yield run
    spark.conf.unset(MAX_BYTES_PER_TRIGGER_KEY)


def test_match_keys_that_turn_hot_on_either_side_are_salted(spark, tables, workspace):
    def asked(number, vendor):
        return make_trip(
            id=number, vendor_id=vendor, batch_label="live", predicted_seconds=700.0
        )

    tables.add("prediction_log", []).add("trips_train", [])
    assert predictions.stream_match_actuals(spark, tables.dir, workspace.path).isEmpty()
    tables.add("prediction_log", [asked(n, vendor=1) for n in range(5000)])
    tables.add(
        "trips_train",
        [make_trip(id=str(n), vendor_id=2, trip_duration=0) for n in range(4000)],
    )
    assert predictions.stream_match_actuals(spark, tables.dir, workspace.path).isEmpty()
    saved = workspace.table("matched_actuals").note("hot_keys")
    assert [side["ways"] for side in saved] == [[8], [8]]

    tables.add("prediction_log", [asked(5000, vendor=2)])
    tables.add("trips_train", [make_trip(), make_trip(), make_trip(trip_duration=-1.0)])
    pairs = predictions.stream_match_actuals(spark, tables.dir, workspace.path)
    errors = dict(pairs.groupBy("absolute_error").count().collect())
    assert errors == {20: 5000, 701: 5000, 700: 4000}


def test_with_a_trigger_interval_a_stream_keeps_running(spark, tables, workspace):
    def wait_for(count):
        table = workspace.table("daily_faults")
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().first().trips == count):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    tables.add("trips_train", [make_trip()])
    spark.conf.set(TRIGGER_INTERVAL_KEY, "1 second")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            trips.stream_quality_counts, spark, tables.dir, workspace.path
        )
        try:
            wait_for(1)
            tables.add("trips_train", [make_trip()])
            wait_for(2)
        finally:
            spark.conf.unset(TRIGGER_INTERVAL_KEY)
            for query in spark.streams.active:
                query.stop()
