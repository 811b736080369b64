"""Tests that Spark's generated code for feature derivation is small enough to be compiled."""

import re

from tests.support import make_trip
from tripclock.operators.cleaning import derive_features, with_trip_key
from tripclock.operators.frames import add_codegen_barrier, create_small_frame
from tripclock.operators.zones import BUSY_ZONES_SCHEMA, BusyZones
from tripclock.session import HUGE_METHOD_LIMIT_KEY, temporary_options
from tripclock.sources.inputs import read_processed_trips


def test_feature_codegen_stays_within_huge_method_limit(spark, tables, capsys):
    trips = read_processed_trips(spark, tables.add("trips_train", [make_trip()]).dir)
    zones = BusyZones(
        create_small_frame(spark, [("40.7_-74.0", 1, 1.0)], BUSY_ZONES_SCHEMA)
    )
    with temporary_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        derive_features(with_trip_key(trips), zones).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= int(spark.conf.get(HUGE_METHOD_LIMIT_KEY))


def test_codegen_barrier_preserves_partitioning_and_row_order(spark):
    df = spark.range(100, numPartitions=7)
    assert add_codegen_barrier(df).rdd.glom().collect() == df.rdd.glom().collect()
