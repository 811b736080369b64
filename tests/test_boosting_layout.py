"""Tests for partitioning training data across boosting tasks."""

import pytest
from pyspark.sql import functions as F

from tripclock.models.boosting import BoostedTrees, grow
from tripclock.models.feature_sets import FeatureSet
from tripclock.models.passes import MIN_TASK_ROWS_KEY, repartition_training_rows
from tripclock.schema import TARGET
from tripclock.session import temporary_options
from tripclock.settings import BoostingSettings


@pytest.fixture
def trips(spark):
    """Return skewed synthetic trips: half on one route, half on 10,000 routes of three trips each."""
    route = "IF(id < 30000, 'busy', string(id % 10000)) AS route"
    duration = f"double(id % 50 + IF(id < 30000, 20, 0)) AS {TARGET}"
    return spark.range(60_000).selectExpr(
        "double(id % 1000) km", "'dry' sky", route, duration
    )


def test_rare_routes_are_colocated_and_hot_route_spans_all_partitions(trips):
    partitioned_df = repartition_training_rows(trips, 4, ["sky", "route"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = partitioned_df.toPandas()
    partitions_per_route = rows.groupby("route").task.nunique()
    assert partitions_per_route.pop("busy") == 4 and (partitions_per_route == 1).all()
    assert len(rows) == 60_000 and rows.task.value_counts().max() < 19_000


def test_partitioning_by_route_does_not_change_trees(spark, trips):
    features = FeatureSet("toy", ["km"], ["sky"], ["route"])
    baseline = BoostedTrees.begin(trips, features, BoostingSettings(trees=2))
    partitioned = baseline.begin_again(baseline.settings)
    grow(trips, [baseline])
    with temporary_options(spark, {MIN_TASK_ROWS_KEY: "15000"}):
        grow(trips, [partitioned])
    assert partitioned == baseline and partitioned.importances()["route"] > 0
