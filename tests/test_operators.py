"""Tests comparing generic operators with brute-force implementations on skewed and edge-case data."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_same_rows, collect_column, collect_rows
from tripclock.operators import profiling, sampling
from tripclock.operators.frames import create_small_frame
from tripclock.operators.joins import (
    BROADCAST_LIMIT_KEY,
    HotKeys,
    Lookup,
    as_of_join,
    fits_broadcast,
)
from tripclock.operators.metrics import format_metrics, regression_metrics
from tripclock.operators.quantiles import column_quantiles, grouped_order_statistics
from tripclock.operators.ranking import number_duplicates, add_row_index
from tripclock.operators.tasks import run_concurrently, merge_summaries
from tripclock.operators.versions import content_version

QUANTILES = (0.01, 0.25, 0.5, 0.9)


def make_partitioned_df(spark, rows, schema, partitions=7):
    return create_small_frame(spark, rows, schema).repartition(partitions)


def make_edge_case_samples():
    rng = np.random.default_rng(3)
    return {
        "wide": rng.standard_cauchy(5000) * 1e3,
        "neighbours": 40.75 + rng.integers(0, 100_000, 5000) * np.spacing(40.75),
        "one hot value": np.concatenate(
            [np.full(2000, 7.0), rng.normal(7, 1e-6, 3000)]
        ),
        "extremes": np.array(
            [-1e308, -1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e295, 1e308]
        ),
        "single": np.array([3.0]),
    }


def test_column_quantiles_are_exact(spark):
    samples = make_edge_case_samples() | {"empty": np.array([])}
    padded = [
        [*v.tolist(), NAN, INF, *[None] * (5001 - len(v))] for v in samples.values()
    ]
    schema = ", ".join(f"`{name}` double" for name in samples)
    result = column_quantiles(
        make_partitioned_df(spark, zip(*padded), schema), list(samples), QUANTILES
    )
    assert result.pop("empty").quantile(0.5) is None
    for name, stats in result.items():
        assert stats.count == len(samples[name])
        for q in (0, *QUANTILES, 1):
            expected = np.quantile(samples[name], q)
            assert stats.quantile(q) == pytest.approx(expected, rel=1e-15, abs=0)
    with pytest.raises(ValueError, match="not among those computed"):
        column_quantiles(spark.range(10**6, 10**6 + 99), ["id"], [])["id"].quantile(0.5)


@pytest.mark.parametrize("window_rows", [10, 10**6], ids=["by buckets", "by values"])
def test_grouped_quantiles_are_exact(spark, window_rows):
    samples = make_edge_case_samples() | {None: np.arange(10.0)}
    rows = [
        (key, value, 2.0)
        for key, values in samples.items()
        for value in values.tolist()
    ]
    rows += [("wide", NAN, 9.0), ("only unknown", None, 9.0), ("single", 3.0, None)]
    samples["single"] = np.array([3.0, 3.0])
    positions = {f"q{i}": (lambda n, q=q: (n - 1) * q) for i, q in enumerate(QUANTILES)}
    df = make_partitioned_df(spark, rows, "key string, x double, y double")
    result = grouped_order_statistics(
        df, ["key"], "x", positions, "n", {"m": "y"}, window_rows
    )
    assert {row.key: list(row[1:]) for row in result.collect()} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, QUANTILES), 2], rel=1e-15, abs=0
        )
        for key, values in samples.items()
    }


def test_skew_join_spreads_hot_key_without_changing_result(
    spark, nothing_fits_a_broadcast
):
    key = (
        F.when(F.col("id") % 3 == 0, None)
        .when(F.col("id") % 3 == 1, 5)
        .otherwise(F.col("id"))
    )
    skewed_df = spark.range(0, 30_000, numPartitions=16).select(key.alias("key"))
    values = {None: "null", 5: "hot", 8: "cold", -1: "unused"}
    lookup = Lookup.of(
        create_small_frame(spark, values.items(), "key bigint, value string"), ["key"]
    )
    assert not lookup.small
    assert len(HotKeys.find(skewed_df, ["key"]).fingerprints) == 2

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = collect_rows(
            lookup.attach(skewed_df).withColumn("task", F.spark_partition_id())
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(joined) == 30_000
    assert all(row["value"] == values.get(row["key"]) for row in joined)
    assert len({row["task"] for row in joined if row["key"] == 5}) > 2


def test_broadcast_size_estimate_includes_string_bytes(spark):
    spark.conf.set(BROADCAST_LIMIT_KEY, "1000")
    try:
        assert fits_broadcast(create_small_frame(spark, [("x",)], "text string"))
        assert not fits_broadcast(
            create_small_frame(spark, [("x" * 1000,)], "text string")
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_KEY)


def test_as_of_join_handles_gaps_and_skewed_timestamps(spark):
    rng = random.Random(5)
    epoch = datetime(1970, 1, 1)
    right_times = sorted(
        {epoch + timedelta(seconds=rng.randint(-9000, 9000)) for _ in range(25)}
    )
    left_times = [
        epoch + timedelta(seconds=rng.uniform(-12_000, 12_000)) for _ in range(1500)
    ]
    right_times += [datetime(1970, 6, 1), datetime(1970, 6, 2), datetime(1990, 1, 1)]
    left_times += [epoch + timedelta(days=days) for days in range(-40, 400, 7)]
    left_times += [
        *right_times,
        None,
        datetime(2030, 1, 1),
        *[right_times[7] + timedelta(seconds=1)] * 5000,
    ]
    right_rows = [(None, -1), *((time, i) for i, time in enumerate(right_times))]
    joined = as_of_join(
        make_partitioned_df(spark, zip(left_times), "asked timestamp_ntz"),
        "asked",
        make_partitioned_df(spark, right_rows, "known timestamp_ntz, value int"),
        "known",
    )

    def make_expected_row(time):
        index = -1 if time is None else bisect.bisect_right(right_times, time) - 1
        matched = (None, None) if index < 0 else (right_times[index], index)
        return dict(zip(("asked", "known", "value"), (time, *matched)))

    assert_same_rows(joined, list(map(make_expected_row, left_times)))


def test_row_index_follows_code_point_order_across_partitions(spark):
    words = [f"w{n * 7919 % 3001}" for n in range(3001)] + [
        "",
        "Z",
        "é",
        "\uffff",
        "\U0001f695",
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = add_row_index(
            make_partitioned_df(spark, zip(words), "word string"), ["word"], "at"
        )
        assert indexed_df.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert dict(indexed_df.collect()) == {
        word: index for index, word in enumerate(sorted(words))
    }


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    counts = {"hot": 1001, "exactly full": 100, None: 101, "single": 1}
    df = make_partitioned_df(spark, zip(Counter(counts).elements()), "key string")
    numbers_by_key = defaultdict(list)
    for key, number in number_duplicates(df, per_task=100).collect():
        numbers_by_key[key].append(number)
    assert {k: sorted(v) for k, v in numbers_by_key.items()} == {
        key: list(range(1, count + 1)) for key, count in counts.items()
    }


def test_sample_is_deterministic_with_exact_size_and_proportional_duplicates(spark):
    rows = [(n,) for n in range(6000)] + [(-1,)] * 3000
    samples = [
        collect_rows(
            sampling.sample_rows(
                make_partitioned_df(spark, data, "n int", partitions), 900, seed=42
            )
        )
        for data, partitions in ((rows, 1), (rows[::-1], 5))
    ]
    assert samples[0] == samples[1]
    assert sorted(row["sample_no"] for row in samples[0]) == list(range(1, 901))
    counts = Counter(row["n"] for row in samples[0])
    assert 240 < counts.pop(-1) < 360
    assert set(counts.values()) == {1}
    small_df = make_partitioned_df(spark, [(1,), (1,), (None,)], "n int")
    assert_same_rows(sampling.sample_rows(small_df, 10, seed=1).select("n"), small_df)


@pytest.mark.parametrize("count", [0, 1, 5, 6, 35])
def test_holdout_size_matches_requested_fraction(spark, count):
    split = sampling.split_holdout(spark.range(count), "id", 0.2, seed=42)
    subsets = collect_column(split, "subset")
    assert (len(subsets), subsets.count("holdout")) == (count, math.ceil(count / 5))


def test_holdout_ignores_row_order_and_partitioning_and_splits_duplicates(spark):
    rows = [(n,) for n in range(6000)] + [(-1,)] * 3000
    first, second = (
        sampling.split_holdout(
            make_partitioned_df(spark, data, "n bigint", partitions), "n", 0.2, seed=42
        )
        for data, partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert_same_rows(first, second)
    assert 500 < first.where("n = -1 AND subset = 'holdout'").count() < 700


def test_holdout_size_is_exact_when_sampling_keys_collide(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    split = sampling.split_holdout(df, "key", 0.2, seed=42)
    assert Counter(collect_column(split, "subset")) == {"fit": 80, "holdout": 20}


def test_holdout_preserves_signed_zeros(spark):
    rows = [
        (1, -0.0, 0.0),
        (1, 0.0, -0.0),
        (1, -0.0, 0.0),
        (2, -1.5, None),
        (3, 0.0, 0.0),
    ]
    df = make_partitioned_df(spark, rows, "key bigint, x double, y double")
    split = sampling.split_holdout(df, "key", 0.2, seed=42).drop("subset")
    assert sorted(repr(tuple(row)) for row in split.collect()) == sorted(
        map(repr, rows)
    )


def test_content_version_detects_changes_but_ignores_row_order_and_partitioning(spark):
    def compute_version(rows, partitions=1):
        df = make_partitioned_df(
            spark, rows, "a string, b string, x double", partitions
        )
        return content_version(df)

    first, second = ("p", None, None), ("q", "r", 0.0)
    variants = [
        [first, second],
        [("P", None, None), second],
        [("p ", None, None), second],
        [("p", "", None), second],
        [("p", None, NAN), second],
        [(None, "p", None), second],
        [("p", "r", None), ("q", None, 0.0)],
        [first, ("qr", "", 0.0)],
        [first, ("q", "r", -0.0)],
        [first],
        [first, second, second],
        [first, second, second, second],
        [],
    ]
    versions = list(map(compute_version, variants))
    assert len(set(versions)) == len(variants)
    assert compute_version([second, first], partitions=2) == versions[0]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"a": rng.normal(1e7, 1, 900), "flat": 0.1})
    pdf["b"] = pdf.a * -2 + rng.normal(0, 1, 900)
    pdf.loc[:99, ["a", "flat"]] = NAN, 5.0
    pdf.loc[50:299, "b"] = NAN
    pdf["blank"] = NAN
    result = profiling.correlations(
        spark.createDataFrame(pdf).repartition(5), list(pdf)
    )
    pairs = {(row.column_a, row.column_b): row[2:] for row in result.collect()}
    assert pairs["a", "b"] == (600, pytest.approx(pdf.a.corr(pdf.b)))
    assert pairs["b", "flat"] == (650, pytest.approx(pdf.b.corr(pdf.flat)))
    assert pairs["a", "flat"] == (800, None)
    assert pairs["a", "blank"] == (0, None)


def test_constant_column_has_histogram_but_no_density_curve(spark):
    df = create_small_frame(spark, [(2.0,), (2.0,), (None,)], "x double")
    bins = collect_rows(profiling.histograms(df, ["x"], bins=4))
    assert [row["trips"] for row in bins] == [0, 0, 2, 0]
    assert (bins[0]["lower_edge"], bins[-1]["upper_edge"]) == (1.5, 2.5)
    assert profiling.density_curve(df, "x", points=200).isEmpty()


def test_regression_metrics_and_formatting(spark):
    rows = [("perfect", 1.0, 1.0), ("perfect", 2.0, 2.0), ("perfect", NAN, 2.0)]
    rows += [("flat hit", 5.0, 5.0)] * 2 + [
        ("flat miss", 100.0, 110.0),
        ("flat miss", 100.0, 80.0),
    ]
    df = create_small_frame(spark, rows, "case string, actual double, predicted double")
    result = regression_metrics(df, "actual", "predicted", ["case"])
    assert {row.case: (row.pairs, row.mae, row.r2) for row in result.collect()} == {
        "perfect": (2, 0, 1),
        "flat hit": (2, 0, 1),
        "flat miss": (2, 15, 0),
    }
    metrics_df = create_small_frame(
        spark, [(1.2345, 2345.6789, None)], "mae double, rmse double, r2 double"
    )
    assert (
        metrics_df.select(format_metrics()).first()[0]
        == "MAE=1.234 | RMSE=2345.679 | R2=nan"
    )


def test_merge_summaries_tree_reduces_many_partitions(spark):
    assert (
        merge_summaries(spark.sparkContext.parallelize(range(70), 70), int.__add__)
        == 2415
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"good": spark.range(3).count, "bad": lambda: 1 / 0})
