"""Tests for column pruning and predicate pushdown in query plans."""

import re

import pytest

from tripclock.plans import features, monitoring, profiling, quality, runs


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job):
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    "job, columns",
    [
        (profiling.trips_by_time, 1),
        (quality.unexpected_flag_values, 1),
        (features.calendar_features, 3),
        (features.location_features, 5),
        (monitoring.batch_summary, 3),
    ],
    ids=name_of,
)
def test_single_scan_reads_only_required_columns(plan_of, job, columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job))
    assert read_schema.count(":") == columns


@pytest.mark.parametrize(
    "job, pushed",
    [
        (monitoring.zone_drift, "In(batch_label"),
        (monitoring.recent_predictions, "GreaterThanOrEqual(id"),
        (runs.run_convergence, "EqualTo(metric_name,mae)"),
    ],
    ids=name_of,
)
def test_selective_filters_are_pushed_down(plan_of, job, pushed):
    (filters,) = re.findall(r"PushedFilters: (.*)", plan_of(job))
    assert pushed in filters
