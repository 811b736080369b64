import shutil
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_column, collect_rows
from tripclock.operators.monitoring import with_errors
from tripclock.operators.runs import entry_value
from tripclock.operators.tasks import run_concurrently
from tripclock.plans.monitoring import attach_actual_durations
from tripclock.plans.quality import quarantine_bad_trips
from tripclock.plans.runs import backfill_model_runs
from tripclock.sources.files import Folder, CommitLog
from tripclock.sources.inputs import read_table
from tripclock.sources.prediction_log import LOG_COLUMNS, PredictionLog


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "stopped").isNull()
    )
    for write in (table.replace, lambda df: table.append(df, "more")):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
        assert collect_column(table.read(), "id") == [0, 1, 2]
    table.append(spark.range(3, 4), "more")
    assert collect_column(table.read(), "id") == [0, 1, 2, 3]


def test_batch_append_is_idempotent_until_table_is_replaced(spark, workspace):
    table = workspace.table("numbers")
    for batch_id in ("../a-b", "", "../a-b"):
        table.append(spark.range(1), batch_id)
    assert (table.read().count(), table.superseded()) == (2, [])
    table.replace(spark.range(5, 6))
    table.append(spark.range(1), "")
    assert collect_column(table.read(), "id") == [0, 5]
    (superseded_path,) = table.superseded()
    assert spark.read.parquet(f"{superseded_path}/[0-9a-f]*").count() == 2


def test_append_cost_is_constant_after_thousands_of_batches(
    spark, workspace, monkeypatch
):
    log = PredictionLog(workspace)
    log_dir = Path(workspace.path, "prediction_log")
    original_locate = Folder._locate

    def count_path_lookups(batch_id):
        calls = []
        with monkeypatch.context() as patched:
            patched.setattr(
                Folder,
                "_locate",
                lambda *args: calls.append(args) or original_locate(*args),
            )
            patched.delattr(Folder, "matching")
            log.record(
                spark.range(4).selectExpr("1D predicted_seconds"), "live", batch_id
            )
        return len(calls)

    early_counts = [count_path_lookups(batch_id) for batch_id in "abc"]
    # Simulate a long history with dummy batch directories and copies of the last ID claim.
    batch_dir = next(log_dir.glob("edition-*/*/"))
    for number in range(4, 3001):
        batch_dir.with_name(f"{number:064x}").mkdir()
        shutil.copytree(log_dir / "_id_claims/3", log_dir / f"_id_claims/{number}")
    late_counts = [count_path_lookups(batch_id) for batch_id in "de"]
    assert late_counts[1] == early_counts[2] and late_counts[0] <= early_counts[2] + 24


def test_concurrent_writers_get_unique_ids_and_deduplicate_batches(spark, workspace):
    def write_batch(batch_id):
        predictions_df = spark.range(1000).selectExpr("1D predicted_seconds")
        PredictionLog(workspace).record(predictions_df, batch_id, batch_id)

    run_concurrently(
        spark,
        {n: partial(write_batch, batch_id) for n, batch_id in enumerate("aabbcd")},
    )
    log_df = PredictionLog(workspace).read()
    assert log_df.count() == log_df.select("id").distinct().count() == 4000


def test_commit_log_assigns_each_sequence_number_to_one_writer(spark, out_dir):
    def increment_counter():
        commit_log = CommitLog(spark, out_dir)
        return [
            commit_log.add(lambda last: {"n": last.get("n", 0) + 1})["n"]
            for _ in range(15)
        ]

    numbers_by_writer = run_concurrently(
        spark, dict.fromkeys(range(6), increment_counter)
    )
    assert sorted(sum(numbers_by_writer.values(), [])) == list(range(1, 91))


def test_writer_expires_only_its_own_snapshots(spark, workspace):
    workspace.table("totals").replace(spark.range(1))
    table = workspace.table("totals")
    other_writer_snapshot = workspace.table("totals").latest()[0]
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
        table.expire_own(keep=2)
    assert table.read().count() == 5
    assert len(table.superseded()) == 2 and other_writer_snapshot in table.superseded()
    with pytest.raises(KeyError):
        workspace.discard("totals")


def test_log_ignores_duplicate_batch_and_is_empty_after_reset(
    spark, awkward_dir, workspace
):
    entries_df = read_table(spark, awkward_dir, "prediction_log")
    log = PredictionLog(workspace)
    expected_dtypes = log.read().dtypes
    for _ in range(2):
        log.append_by_model(entries_df, "earlier")
    assert_same_rows(
        log.read().select(*LOG_COLUMNS), with_errors(entries_df).select(*LOG_COLUMNS)
    )
    log.reset()
    assert (log.read().count(), log.read().dtypes) == (0, expected_dtypes)


def test_new_log_entries_get_increasing_ids_and_utc_timestamps(spark, workspace):
    log = PredictionLog(workspace)
    predictions_df = spark.range(4).selectExpr(
        "10D predicted_seconds", "nullif(id, 3) actual_seconds"
    )
    for label in ("first", "second"):
        log.record(predictions_df, label, batch=label)
    rows = sorted(collect_rows(log.read()), key=lambda row: row["id"])
    assert len({row["id"] for row in rows}) == 8
    assert [row["batch_label"] for row in rows] == ["first"] * 4 + ["second"] * 4
    assert [row["absolute_error"] for row in rows[:4]] == [10, 9, 8, None]
    assert abs(
        rows[0]["logged_at"].replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=5)


def test_union_of_passed_and_quarantined_trips_equals_input(
    spark, awkward_dir, workspace
):
    quarantine_bad_trips(spark, awkward_dir, workspace.path)
    passed_df, quarantined_df = (
        workspace.table(f"{name}_trips").read() for name in ("passed", "quarantined")
    )
    combined_df = passed_df.union(quarantined_df.drop("reasons"))
    assert_same_rows(combined_df, read_table(spark, awkward_dir, "trips_train"))


def test_attach_actual_durations_is_idempotent(spark, awkward_dir, out_dir):
    first_run_rows = collect_rows(attach_actual_durations(spark, awkward_dir, out_dir))
    assert any(row["trip_id"] for row in first_run_rows)
    assert_same_rows(
        attach_actual_durations(spark, awkward_dir, out_dir), first_run_rows
    )


def test_backfill_registers_each_model_once(spark, medium_dir, workspace):
    existing_df = read_table(spark, medium_dir, "training_runs")
    registered_df = backfill_model_runs(spark, medium_dir, workspace.path).dropna(
        subset="run_name"
    )
    rerun_df = backfill_model_runs(spark, medium_dir, workspace.path)
    assert "registered" not in collect_column(rerun_df, "outcome")

    runs_df = workspace.table("training_runs").read()
    assert runs_df.count() == runs_df.select("run_id").distinct().count()
    assert_same_rows(runs_df.join(existing_df, "run_id", "left_semi"), existing_df)
    backfilled_df = runs_df.join(existing_df, "run_id", "left_anti").filter(
        (entry_value("run_tags", "backfilled") == "true")
        & F.isnotnull(entry_value("run_tags", "note"))
        & (F.size("params") == 0)
    )
    assert backfilled_df.count() > 0
    path_col = entry_value("run_tags", "source_path").alias("source_path")
    assert_same_rows(
        backfilled_df.select(path_col, "run_name"),
        registered_df.select("source_path", "run_name"),
    )
