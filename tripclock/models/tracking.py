"""Run tracking: the ``training_runs`` and ``run_metrics`` tables of a workspace."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from tripclock.operators.frames import create_small_frame
from tripclock.sources.tables import Workspace

FINISHED = "FINISHED"
FAILED = "FAILED"
STOPPED = "KILLED"

_RUN_ID_LOCK = threading.Lock()

_ENTRIES_TYPE = "array<struct<entry_key: string, entry_value: string>>"
RUNS_SCHEMA = (
    "run_id bigint, run_name string, run_status string, started_at timestamp_ntz, "
    f"ended_at timestamp_ntz, params {_ENTRIES_TYPE}, run_tags {_ENTRIES_TYPE}"
)
METRICS_SCHEMA = "run_id bigint, metric_name string, step int, metric_value double, logged_at timestamp_ntz"


@dataclass
class Run:
    """A training run. Its ID is its start time in microseconds, so IDs increase over time."""

    run_id: int
    name: str
    params: dict[str, Any]
    tags: dict[str, Any]
    status: str = FINISHED
    points: list[tuple] = field(default_factory=list)

    def log(
        self, metrics: Mapping[str, float | None], step: int = 0, prefix: str = ""
    ) -> None:
        now = _to_utc_datetime(_now_microseconds())
        non_null = {name: value for name, value in metrics.items() if value is not None}
        self.points += [
            (self.run_id, prefix + name, step, v, now) for name, v in non_null.items()
        ]


class Tracker:
    """Buffers runs and writes them in one batch. Writes nothing if ``enabled`` is false."""

    def __init__(self, workspace: Workspace, enabled: bool = True):
        self._spark = workspace.spark
        self._enabled = enabled
        self._runs = workspace.table("training_runs")
        self._metrics = workspace.table("run_metrics")
        self._open: list[Run] = []

    def start(self, name: str, params: Mapping, tags: Mapping) -> Run:
        """Start a run. Call this inside a ``recording`` block."""
        self._open.append(Run(_new_run_id(), name, dict(params), dict(tags)))
        return self._open[-1]

    @contextmanager
    def recording(self) -> Iterator[Tracker]:
        """Write the runs started in the block on exit, marking them as failed if it raises."""
        try:
            yield self
        except BaseException:
            for run in self._open:
                run.status = FAILED
            raise
        finally:
            ended_runs, self._open = self._open, []
            if self._enabled and ended_runs:
                self._store(ended_runs)

    def runs(self) -> DataFrame:
        return self._runs.read(or_empty=RUNS_SCHEMA)

    def metrics(self) -> DataFrame:
        return self._metrics.read(or_empty=METRICS_SCHEMA)

    def _store(self, runs: list[Run]) -> None:
        batch_id = uuid.uuid4().hex
        now = _to_utc_datetime(_now_microseconds())
        metric_rows = [point for run in runs for point in run.points]
        run_rows = [
            (
                r.run_id,
                r.name,
                r.status,
                _to_utc_datetime(r.run_id),
                now,
                _to_entries(r.params),
                _to_entries(r.tags),
            )
            for r in runs
        ]
        self._metrics.append(
            create_small_frame(self._spark, metric_rows, METRICS_SCHEMA), batch_id
        )
        self._runs.append(
            create_small_frame(self._spark, run_rows, RUNS_SCHEMA), batch_id
        )


def _to_entries(values: Mapping[str, Any]) -> list[tuple[str, str]]:
    return [(key, str(value)) for key, value in values.items() if value is not None]


def _new_run_id() -> int:
    # Sleep while holding the lock so IDs are at least a microsecond apart, even across threads.
    with _RUN_ID_LOCK:
        time.sleep(1e-5)
        return _now_microseconds()


def _now_microseconds() -> int:
    return time.time_ns() // 1000


def _to_utc_datetime(microseconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=microseconds)
