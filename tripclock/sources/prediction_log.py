"""The prediction log: an append-only table written in named batches.

A late-arriving actual duration is appended as a *settlement*: a copy of the entry with the actual
filled in. Rows are never rewritten, so streaming readers see both predictions and their errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.calendar import utc_now
from tripclock.operators.frames import (
    cached,
    conform_to_schema,
    create_small_frame,
    union_all,
)
from tripclock.operators.monitoring import (
    SETTLEMENT,
    is_awaiting_actual,
    settlements,
    with_errors,
)
from tripclock.operators.ranking import row_index_in_partition
from tripclock.sources.files import CommitLog, find_last_sequence_number
from tripclock.sources.tables import Workspace

LOG_TABLE = "prediction_log"

LOG_COLUMNS = {
    "id": "bigint",
    "logged_at": "timestamp_ntz",
    "batch_label": "string",
    "model_used": "string",
    "predicted_seconds": "double",
    "actual_seconds": "double",
    "absolute_error": "double",
    "vendor_id": "bigint",
    "passenger_count": "int",
    "pickup_datetime": "timestamp_ntz",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "store_and_fwd_flag": "string",
}

OUTCOME_COLUMNS = (
    "batch_label",
    "model_used",
    "predicted_seconds",
    "actual_seconds",
    "absolute_error",
)

# Optional lineage columns identify an entry's source request or trip.
_ENTRY_COLUMNS = LOG_COLUMNS | {"request_id": "bigint", "trip_id": "string"}
_SCHEMA = ", ".join(map(" ".join, (_ENTRY_COLUMNS | {SETTLEMENT: "boolean"}).items()))

# Lower ids are reserved for entries imported from external logs.
_FIRST_GENERATED_ID = 10**15


class PredictionLog:
    """A prediction log with idempotent batch appends. Newer entries have a higher ``id``.

    Concurrent writers are supported: each reserves its own id range before writing.
    """

    def __init__(self, workspace: Workspace, name: str = LOG_TABLE):
        self._table = workspace.table(name)
        self._id_claims = CommitLog(workspace.spark, self._table.path_of("_id_claims"))

    def exists(self) -> bool:
        return self._table.exists()

    def edition(self) -> str | None:
        """Return the current table version, which changes when the log is reset."""
        return self._table.edition()

    def read(self) -> DataFrame:
        """Return one row per entry, with its actual duration if known. A missing log is empty."""
        df = self._table.read(or_empty=_SCHEMA)
        if self._table.has_batch(_settlement_batch_name(1)):
            pending = df.filter(is_awaiting_actual()).join(
                df.filter(SETTLEMENT), "id", "left_anti"
            )
            df = union_all([df.filter(~is_awaiting_actual()), pending])
        return df.drop(SETTLEMENT)

    def reset(self) -> None:
        """Truncate the log, preserving its schema, or create it if it does not exist."""
        self._table.replace(create_small_frame(self._table.spark, [], _SCHEMA))

    def append(self, entries: DataFrame, batch: str) -> None:
        """Append entries that already have an ``id`` and ``logged_at``."""
        if not self._table.has_batch(batch):
            self._claim_ids(0, above=entries.agg(F.max("id")).first()[0])
            self._table.append(_to_storage_schema(entries), batch)

    def append_by_model(self, entries: DataFrame, source: str) -> None:
        """Import another log as one batch per model, skipping batches already imported."""
        self._claim_ids(0, above=entries.agg(F.max("id")).first()[0])
        self._table.append_each(
            _to_storage_schema(entries), F.concat_ws(":", F.lit(source), "model_used")
        )

    def record(self, predictions: DataFrame, batch_label: str, batch: str) -> None:
        """Append new predictions with a batch label, increasing ids and the current UTC time."""
        if self._table.has_batch(batch):
            return
        partition_id = F.spark_partition_id().cast("bigint")
        with cached(predictions):
            sizes = predictions.groupBy(partition_id.alias("task")).count()
            max_partition_id, stride = (
                n or 0 for n in sizes.agg(F.max("task"), F.max("count")).first()
            )
            first_id = self._claim_ids((max_partition_id + 1) * stride)
            metadata_columns = {
                "id": first_id + partition_id * stride + row_index_in_partition(),
                "logged_at": utc_now(),
                "batch_label": F.lit(batch_label),
            }
            self._table.append(
                _to_storage_schema(predictions.withColumns(metadata_columns)), batch
            )

    def settle(self, trips: DataFrame) -> None:
        """Backfill actual durations from finished trips for pending live predictions."""
        # Concurrent runs choose the same batch name, so only one of them commits.
        batch_number = (
            find_last_sequence_number(
                lambda n: self._table.has_batch(_settlement_batch_name(n))
            )
            + 1
        )
        settled = _to_storage_schema(
            settlements(self.read(), trips), are_settlements=True
        )
        self._table.append(settled, _settlement_batch_name(batch_number))

    def _claim_ids(self, count: int, above: int | None = None) -> int:
        """Reserve ``count`` consecutive ids for this writer and return the first."""

        def next_claim(last: dict) -> dict:
            return {
                "end": max(last.get("end", _FIRST_GENERATED_ID), (above or 0) + 1)
                + count
            }

        return self._id_claims.add(next_claim)["end"] - count


def _to_storage_schema(entries: DataFrame, are_settlements: bool = False) -> DataFrame:
    return with_errors(conform_to_schema(entries, _ENTRY_COLUMNS)).withColumn(
        SETTLEMENT, F.lit(are_settlements)
    )


def _settlement_batch_name(batch_number: int) -> str:
    return f"settlements:{batch_number}"
