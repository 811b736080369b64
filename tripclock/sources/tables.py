"""Versioned Parquet tables with atomic overwrites and appends.

An overwrite writes a new table version (an *edition*) and then makes it current. An append moves a
staged batch into the current version, under a folder derived from the batch name. Neither lists or
reads earlier writes, and an interrupted job leaves the table unchanged. Any number of writers can
append concurrently.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripclock.operators.frames import create_small_frame
from tripclock.operators.joins import join_null_safe
from tripclock.operators.versions import row_hash, version_aggregate
from tripclock.session import ensure_checkpoint_dir
from tripclock.sources.files import Folder, CommitLog

_VERSION = "edition"


class VersionHistory(Folder):
    """A folder of versions, with a commit log whose last entry is the current manifest."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._manifests = CommitLog(spark, self.path_of("_manifests"))
        self._written: list[str] = []

    def exists(self) -> bool:
        return self.edition() is not None

    def edition(self) -> str | None:
        return self.note(_VERSION)

    def note(self, key: str) -> Any:
        """Return a manifest value, or None if the key is missing or there is no current version."""
        return self._manifests.last()[1].get(key)

    def latest(self) -> tuple[str, dict[str, Any]]:
        """Return the path and manifest of the current version."""
        if not (manifest := self._manifests.last()[1]):
            raise FileNotFoundError(f"Nothing has been saved in {self.path}")
        return self.path_of(manifest[_VERSION]), manifest

    def superseded(self) -> list[str]:
        """Return the paths of non-current versions, safe to expire once no job uses the folder."""
        current = self.edition()
        return [
            self.path_of(name)
            for name in self.matching(f"{_VERSION}-*")
            if name != current
        ]

    @contextmanager
    def writing(self) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield a new version's path and mutable manifest, and commit it if the block succeeds."""
        manifest = {_VERSION: self.new_name(_VERSION)}
        yield self.path_of(manifest[_VERSION]), manifest
        self._manifests.add(lambda _: manifest)
        self._written.append(manifest[_VERSION])

    def retire(self) -> None:
        """Commit an empty manifest so that no version is current."""
        if self.exists():
            self._manifests.add(lambda _: {})

    def expire_own(self, keep: int) -> None:
        """Delete versions this instance wrote, except the last ``keep``, which may be in use."""
        while len(self._written) > keep:
            self.discard(self._written.pop(0))


class Table(VersionHistory):
    """A versioned Parquet table."""

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the current version.

        If the table does not exist, return an empty DataFrame with the schema ``or_empty``, or
        raise ``FileNotFoundError`` if no schema is given.
        """
        if or_empty is not None and not self.exists():
            return create_small_frame(self.spark, [], or_empty)
        return self.read_with(self.spark.read)

    def read_with(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the current version with ``reader``. A stream reader also sees later appends."""
        path, manifest = self.latest()
        reader = reader.schema(StructType.fromJson(manifest["schema"]))
        return reader.option("recursiveFileLookup", True).parquet(path)

    def replace(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage.

        ``metadata`` is saved in the manifest. Aggregate expressions are computed during the write.
        """
        return self._replace(rows, {}, metadata)

    def replace_versioned(self, rows: DataFrame) -> DataFrame:
        """Like ``replace``, but also record the table's ``row_count`` and content ``version``."""
        # Spark interprets observed expressions row by row, so hash in a separate column.
        metadata = {
            "row_count": F.count("*"),
            "version": version_aggregate(F.col("_row_hash")),
        }
        return self._replace(rows, {"_row_hash": row_hash(rows)}, metadata)

    def _replace(
        self, rows: DataFrame, temp_cols: dict[str, Column], metadata: dict
    ) -> DataFrame:
        """Write a new version. ``temp_cols`` are available to ``metadata`` but are not stored."""
        metrics = [
            value.alias(name)
            for name, value in metadata.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        with self.writing() as (path, manifest):
            df = rows
            if metrics:
                df = (
                    rows.withColumns(temp_cols)
                    .observe(observation, *metrics)
                    .drop(*temp_cols)
                )
            df.write.parquet(f"{path}/rows", compression="zstd")
            manifest.update(
                metadata | (observation.get if metrics else {}),
                schema=rows.schema.jsonValue(),
            )
        return self.spark.read.schema(rows.schema).parquet(f"{path}/rows")

    def has_batch(self, batch: str) -> bool:
        version = self.edition()
        return version is not None and self.has(
            f"{version}/{_batch_folder_name(batch)}"
        )

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append a named batch, unless the current version already contains it."""
        if not self.has_batch(batch):
            staging_dir = self.new_name()
            rows.write.parquet(self.path_of(staging_dir), compression="zstd")
            self.publish(
                staging_dir, f"{self._edition_for(rows)}/{_batch_folder_name(batch)}"
            )
            self.discard(staging_dir)

    def append_each(self, rows: DataFrame, batch: Column) -> None:
        """Like ``append``, but write one batch per distinct ``batch`` value in a single pass."""
        staging_dir = self.new_name()
        writer = rows.withColumn("batch", F.sha2(batch, 256)).write.partitionBy("batch")
        writer.parquet(self.path_of(staging_dir), compression="zstd")
        version = self._edition_for(rows)
        for partition_dir in self.matching(f"{staging_dir}/batch=*"):
            self.publish(partition_dir, temp_dir := self.new_name())
            self.publish(temp_dir, f"{version}/{partition_dir.rpartition('=')[2]}")
            self.discard(temp_dir)
        self.discard(staging_dir)

    def merged_with(self, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows with ``updates`` upserted by key, without writing the result."""
        if not self.exists():
            return updates
        stored = self.read().select(*updates.columns)
        return join_null_safe(
            stored, updates.select(*keys), keys, "left_anti"
        ).unionByName(updates)

    def _edition_for(self, rows: DataFrame) -> str:
        """Return the current version, or create an empty one shared by all concurrent writers."""
        commit_number, manifest = self._manifests.last()
        if not manifest:
            manifest = {
                _VERSION: self.new_name(_VERSION),
                "schema": rows.schema.jsonValue(),
            }
            self.write_json(f"{manifest[_VERSION]}/_schema.json", manifest["schema"])
            if not self._manifests.claim(commit_number + 1, manifest):
                self.discard(manifest[_VERSION])
                return self.edition()
        return manifest[_VERSION]


class Workspace(Folder):
    """The folder where jobs store their tables, models and streaming checkpoints."""

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str | None, name: str | None = None
    ) -> Workspace:
        """Open ``out_dir``, defaulting to a per-application folder in the checkpoint directory.

        The default folder is new and empty, unless this application has already used ``name``.
        """
        if out_dir is not None:
            return cls(spark, out_dir)
        app_dir = f"{ensure_checkpoint_dir(spark)}/tripclock/{spark.sparkContext.applicationId}"
        return cls(spark, f"{app_dir}/{name or uuid.uuid4().hex}")

    def inside(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path_of(name))

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path_of(name))

    def history(self, name: str) -> VersionHistory:
        return VersionHistory(self.spark, self.path_of(name))

    @contextmanager
    def exporting(self, name: str) -> Iterator[str]:
        """Yield a staging path, then publish it as ``export/<name>`` for external tools to read.

        Any previous export is moved to ``earlier_exports``.
        """
        staging_dir = self.new_name()
        export_dir = f"export/{name}"
        yield self.path_of(staging_dir)
        if self.has(export_dir):
            self.publish(export_dir, f"earlier_exports/{name}-{uuid.uuid4().hex}")
        if not self.publish(staging_dir, export_dir):
            raise OSError(f"Another job is writing {self.path_of(export_dir)}")


def _batch_folder_name(batch: str) -> str:
    # Batch names can come from input data, so hash them before using them in a path.
    return hashlib.sha256(batch.encode()).hexdigest()
