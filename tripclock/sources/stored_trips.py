"""Merge-on-read storage for trips updated by a change feed: original rows plus corrections.

Corrected ids are spread across the whole table, so even a small feed touches nearly every file,
regardless of partitioning. The original rows are therefore written once and the corrections are
merged at read time. Write volume scales with the size of the feed rather than the table.
"""

from pyspark.sql import DataFrame

from tripclock.operators.upserts import newest_corrections, with_corrections
from tripclock.operators.versions import content_version
from tripclock.sources.tables import Workspace

STORED_TRIPS = "stored_trips"


class TripStore:
    """A single-writer trip store. Updates are atomic, so an interrupted job changes nothing."""

    def __init__(self, workspace: Workspace):
        folder = workspace.inside(STORED_TRIPS)
        self._original = folder.table("original")
        self._corrections = folder.table("corrections")

    def exists(self) -> bool:
        return self._original.exists()

    def version(self) -> str | None:
        """Return the content version of the merged trips, or None before the first update."""
        return self._corrections.note("merged_version")

    def create(self, trips: DataFrame) -> None:
        self._original.replace(trips)

    def read(self) -> DataFrame:
        """Return the current trips, with the ``change`` made by the feed and its ``line_id``."""
        original = self._original.read()
        schema = f"{original.schema.toDDL()}, change string, line_id bigint"
        return with_corrections(original, self._corrections.read(or_empty=schema))

    def update(self, updates: DataFrame) -> None:
        """Upsert trip records that have a ``line_id``.

        Records are deduplicated against existing corrections, so a late or duplicate record never
        overwrites a newer one and feed batches can be applied in any order.
        """
        original = self._original.read()
        existing = self._corrections.read(or_empty=updates.schema).select(
            *updates.columns
        )
        corrections = newest_corrections(original, updates.unionByName(existing))
        version = content_version(with_corrections(original, corrections))
        self._corrections.replace(corrections, merged_version=version)
