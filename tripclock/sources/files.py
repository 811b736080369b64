"""Small-file I/O and directory listings on Spark's configured Hadoop file system."""

import json
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_last_sequence_number(
    exists: Callable[[int], bool], last_known: int = 0
) -> int:
    """Find the last existing number in the contiguous sequence 1, 2, 3, ... by exponential search."""
    step = 1
    while exists(last_known + step):
        last_known, step = last_known + step, step * 2
    while step := step // 2:
        last_known += step * exists(last_known + step)
    return last_known


class Folder:
    """A directory on a file system with atomic directory renames, such as HDFS or POSIX."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        return self.has(name) and self._files.getFileStatus(self._locate(name)).isFile()

    def stamp(self, name: str) -> str:
        """Return a fingerprint of the file's size and modification time for change detection."""
        status = self._files.getFileStatus(self._locate(name))
        return f"{status.getLen()}:{status.getModificationTime()}"

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()

    def new_name(self, prefix: str = "_draft") -> str:
        """Generate a unique subdirectory name. Spark readers ignore names starting with ``_``."""
        self._own_names.add(name := f"{prefix}-{uuid.uuid4().hex}")
        return name

    def publish(self, staging_name: str, target_name: str) -> bool:
        """Atomically rename staged output to its target. Only one concurrent writer gets ``True``."""
        target_path = self._locate(target_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            return False
        if not self._files.rename(
            self._locate(staging_name), target_path
        ) and not self.has(target_name):
            raise OSError(f"Could not create {self.path_of(target_name)}")
        # If another writer committed first, Hadoop left the source in place or nested it in the target.
        return not self.has(staging_name) and not self.has(
            f"{target_name}/{staging_name.rpartition('/')[2]}"
        )

    def discard(self, name: str) -> None:
        """Delete a subdirectory. The name must come from this instance's ``new_name``."""
        self._own_names.remove(name)
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))


class CommitLog(Folder):
    """A log of small entries with one writer per sequence number. The directory is never listed."""

    _known = 0

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the latest sequence number and its entry, or ``(0, {})`` if the log is empty."""
        sequence_number = self._known = find_last_sequence_number(
            lambda n: self.has(str(n)), self._known
        )
        return sequence_number, (
            self.read_json(f"{sequence_number}/entry.json") if sequence_number else {}
        )

    def claim(self, sequence_number: int, entry: dict[str, Any]) -> bool:
        staging_name = self.new_name()
        self.write_json(f"{staging_name}/entry.json", entry)
        committed = self.publish(staging_name, str(sequence_number))
        self.discard(staging_name)
        return committed

    def add(
        self, build_next_entry: Callable[[dict[str, Any]], dict[str, Any]]
    ) -> dict[str, Any]:
        """Append and return an entry derived from the latest one, retrying on write conflicts."""
        while True:
            sequence_number, last_entry = self.last()
            if self.claim(sequence_number + 1, entry := build_next_entry(last_entry)):
                return entry
