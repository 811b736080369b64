"""Stage, validate and load delivered trip files.

A deliveries DataFrame has ``file_id`` (delivery order), ``file_path`` and ``file_bytes``. Paths
ending in ``.zip`` are archives with exactly one CSV member; all other paths are CSV files.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tripclock.functions.parsing import csv_field, split_csv, parse_as_type
from tripclock.operators.frames import checkpoint_frame, shuffle_partitions
from tripclock.operators.joins import Lookup, semi_join
from tripclock.schema import TRIP_SCHEMA
from tripclock.sources.tables import Table
from tripclock.sources.unpacking import BLOCK_BYTES, OK, unpack_deliveries


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as deliveries, using a hash of each path as its ``file_id``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("content").alias("file_bytes"),
    )


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from all CSV and ZIP files under a path, failing on any malformed file or line."""
    parsed = checkpoint_frame(parse_deliveries(read_deliveries(spark, path)))
    if invalid_row := parsed.filter(F.isnotnull("fault")).first():
        location = f", line {invalid_row.line_no}" if invalid_row.line_no else ""
        raise ValueError(
            f"Cannot read {invalid_row.file_path}{location}: {invalid_row.fault}"
        )
    return parsed.select(*TRIP_SCHEMA.names)


def stage_deliveries(deliveries: DataFrame, staging_table: Table) -> DataFrame:
    """Stage the first non-null delivery of each new path and return a status report for all paths.

    Files are staged in a table of paths and bytes. Unlike a directory tree of small files, it is
    cheap to list and scan, and is not vulnerable to path traversal.
    """
    content = F.col("file_bytes")
    # Use SHA-256 for change detection because MD5 collisions can be crafted.
    digest = F.sha2(content, 256)
    checksums = checkpoint_frame(
        deliveries.select(
            "file_path", F.col("file_id").alias("_delivery"), digest.alias("_sha256")
        )
    )
    first_deliveries = (
        checksums.dropna().groupBy("file_path").agg(F.min("_delivery").alias("file_id"))
    )
    if staging_table.exists():
        first_deliveries = first_deliveries.join(
            staging_table.read().select("file_path"), "file_path", "left_anti"
        )
    new_files = semi_join(deliveries, first_deliveries.select("file_id")).select(
        "file_path",
        "file_id",
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.md5(content).alias("md5"),
        digest.alias("sha256"),
        content,
    )
    staging_table.append(new_files, batch=uuid.uuid4().hex)

    staged_files = staging_table.read().drop("file_bytes")
    is_skipped = F.isnotnull("_sha256") & (F.col("_delivery") != F.col("file_id"))
    status = F.when(F.isnull("file_id"), "no_source").otherwise("staged")
    return (
        Lookup.of(staged_files, ["file_path"])
        .attach(checksums)
        .groupBy("file_path", status.alias("status"), "file_id", "size_bytes", "md5")
        .agg(
            F.count_if(is_skipped).alias("skipped"),
            F.count_if(is_skipped & (F.col("_sha256") != F.col("sha256"))).alias(
                "changed"
            ),
        )
    )


def check_deliveries(
    deliveries: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return each delivery's ``status``, ``csv_members`` and, if readable, ``missing_columns``."""
    missing_columns = F.array_except(
        F.array(*map(F.lit, required_columns)), _parse_header_names()
    )
    files = unpack_deliveries(deliveries, with_lines=False)
    return files.select(
        "file_id", "status", "csv_members", missing_columns.alias("missing_columns")
    )


def parse_deliveries(
    deliveries: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Parse deliveries into one row per non-empty data line and one per unreadable file.

    Valid lines have the trip columns and a null ``fault``. Malformed lines have a ``fault``,
    ``line_no`` and ``line_text``. Unreadable files have their status as the ``fault`` and a null
    ``line_no``.
    """
    # Each file is decompressed by one task, so repartition large files' blocks to parse in parallel.
    is_large = F.coalesce(F.octet_length("file_bytes"), F.lit(0)) > block_bytes
    small_file_blocks, large_file_blocks = (
        unpack_deliveries(deliveries.filter(c), True, block_bytes)
        for c in (~is_large, is_large)
    )
    repartitioned = large_file_blocks.repartition(
        shuffle_partitions(deliveries), "file_id", "first_line_no"
    )
    blocks = small_file_blocks.unionByName(repartitioned)

    header_names = F.col("names")
    line_text = F.col("line_text")
    fields = F.col("fields")
    field_indices = F.array(
        *(
            (F.array_position(header_names, name) - 1).cast("int")
            for name in TRIP_SCHEMA.names
        )
    )
    lines = (
        blocks.withColumn("names", _parse_header_names())
        .withColumns({"width": F.array_size(header_names), "places": field_indices})
        .select(
            "*",
            F.posexplode_outer(F.split("block", r"\r?\n")).alias("offset", "line_text"),
        )
        .filter((F.col("status") != OK) | (line_text != ""))
        .withColumn("fields", split_csv(line_text))
    )
    raw_columns = {
        f"raw_{n}": csv_field(fields, F.get("places", i))
        for i, n in enumerate(TRIP_SCHEMA.names)
    }
    typed_columns = {
        field.name: parse_as_type(F.col(f"raw_{field.name}"), field.dataType)
        for field in TRIP_SCHEMA
    }

    error_code = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(F.isnull(fields), "broken_quoting")
        .when(F.array_size(fields) != F.col("width"), "field_count")
    )
    for field in TRIP_SCHEMA:
        if isinstance(field.dataType, TimestampNTZType):
            is_invalid_timestamp = (F.col(f"raw_{field.name}") != "") & F.isnull(
                field.name
            )
            error_code = error_code.when(is_invalid_timestamp, "bad_time")
    return (
        lines.withColumns(raw_columns)
        .withColumns(typed_columns)
        .select(
            "file_id",
            "file_path",
            (F.col("first_line_no") + F.col("offset")).alias("line_no"),
            error_code.alias("fault"),
            F.when(F.isnotnull(error_code), line_text).alias("line_text"),
            *TRIP_SCHEMA.names,
        )
    )


def _parse_header_names() -> Column:
    header = F.col("header")
    return F.coalesce(split_csv(header), F.split(header, ","))
