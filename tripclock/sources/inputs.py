"""Read input tables from ``<data_dir>/<name>.parquet``, either a single file or a directory.

Batch jobs also accept the two trip tables as ``<name>.csv`` or ``<name>.zip``, and the weather and
traffic tables as ``<name>.csv``. One job's ``out_dir`` can be another's ``data_dir``, which is how
the prediction log and runs written by this library are monitored and compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators.features import process_trips
from tripclock.operators.versions import combined_version
from tripclock.schema import TRIP_SCHEMA, UNLABELLED_TRIP_SCHEMA
from tripclock.sources.csv_files import read_text_columns, read_typed_columns
from tripclock.sources.deliveries import read_trip_files
from tripclock.sources.files import Folder, escape_glob
from tripclock.sources.prediction_log import LOG_TABLE, PredictionLog
from tripclock.sources.tables import Workspace

MAX_BYTES_PER_TRIGGER_KEY = "spark.tripclock.maxBytesPerTrigger"
DEFAULT_MAX_BYTES_PER_TRIGGER = 256 * 1024**3

EXTERNAL_TABLES = ("weather", "traffic")

_TRIP_TABLE_SCHEMAS = {"trips_train": TRIP_SCHEMA, "trips_test": UNLABELLED_TRIP_SCHEMA}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required table, raising ``FileNotFoundError`` if it is missing."""
    workspace = Workspace(spark, data_dir)
    if workspace.has(f"{name}.parquet"):
        return spark.read.parquet(workspace.path_of(f"{name}.parquet"))
    schema = _TRIP_TABLE_SCHEMAS.get(name)
    if schema and workspace.has(f"{name}.csv"):
        return read_typed_columns(spark, workspace.path_of(f"{name}.csv"), schema)
    if schema and workspace.has(f"{name}.zip"):
        return _read_archive_cached(workspace, f"{name}.zip").select(*schema.names)
    if workspace.table(name).exists():
        return (
            PredictionLog(workspace) if name == LOG_TABLE else workspace.table(name)
        ).read()
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def read_trips(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw ``train`` and ``test`` trips."""
    return {
        name: read_table(spark, data_dir, f"trips_{name}") for name in ("train", "test")
    }


def read_processed_trips(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    """Read ``train`` or ``test`` trips, nullify failed readings and add distance and date parts."""
    return process_trips(read_table(spark, data_dir, f"trips_{dataset}"))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table from Parquet or CSV with a header, or return None if it is missing.

    CSV columns are read as strings, with an added ``line_no`` that sorts in file order.
    """
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    if not folder.has(f"{name}.csv"):
        return None
    df = read_text_columns(spark, folder.path_of(f"{name}.csv"))
    sort_keys = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return df.withColumn("line_no", F.struct(*sort_keys))


def read_external_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the weather and traffic tables, skipping any that are missing."""
    tables = (read_optional_table(spark, data_dir, name) for name in EXTERNAL_TABLES)
    return [table for table in tables if table is not None]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into micro-batches of bounded size.

    Of the tables written by this library, only the prediction log can be streamed.
    """
    workspace = Workspace(spark, data_dir)
    max_bytes = spark.conf.get(
        MAX_BYTES_PER_TRIGGER_KEY, str(DEFAULT_MAX_BYTES_PER_TRIGGER)
    )
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes)
    if name == LOG_TABLE and get_prediction_log_version(spark, data_dir):
        return workspace.table(name).read_with(reader)
    if not workspace.has(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no {name}.parquet to stream in {data_dir}")
    path = workspace.path_of(f"{name}.parquet")
    if workspace.has_file(f"{name}.parquet"):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{escape_glob(workspace.path)}/{{{name}.parquet}}"
    return reader.schema(read_table(spark, data_dir, name).schema).parquet(path)


def has_prediction_log(spark: SparkSession, data_dir: str) -> bool:
    workspace = Workspace(spark, data_dir)
    return workspace.has(f"{LOG_TABLE}.parquet") or PredictionLog(workspace).exists()


def get_prediction_log_version(spark: SparkSession, data_dir: str) -> str | None:
    """Return the prediction log's current version if this library manages it, otherwise None."""
    workspace = Workspace(spark, data_dir)
    return (
        None
        if workspace.has(f"{LOG_TABLE}.parquet")
        else PredictionLog(workspace).edition()
    )


def _read_archive_cached(workspace: Workspace, archive: str) -> DataFrame:
    """Read an archive, caching it as Parquet per application because unzipping runs in one task."""
    version = combined_version(workspace.path_of(archive), workspace.stamp(archive))
    table = Workspace.open(workspace.spark, None, "unzipped").table(version)
    if table.exists():
        return table.read()
    return table.replace(read_trip_files(workspace.spark, workspace.path_of(archive)))
