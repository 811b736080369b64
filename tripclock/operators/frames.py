"""General-purpose DataFrame utilities."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripclock.functions.numbers import finite_or_null, nan_as_null
from tripclock.operators.tasks import run_concurrently
from tripclock.session import ensure_checkpoint_dir, temporary_options

_MAX_PARTITIONS = 2**31 - 1

# PySpark already compresses cached blocks, so per-column compression saves little space.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
_cache_conf_lock = threading.Lock()


def require_columns(
    frame: DataFrame, required: Iterable[str], dataset_name: str
) -> None:
    """Raise a ValueError listing any missing required columns, without running a Spark job."""
    missing = [name for name in required if name not in frame.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def double_columns(frame: DataFrame) -> list[str]:
    return [name for name, dtype in frame.dtypes if dtype in ("double", "float")]


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    return frame.withColumns(
        {name: finite_or_null(name) for name in double_columns(frame)}
    )


def nullify_nan(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns, since Spark sorts NaN above every other number."""
    return frame.withColumns(
        {name: nan_as_null(name) for name in double_columns(frame)}
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_with_label(
    frames: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Union named DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        frame.select(F.lit(name).alias(label_col), "*")
        for name, frame in frames.items()
    )


def transform_and_union(
    frames: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the named DataFrames concurrently and union the labelled results."""
    spark = next(iter(frames.values())).sparkSession
    return union_with_label(
        run_concurrently(
            spark, {name: partial(transform, frame) for name, frame in frames.items()}
        )
    )


def melt(
    frame: DataFrame,
    exprs: Mapping[str, Column],
    variable_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named expressions to long format, so a single groupBy can aggregate them all."""
    wide_df = frame.select(*keep, *(expr.alias(name) for name, expr in exprs.items()))
    return wide_df.unpivot(list(keep), list(exprs), variable_col, value_col)


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, without using Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed.

    Uses DISK_ONLY because in-memory partitions cannot be evicted while they are being read, and
    large ones leave no execution memory for the downstream aggregation.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    with _cache_conf_lock, temporary_options(
        frame.sparkSession, _UNCOMPRESSED_CACHE_CONF
    ):
        frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def add_codegen_barrier(frame: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing rows or partitions.

    Spark fuses adjacent operators into one method. If that is too large to compile, it runs them
    separately and copies every row at each operator. Codegen never crosses a ``coalesce``, which
    requires no shuffle.
    """
    return frame.coalesce(_MAX_PARTITIONS)


def conform_to_schema(frame: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``dtypes``, in order, filling missing ones with null."""
    existing_columns = set(frame.columns)
    sources = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in dtypes
    }
    return frame.selectExpr(
        *(f"CAST({sources[n]} AS {dtypes[n]}) AS `{n}`" for n in dtypes)
    )
