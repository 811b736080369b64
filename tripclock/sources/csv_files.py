"""CSV readers and writers for lossless round-trip exports and files from external tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tripclock.functions.parsing import parse_as_type
from tripclock.operators.frames import nullify_non_finite, require_columns

# Use RFC 4180 quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip and multiline CSV files are not splittable, so keep each file small enough for one task.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header row.

    Nulls, NaN, infinities and empty strings are written as empty fields. Timestamps are formatted
    as ``YYYY-MM-DD HH:MM:SS``, with fractional seconds only when non-zero.
    """
    string_columns = {
        name: F.nullif(F.col(name).cast("string"), F.lit(""))
        for name, dtype in df.dtypes
        if dtype in ("string", "timestamp_ntz")
    }
    writer = (
        nullify_non_finite(df).withColumns(string_columns).write.options(**_CSV_OPTIONS)
    )
    writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(path, compression=compression, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Set lineSep explicitly so carriage returns inside values are not treated as line endings.
    return reader.csv(
        path, multiLine=True, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV with one record per line as string columns. Large files are split."""
    return spark.read.options(**_CSV_OPTIONS).csv(path)


def read_typed_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external CSV, casting by name. Invalid numbers become null; invalid timestamps raise."""
    raw_df = read_text_columns(spark, path)
    require_columns(raw_df, schema.names, path)

    def parse_column(field: StructField) -> Column:
        raw_value = F.col(field.name)
        value = parse_as_type(raw_value, field.dataType)
        if isinstance(field.dataType, TimestampNTZType):
            error_message = F.concat(
                F.lit(f"Unreadable {field.name} in {path}: "), raw_value
            )
            value = F.coalesce(
                value, F.when(raw_value != "", F.raise_error(error_message))
            )
        return value.alias(field.name)

    return raw_df.select(*map(parse_column, schema))
