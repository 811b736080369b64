"""Read and write tables as folders of ZIP archives, each holding one CSV file of bounded size."""

import io
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripclock.operators.frames import nullify_non_finite, create_small_frame
from tripclock.sources.files import Folder

_MEMBER_BYTES = 64 << 20


def write_zipped_csv(
    df: DataFrame, path: str, member_name: str, member_bytes: int = _MEMBER_BYTES
) -> None:
    """Write a new folder of ZIP archives, using the same CSV format as ``write_csv``.

    Tasks build the archives and Spark's text writer stores them, one per file. The writer appends
    a newline, so each archive declares that newline in advance as its ZIP comment.
    """
    header = ",".join(df.columns).encode() + b"\n"

    def zip_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in batch[0].to_numpy(zero_copy_only=False)
        )
        for first_line in lines:
            content = bytearray(header + first_line)
            buffer = io.BytesIO()
            while len(content) < member_bytes and (line := next(lines, None)):
                content += line
            with zipfile.ZipFile(
                buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
            ) as archive:
                archive.comment = b"\n"
                archive.writestr(member_name, content)
            yield pa.record_batch({"archive": [buffer.getvalue()[:-1]]})

    line = F.concat(
        F.concat_ws(",", *(_format_csv_field(*column) for column in df.dtypes)),
        F.lit("\n"),
    )
    lines = nullify_non_finite(df).select(line.cast("binary").alias("line"))
    if df.isEmpty():
        lines = create_small_frame(df.sparkSession, [[b""]], lines.schema)
    folder = Folder(df.sparkSession, path)
    staging_dir = folder.new_name()
    # A partitioned write avoids creating empty files for tasks with no rows.
    archives = lines.mapInArrow(zip_partition, "archive binary").selectExpr(
        "string(archive)", "0 AS part"
    )
    archives.write.partitionBy("part").option("maxRecordsPerFile", 1).text(
        folder.path_of(staging_dir)
    )
    for index, name in enumerate(folder.matching(f"{staging_dir}/part=0/part-*")):
        folder.publish(name, f"part-{index:05d}.zip")
    folder.discard(staging_dir)


def read_zipped_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_zipped_csv`` output, failing on a mismatched header or extra archive members."""
    columns = schema.names

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zip_bytes in (
            zip_bytes for batch in batches for zip_bytes in batch["content"]
        ):
            with zipfile.ZipFile(io.BytesIO(zip_bytes.as_py())) as archive:
                (content,) = map(archive.read, archive.namelist())
            options = {
                "column_types": dict.fromkeys(columns, pa.string()),
                "strings_can_be_null": True,
            }
            table = csv.read_csv(
                io.BytesIO(content),
                csv.ReadOptions(use_threads=False, block_size=len(content) + 1),
                csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                csv.ConvertOptions(null_values=[""], **options),
            )
            if table.column_names != columns:
                raise ValueError(
                    f"An archive in {path} has the columns {table.column_names}"
                )
            yield from table.to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    raw_df = files.select("content").mapInArrow(
        parse, ", ".join(f"`{c}` string" for c in columns)
    )
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _format_csv_field(name: str, dtype: str) -> Column:
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)
        if dtype == "string"
        else text
    )
