"""Unpack input files on executors, the only ingestion step Spark has no built-in function for.

Archives are decompressed as a stream and split into blocks of whole lines, so task memory does not
grow with the size of an archive member. Parsing and casting the lines is left to Spark.
"""

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame

from tripclock.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

OK = "ok"
BLOCK_BYTES = 1 << 20

_BATCH_BYTES = 16 << 20
_UNREADABLE_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_COLUMNS = {
    "file_id": ("bigint", pa.int64()),
    "file_path": ("string", pa.string()),
    "status": ("string", pa.string()),
    "csv_members": ("int", pa.int32()),
    "header": ("string", pa.string()),
    "first_line_no": ("bigint", pa.int64()),
    "block": ("string", pa.string()),
}


def unpack_deliveries(
    deliveries: DataFrame, with_lines: bool, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per input file with its ``status``, ``csv_members`` and ``header`` line.

    If ``with_lines`` is set, readable files also produce one row per ``block`` of data lines.
    """

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {name: arrow_type for name, (_, arrow_type) in _COLUMNS.items()}
        )
        for batch in batches:
            rows, buffered_bytes = [], 0
            for delivery in batch.to_pylist():
                for row in _unpack_file(delivery, with_lines, block_bytes):
                    rows.append(row)
                    buffered_bytes += len(row.get("block", ""))
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema_ddl = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _COLUMNS.items()
    )
    files = deliveries.select("file_id", "file_path", "file_bytes")
    return files.mapInArrow(unpack_partition, schema_ddl)


def _unpack_file(delivery: dict, with_lines: bool, block_bytes: int) -> Iterator[dict]:
    status, csv_count, open_csv = _inspect_file(
        delivery["file_path"], delivery.pop("file_bytes")
    )
    metadata = delivery | {"status": status, "csv_members": csv_count}
    if status != OK:
        yield metadata
        return
    with open_csv() as stream:
        header_line = stream.readline().removeprefix(codecs.BOM_UTF8)
        metadata["header"] = header_line.removesuffix(b"\r\n").removesuffix(b"\n")
        yield metadata
        line_no = 2
        for block in _blocks(stream, block_bytes) if with_lines else ():
            yield metadata | {"first_line_no": line_no, "block": block}
            line_no += block.count(b"\n")


def _inspect_file(
    path: str, content: bytes | None
) -> tuple[str, int | None, Callable | None]:
    """Return the file's status, its CSV member count and a function that opens the CSV."""
    if not content:
        return "absent" if content is None else "empty", None, None
    if not path.endswith(".zip"):
        return _get_text_status(io.BytesIO(content)), None, lambda: io.BytesIO(content)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            member for member in archive.infolist() if member.filename.endswith(".csv")
        ]
        if len(members) != 1:
            return "member_count", len(members), None
        return (
            _get_text_status(archive.open(members[0])),
            1,
            lambda: archive.open(members[0]),
        )
    except _UNREADABLE_FILE_ERRORS:
        return "bad_archive", None, None


def _get_text_status(stream: IO[bytes]) -> str:
    # Keep reading after a decode error, since an archive's checksum is only verified at the end.
    status = OK
    for block in _blocks(stream, BLOCK_BYTES):
        try:
            block.decode("utf-8")
        except UnicodeDecodeError:
            status = "bad_text"
    return status


def _blocks(stream: IO[bytes], block_bytes: int) -> Iterator[bytes]:
    while chunk := stream.read(block_bytes):
        yield chunk + stream.readline()
