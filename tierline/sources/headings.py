"""Read and validate each file's columns, since Spark infers the schema from a single file."""

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.functions.frames import create_local_df
from tierline.session import run_concurrently, distribute_package
from tierline.sources.schemas import require_columns

PARQUET, CSV = "parquet", "csv"

_LAYOUT_SCHEMA = "file string, headings array<string>, has_returns boolean"
_FILES_PER_TASK = 200
_MAX_HEADER_LINES = 100


def _parse_header(lines: Iterable[str]) -> tuple[list[str], bool]:
    """Return the first non-empty CSV record and whether it ends with CRLF."""
    last_line = ""
    records = csv.reader((last_line := line) for line in lines)
    return next(filter(None, records), []), last_line.endswith("\r\n")


def _read_directly(file: str, kind: str) -> tuple[list[str], bool]:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", file))
    if kind == PARQUET:
        partition_columns = re.findall("/([^/=]+)=", path)
        return [
            *pq.read_schema(path, filesystem=filesystem).names,
            *partition_columns,
        ], False
    with filesystem.open_input_stream(path) as stream:
        return _parse_header(
            io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")
        )


def _read_header_with_spark(
    spark: SparkSession, file: str, kind: str
) -> tuple[list[str], bool]:
    path = re.sub(r"([][{}*?\\])", r"\\\1", unquote(file))
    if kind == PARQUET:
        return [
            *spark.read.parquet(path).columns,
            *re.findall("/([^/=]+)=", path),
        ], False
    lines = spark.read.text(path, lineSep="\n").head(_MAX_HEADER_LINES)
    return _parse_header(f"{line.value}\n" for line in lines)


def read_headers(
    spark: SparkSession,
    files: Sequence[str],
    kind: str,
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Return each ``file`` with its ``headings``, reading only the Parquet footer or CSV header.

    Headers are read on the executors with PyArrow. If PyArrow cannot access the filesystem, this
    falls back to one Spark read per file.
    """

    def build_layout(file: str, headers: list[str], has_crlf: bool) -> dict:
        return {
            "file": file,
            "headings": list(map(rename, headers)),
            "has_returns": has_crlf,
        }

    try:
        for file in files[:1]:
            _read_directly(file, kind)
    except (OSError, pa.ArrowException):
        results = run_concurrently(
            spark, lambda file: _read_header_with_spark(spark, file, kind), files
        )
        rows = (
            build_layout(file, *result).values() for file, result in zip(files, results)
        )
        return create_local_df(spark, rows, _LAYOUT_SCHEMA)

    schema = to_arrow_schema(StructType.fromDDL(_LAYOUT_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                build_layout(file, *_read_directly(file, kind))
                for file in batch["file"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    distribute_package(spark)
    files_df = create_local_df(spark, ([file] for file in files), "file string")
    return files_df.coalesce(1 + len(files) // _FILES_PER_TASK).mapInArrow(
        read_files, _LAYOUT_SCHEMA
    )


def require_headers(layouts: DataFrame, required: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` for the first file from ``read_headers`` missing a column."""
    missing = F.array_except(F.lit(list(required)).cast("array<string>"), "headings")
    if invalid_layout := layouts.where(F.size(missing) > 0).orderBy("file").first():
        require_columns(invalid_layout.headings, required, unquote(invalid_layout.file))
