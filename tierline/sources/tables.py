"""Batch and streaming readers for file-based tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.sources.csv_files import csv_reader, read_csv_table
from tierline.sources.headings import PARQUET, read_headers, require_headers
from tierline.sources.schemas import Table, require_columns

_CSV_SUFFIXES = (".csv", ".csv.gz")


def has_suffix(path: str, *suffixes: str) -> bool:
    """Return whether a file or directory name ends with one of the suffixes."""
    return path.rstrip("/").lower().endswith(suffixes)


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names actually present in a Parquet or CSV table."""
    reader = (
        csv_reader(spark)
        if has_suffix(path, *_CSV_SUFFIXES)
        else spark.read.format("parquet")
    )
    return reader.load(path).columns


class ParquetSource:
    """A reader for a Parquet table with a declared schema.

    Spark silently reads missing columns as null, so every file is checked for required columns.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table) -> None:
        self._spark = spark
        self._path = path
        self._table = table
        self._checked: set[str] = set()

    def read(self) -> DataFrame:
        """Read the table, validating required columns in files added since the previous call."""
        spark = self._spark
        required_columns = self._table.required
        df = spark.read.schema(self._table.ddl).parquet(self._path)
        files = set(df.inputFiles())
        if new_files := sorted(files - self._checked):
            if len(files) == 1:
                require_columns(
                    stored_columns(spark, self._path), required_columns, self._path
                )
            else:
                require_headers(
                    read_headers(spark, new_files, PARQUET), required_columns
                )
        self._checked = files
        return df

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream. Call ``read`` before each batch to validate new files."""
        path = self._path
        if storage.is_file(self._spark, path):
            # A file stream requires a directory or a glob, so express the file path as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        # By default, Spark skips files modified over a week before the newest file it has seen.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        return (
            self._spark.readStream.options(**options)
            .schema(self._table.ddl)
            .parquet(path)
        )


def table_source(spark: SparkSession, data_dir: str, table: Table) -> ParquetSource:
    """Create a ``ParquetSource`` for a table in ``data_dir``."""
    return ParquetSource(spark, table_path(data_dir, table), table)


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``table`` with its declared schema: as CSV for a CSV suffix, otherwise as Parquet."""
    if has_suffix(path, *_CSV_SUFFIXES):
        return read_csv_table(spark, path, table)
    return ParquetSource(spark, path, table).read()


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``."""
    return table_source(spark, data_dir, table).read()
