"""Read and write CSV with a header row, quotes escaped by doubling, and multiline quoted fields."""

import re

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tierline.sources.headings import CSV, read_headers, require_headers
from tierline.sources.schemas import Table, require_columns

_EXACT_NUMBER_TYPES = ("int", "bigint", "decimal")


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that skips empty lines and reads empty fields as null."""
    return spark.read.format("csv").options(header=True, multiLine=True, escape='"')


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves leading and trailing whitespace in fields."""
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV part files, each with a header, overwriting existing output."""
    csv_writer(df).save(path, mode="overwrite")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, distinguishing empty strings (quoted) from nulls (unquoted)."""
    # Unquoted empty fields are always null; a custom nullValue preserves quoted empty strings.
    return csv_reader(spark).schema(schema).option("nullValue", "\0").load(path)


def _normalize_header(header: str) -> str:
    return re.sub(r"[\s_]", "", header).lower()


def _build_cast_expr(source_expr: str, name: str, data_type: str) -> str:
    if not data_type.startswith(_EXACT_NUMBER_TYPES):
        return f"try_cast({source_expr} AS {data_type})"
    # Cast via decimal because spreadsheets write integers as "17850.0".
    decimal_expr = f"try_cast({source_expr} AS decimal(38, 12))"
    cast_expr = f"try_cast({decimal_expr} AS {data_type})"
    error_message = f"concat(_metadata.file_path, ': {name} ', {source_expr}, ' does not fit {data_type}')"
    return (
        f"if({cast_expr} <=> {decimal_expr}, {cast_expr}, raise_error({error_message}))"
    )


def read_csv_table(
    spark: SparkSession, path: str, table: Table, *extra_exprs: str
) -> DataFrame:
    """Read CSV files that share a header and cast them to the schema of ``table``.

    Headers match in any order, ignoring case, whitespace and underscores, so ``UnitPrice`` matches
    ``unit_price``. Unparseable values become null, but a number that would need rounding raises an
    error that includes the value. ``extra_exprs`` are selected as additional columns.
    """
    raw_df = csv_reader(spark).option("enforceSchema", False).load(path)
    quoted = {
        _normalize_header(header): "`" + header.replace("`", "``") + "`"
        for header in raw_df.columns
    }
    source_columns = {
        name: quoted[_normalize_header(name)]
        for name in table.columns
        if _normalize_header(name) in quoted
    }
    if len(files := raw_df.inputFiles()) > 1:
        declared = {_normalize_header(name): name for name in table.columns}
        layouts = read_headers(
            spark, files, CSV, lambda name: declared.get(_normalize_header(name), name)
        )
        require_headers(layouts.filter("size(headings) > 0"), table.required)
    require_columns(source_columns, table.required, files[0] if files else path)
    cast_exprs = (
        f"{_build_cast_expr(source_columns.get(name, 'NULL'), name, data_type)} AS {name}"
        for name, data_type in table.columns.items()
    )
    return raw_df.selectExpr(*cast_exprs, *extra_exprs)
