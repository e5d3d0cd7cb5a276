"""Read raw event CSV files whose column names and order vary by company."""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.functions import cells
from tierline.functions.frames import with_columns, with_isolated_column
from tierline.operators.configs import with_settings
from tierline.operators.lookup import join_lookup
from tierline.sources.csv_files import csv_reader
from tierline.sources.headings import CSV, read_headers, require_headers

# Headers required in every file, mapped to their standard event column names.
REQUIRED_HEADERS = {
    "company_id": "company_id",
    "user_id": "user_id",
    "event_name": "event_name",
    "timestamp": "event_time",
}

_FILE_PATH_COLUMN = "_metadata.file_path"


def _list_files(spark: SparkSession, path: str) -> list[str]:
    """List the paths of non-empty files as they appear in ``_metadata.file_path``."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        "length > 0"
    )
    return [file for (file,) in files.selectExpr(_FILE_PATH_COLUMN).collect()]


def _read_cells(
    spark: SparkSession, path: str, layouts: DataFrame, positions: range
) -> DataFrame:
    """Read rows as positional columns (``cell_1``, ``cell_2``, ...) joined to their file's layout.

    With CRLF auto-detection, the parser would also rewrite line endings inside quoted fields.
    Instead, rows are split on LF and the trailing CR is stripped from the last field.
    """
    reader = csv_reader(spark).schema(
        ", ".join(f"cell_{pos} string" for pos in positions)
    )
    raw_df = reader.load(path, recursiveFileLookup=True, lineSep="\n")
    with_path_df = with_columns(raw_df, file=_FILE_PATH_COLUMN)
    with_layout_df = join_lookup(
        with_path_df, layouts, ["file"], spread_by=raw_df.columns
    )

    def strip_trailing_cr(column: str, position: int) -> str:
        has_trailing_cr = (
            rf"has_returns AND size(headings) = {position} AND endswith({column}, '\r')"
        )
        return f"if({has_trailing_cr}, nullif(left({column}, length({column}) - 1), ''), {column})"

    return with_columns(
        with_layout_df,
        **{f"cell_{pos}": strip_trailing_cr(f"cell_{pos}", pos) for pos in positions},
    )


def read_event_files(spark: SparkSession, path: str, settings: DataFrame) -> DataFrame:
    """Read raw events from a CSV file or directory, leaving ``event_time`` as a string.

    The duration comes from the column named by the company's ``duration_property``, and is null
    if the file has no such column. All files are read positionally in a single scan, regardless
    of layout, and each file's header is then used to map positions to columns.
    """
    position_exprs = {
        f"{name}_at": f"array_position(headings, '{name}')" for name in REQUIRED_HEADERS
    }
    required_positions = f"({', '.join(position_exprs)})"
    layouts = with_columns(
        with_columns(
            read_headers(spark, _list_files(spark, path), CSV), **position_exprs
        ),
        other_headings=f"transform(headings, (h, index) -> if(index + 1 IN {required_positions}, NULL, h))",
    )
    layouts = storage.write_parquet(
        layouts, storage.make_unique_path(spark, "headings")
    )
    require_headers(layouts, list(REQUIRED_HEADERS))
    (max_columns,) = layouts.selectExpr("coalesce(max(size(headings)), 1)").first()
    positions = range(1, max_columns + 1)

    def build_cell_expr(position_column: str) -> str:
        return f"CASE {position_column} {' '.join(f'WHEN {pos} THEN cell_{pos}' for pos in positions)} END"

    events = with_columns(
        _read_cells(spark, path, layouts, positions),
        **{
            column: build_cell_expr(f"{header}_at")
            for header, column in REQUIRED_HEADERS.items()
        },
    )
    # Isolate event_time so that each check on it does not re-evaluate the CASE expression.
    events = with_isolated_column(events, "event_time", "event_time")
    with_position_df = with_columns(
        with_settings(
            events, settings, ["duration_property"], spread_by=["event_time"]
        ),
        duration_at="array_position(other_headings, duration_property)",
    )
    return with_columns(
        with_position_df, duration=build_cell_expr("duration_at")
    ).selectExpr(
        *REQUIRED_HEADERS.values(),
        f"{cells.number_or_null('duration')} AS duration_seconds",
    )
