"""Job that ingests CSV deliveries into typed tables, loading or quarantining every line."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.times import truncate_to_week, parse_time, format_time
from tierline.session import run_concurrently
from tierline.sources import schemas
from tierline.sources.csv_files import read_csv_table
from tierline.sources.tables import table_path

QUARANTINE = "quarantine"

# Supported source tables, each with its timestamp column.
SOURCES = {
    schemas.INVOICE_LINES.name: (schemas.INVOICE_LINES, "invoice_date"),
    schemas.PRODUCT_EVENTS.name: (schemas.PRODUCT_EVENTS, "event_time"),
}


class Delivery(NamedTuple):
    """CSV files of one source that share a header and a time format, such as ``M/d/yyyy H:mm``."""

    source: str
    number: int
    path: str
    time_format: str


def _read(spark: SparkSession, delivery: Delivery) -> DataFrame:
    if delivery.source not in SOURCES:
        raise ValueError(
            f"unknown source {delivery.source!r}; choose one of {', '.join(SOURCES)}"
        )
    table, time_column = SOURCES[delivery.source]
    lineage_columns = (f"{delivery.number} AS delivery", "_metadata.file_path AS file")
    lines = read_csv_table(spark, delivery.path, table, *lineage_columns)
    parsed = with_columns(
        lines, occurred_at=parse_time(time_column, delivery.time_format)
    )
    # Only quarantined lines need the raw timestamp; valid lines derive theirs from occurred_at.
    return with_columns(
        parsed, **{time_column: f"if(occurred_at IS NULL, {time_column}, NULL)"}
    )


def _write(lines: DataFrame, path: str) -> DataFrame:
    """Write zstd Parquet; higher compression pays off as lines go to both staging and output."""
    return storage.write_parquet(lines, path, compression="zstd")


def _ingest_source(source: str, lines: DataFrame, output_dir: str) -> DataFrame:
    table, time_column = SOURCES[source]
    valid_lines = lines.filter("occurred_at IS NOT NULL")
    normalized = with_columns(valid_lines, **{time_column: format_time("occurred_at")})
    reason = f"if({time_column} IS NULL, 'missing_time', 'bad_time')"
    invalid_lines = with_columns(lines.filter("occurred_at IS NULL"), reason=reason)
    ingested = _write(normalized.drop("file"), table_path(output_dir, table))
    quarantined = _write(invalid_lines, f"{output_dir}/{QUARANTINE}/{source}")
    return with_columns(
        ingested.unionByName(quarantined, allowMissingColumns=True),
        source=f"'{source}'",
    )


def land_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], output_dir: str
) -> DataFrame:
    """Ingest billing and event CSV deliveries into the tables of a data directory.

    Timestamps are normalized to UTC in the format the weekly jobs expect, and ``occurred_at`` keeps
    fractional seconds. Lines with a missing or invalid timestamp go to ``quarantine`` with their
    source file and the reason. All files are parsed before a previous run's output is overwritten.
    Returns the written line count and min/max timestamps per source, delivery, company and week.
    """
    if not deliveries:
        raise ValueError("there is no delivery to land")
    delivery_dfs = run_concurrently(
        spark, lambda delivery: _read(spark, delivery), deliveries
    )

    def stage_source(source: str) -> tuple[str, DataFrame]:
        source_dfs = [
            lines
            for lines, delivery in zip(delivery_dfs, deliveries)
            if delivery.source == source
        ]
        staging_dir = storage.make_unique_path(spark, "delivered")
        return source, _write(reduce(DataFrame.union, source_dfs), staging_dir)

    def ingest_staged(staged: tuple[str, DataFrame]) -> DataFrame:
        week_expr = (
            f"coalesce(string({truncate_to_week('occurred_at')}), 'unreadable') AS week"
        )
        company_expr = "coalesce(company_id, 'unknown') AS company_id"
        written = _ingest_source(*staged, output_dir)
        return written.selectExpr(
            "source", "delivery", company_expr, week_expr, "occurred_at"
        )

    staged_sources = run_concurrently(
        spark, stage_source, sorted({delivery.source for delivery in deliveries})
    )
    lines = reduce(
        DataFrame.union, run_concurrently(spark, ingest_staged, staged_sources)
    )
    return aggregate(
        lines.groupBy("source", "delivery", "company_id", "week"),
        line_count="count(*)",
        first_time="min(occurred_at)",
        last_time="max(occurred_at)",
    )
