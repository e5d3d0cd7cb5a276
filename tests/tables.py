"""Helpers for building small test tables. Columns omitted from a row default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.sources.schemas import Table

FIRST_MONDAY = date(2025, 1, 6)


def week_date(week_number: int) -> date:
    """Return the Monday `week_number` weeks after `FIRST_MONDAY`."""
    return FIRST_MONDAY + timedelta(weeks=week_number)


def make_invoice_line(
    week_number: int, price: object, quantity: int = 1, **overrides: object
) -> dict:
    """Build a valid invoice line for company "a" and customer 1, with optional column overrides."""
    return {
        "invoice_no": f"{week_number}",
        "company_id": "a",
        "customer_id": 1,
        "quantity": quantity,
        "unit_price": Decimal(str(price)),
        "invoice_date": f"{week_date(week_number)} 12:00:00",
        "loaded_at": datetime(2026, 1, 1),
    } | overrides


def make_event(
    week_number: int,
    event_name: str | None,
    user_id: str | None = "u",
    **overrides: object,
) -> dict:
    """Build a valid product event for company "a", with optional column overrides."""
    timestamp = f"{week_date(week_number)} 12:00:00"
    return {
        "company_id": "a",
        "user_id": user_id,
        "event_name": event_name,
        "event_time": timestamp,
    } | overrides


def _to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), StructType.fromDDL(table.ddl)
    )


def write_table(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> str:
    """Append the rows to the table as a new Parquet part file and return the table's path."""
    path = data_dir / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
    )
    return str(path)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
