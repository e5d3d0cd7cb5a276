"""DataFrame helpers for working with named SQL expressions."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each defined by a SQL expression over the columns of ``df``."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(grouped: GroupedData | DataFrame, /, **aggs: str) -> DataFrame:
    """Compute named aggregate expressions per group, or over a whole DataFrame."""
    return grouped.agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggs.items()))


def aggregate_sorted(df: DataFrame, keys: Sequence[str], /, **aggs: str) -> DataFrame:
    """Aggregate by key where Spark uses sort-based aggregation: sketches, arrays, strings, structs.

    IDs often share their leading bytes, which defeats the sort's fast prefix comparison, so a hash
    of the keys is prepended to the grouping columns.
    """
    grouped = with_columns(df, _hash=f"xxhash64({', '.join(keys)})").groupBy(
        "_hash", *keys
    )
    return aggregate(grouped, **aggs).drop("_hash")


def with_isolated_column(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Add or replace an expensive column in its own plan node by exploding a one-element array.

    In a plain projection, Spark would inline the expression into every downstream filter on it and
    compile it into one method with adjacent expressions. The JVM does not JIT-compile methods over
    8 KB. The trade-off is that the column is computed even when unused.
    """
    return df.withColumn(
        name, F.explode(F.array(F.expr(expr) if isinstance(expr, str) else expr))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
