"""Distributed row numbers and running totals over groups of any size, up to the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.storage import checkpoint

GLOBAL_GROUP_KEY = "0"


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    within: str = GLOBAL_GROUP_KEY,
    /,
    **value_exprs: str,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression.

    ``within`` is the grouping expression, and ``order_by`` must be unique within each group.
    Neither ``within`` nor any of ``value_exprs`` may evaluate to null.

    A plain window would sort each group in a single task. Instead, the table is range-partitioned
    evenly, running totals are computed per partition, and groups that span partitions are offset
    by their totals from the preceding ones. The partitioned data is checkpointed because range
    boundaries are sampled, and both passes and any retried task must see the same boundaries.
    """
    partitioned = with_columns(rows, _group=within).repartitionByRange(
        "_group", *order_by
    )
    checkpointed = checkpoint(with_columns(partitioned, _slice="spark_partition_id()"))

    offset_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Only a partition's first group can start in an earlier one, so each has at most one offset row.
    offsets = aggregate(
        checkpointed.groupBy("_slice", "_group"),
        **{
            f"_{name}": f"sum(sum({expr})) OVER ({offset_window})"
            for name, expr in value_exprs.items()
        },
    ).dropna()

    running_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning on _slice would give some tasks several ranges and leave others empty.
    repartitioned = checkpointed.repartitionById(
        max(1, checkpointed.rdd.getNumPartitions()), "_slice"
    )
    local_totals = repartitioned.withColumns(
        {
            name: F.expr(f"sum({expr})").over(running_window)
            for name, expr in value_exprs.items()
        }
    )
    totals = local_totals.join(F.broadcast(offsets), ["_slice", "_group"], "left")
    return totals.selectExpr(
        *rows.columns,
        *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in value_exprs),
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: str = GLOBAL_GROUP_KEY,
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within each group."""
    return with_running_totals(rows, order_by, within, **{output_col: "1"})
