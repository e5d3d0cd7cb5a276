"""Weekly tables in which each row depends on the company's earlier rows, regardless of their age."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierline import storage
from tierline.functions.frames import aggregate, with_columns
from tierline.operators.weeks import COMPANY_WEEK
from tierline.sources.incremental import BatchLog, UpsertTable, upsert_rows


def create_weekly_table(table_dir: str, schema_ddl: str) -> UpsertTable:
    """Create an ``UpsertTable`` keyed by company and week, and partitioned by week."""
    return UpsertTable(
        table_dir, StructType.fromDDL(schema_ddl), COMPANY_WEEK, "unix_date(week_start)"
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return aggregate(
        entries.groupBy("company_id"),
        weeks="array_distinct(flatten(collect_list(weeks)))",
        ever="max(ever)",
    )


@dataclass(frozen=True)
class WeeklyHistoryUpdater:
    """Incrementally updates a table from ``create_weekly_table``, handling out-of-order rows.

    ``complete`` derives all of the table's columns from the input columns. It may look back up to
    ``reach`` rows, and receives an ``ever`` column indicating whether any of the company's rows
    satisfies the ``ever`` predicate. An index of each company's weeks prunes reads to the
    partitions that a batch needs.
    """

    table: UpsertTable
    complete: Callable[[DataFrame], DataFrame]
    reach: int
    ever: str = "false"

    def restate(self, batch_id: int, batch_df: DataFrame) -> None:
        """Recompute the batch's rows and their dependent rows, and upsert those that changed."""
        spark = batch_df.sparkSession
        table = self.table
        columns = self.table.schema.names
        table.recover(spark)
        batch_df = storage.checkpoint(batch_df)
        week_index = BatchLog(f"{table.folder}/weeks", "0", _merge_entries)
        entries = aggregate(
            batch_df.groupBy("company_id"),
            weeks="collect_set(week_start)",
            ever=f"max({self.ever})",
        )
        batch_index_df, existing_index_df = week_index.append(batch_id, entries)
        if existing_index_df is None:
            table.upsert(
                self.complete(batch_df.join(batch_index_df.drop("weeks"), "company_id"))
            )
            return

        scopes_df = storage.checkpoint(self._scopes(batch_index_df, existing_index_df))
        required_keys_df = scopes_df.selectExpr(
            "company_id", "explode(weeks) AS week_start"
        )
        partition_rows_df = table.read(spark, table.parts_of(required_keys_df))
        existing_df = partition_rows_df.join(
            required_keys_df, [*COMPANY_WEEK], "left_semi"
        )
        merged_df = upsert_rows(existing_df, batch_df, COMPANY_WEEK).join(
            scopes_df.drop("weeks"), "company_id"
        )
        restated_df = (
            self.complete(merged_df).filter("week_start >= since").selectExpr(*columns)
        )
        table.upsert(restated_df.exceptAll(existing_df.selectExpr(*columns)))

    def _scopes(
        self, batch_index_df: DataFrame, existing_index_df: DataFrame
    ) -> DataFrame:
        """Return the ``weeks`` to read and first affected week (``since``) per updated company."""
        known_weeks_df = _merge_entries(
            existing_index_df.join(batch_index_df, "company_id", "left_semi")
        )
        joined_df = batch_index_df.join(
            known_weeks_df.toDF("company_id", "known_weeks", "was"),
            "company_id",
            "left",
        )
        bounds_df = with_columns(
            with_columns(
                joined_df,
                observed="array_sort(array_union(weeks, coalesce(known_weeks, weeks)))",
            ),
            first="if(ever AND NOT was, 1, array_position(observed, array_min(weeks)))",
            last="if(ever AND NOT was, size(observed), array_position(observed, array_max(weeks)))",
        )
        start_expr = f"greatest(first - {self.reach}, 1)"
        return bounds_df.selectExpr(
            "company_id",
            f"slice(observed, int({start_expr}), int(last + {self.reach} - {start_expr} + 1)) AS weeks",
            "element_at(observed, int(first)) AS since",
            "ever OR coalesce(was, false) AS ever",
        )
