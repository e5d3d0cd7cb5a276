"""Read dashboard feeds from tables of numbered rows or directly from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import storage
from tierline.operators.ranking import with_row_number
from tierline.operators.records import LATEST_FEED, TREND_FEED
from tierline.sources import schemas
from tierline.sources.csv_files import csv_reader
from tierline.sources.schemas import Table
from tierline.sources.tables import read_table, table_path

LATEST_SCORES_FILE = "latest_scores.csv"
SCORE_TREND_FILE = "score_trend.csv"
SIGNALS_FILE = "behavioral_signals.csv"
FINANCE_FILE = "financial_metrics.csv"

_FEED_FILES = {
    schemas.SIGNAL_FEED.name: SIGNALS_FILE,
    schemas.FINANCE_FEED.name: FINANCE_FILE,
    schemas.APPLICATION_FEED.name: "applications.csv",
    schemas.COMPANY_NAMES.name: "company_names.csv",
}


def read_feed_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files as numbered rows of strings; blank fields are empty, missing columns null.

    ``row_no`` starts at 1 and continues across files in path order.
    """
    reader = csv_reader(spark).options(
        enforceSchema=False, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True
    )
    raw_df = reader.load(path)
    feed_df = raw_df.selectExpr(
        "_metadata.file_path AS _file",
        "monotonically_increasing_id() AS _line",
        *(
            (
                f"coalesce({name}, '') AS {name}"
                if name in raw_df.columns
                else f"string(NULL) AS {name}"
            )
            for name in table.optional
        ),
    )
    return with_row_number(feed_df, "row_no", ["_file", "_line"]).selectExpr(
        "row_no", *table.optional
    )


def read_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a feed from its table in ``data_dir``, falling back to CSV if the table is absent."""
    if storage.exists(spark, table_path(data_dir, table)):
        return read_table(spark, data_dir, table)
    if table.name != schemas.SCORE_FEED.name:
        return read_feed_csv(spark, f"{data_dir}/{_FEED_FILES[table.name]}", table)
    latest, trend = (
        read_feed_csv(spark, f"{data_dir}/{file}", table).withColumn(
            "feed", F.lit(feed)
        )
        for feed, file in (
            (LATEST_FEED, LATEST_SCORES_FILE),
            (TREND_FEED, SCORE_TREND_FILE),
        )
    )
    return latest.unionByName(trend)
