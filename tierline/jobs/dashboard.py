"""Job that loads the dashboard's text feeds into typed data marts."""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.functions.frames import aggregate, create_local_df
from tierline.operators import dashboard, records
from tierline.session import run_concurrently
from tierline.sources import schemas
from tierline.sources.feeds import read_feed

SUMMARY = "summary.json"

_FEEDS = (
    schemas.COMPANY_NAMES,
    schemas.SCORE_FEED,
    schemas.APPLICATION_FEED,
    schemas.SIGNAL_FEED,
    schemas.FINANCE_FEED,
)
_OVERVIEW = schemas.Table(
    "overview",
    {
        "company_count": "bigint",
        "average_capital_ready_score": "double",
        "total_arr": "double",
        "total_mrr": "double",
        "named_count": "bigint",
        "trend_rows": "bigint",
        "behavioral_rows": "bigint",
        "financial_rows": "bigint",
        "application_rows": "bigint",
        "average_acceptance_rate": "double",
    },
)


def load_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five record marts and ``summary.json``, and return one row that describes them.

    The document also has the counts per credit action and tier. No mart holds applicants' tax
    numbers or emails.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "dashboard")
    raw_names, scores, applications, signals, finances = run_concurrently(
        spark, lambda table: read_feed(spark, data_dir, table), _FEEDS
    )
    name_lookup = records.build_name_lookup(raw_names)

    def write_mart(mart: DataFrame, name: str) -> DataFrame:
        # Sort by company so lookups can skip most of a mart using Parquet statistics.
        sorted_mart = mart.sortWithinPartitions("company_id")
        return storage.write_parquet(sorted_mart, f"{output_dir}/{name}.parquet")

    def load_scores() -> DataFrame:
        mart = write_mart(records.scores(scores, name_lookup), "score_records")
        return dashboard.summarise_scores(
            records.with_names(mart, name_lookup), named_count="count(listed_name)"
        )

    def load_trends() -> DataFrame:
        mart = write_mart(
            records.build_trend_records(scores, name_lookup), "trend_records"
        )
        return aggregate(mart, trend_rows="count(*)")

    def load_applications() -> DataFrame:
        mart = write_mart(
            records.build_application_records(applications, scores, name_lookup),
            "application_records",
        )
        return aggregate(mart, application_rows="count(*)")

    def load_signals() -> DataFrame:
        mart = write_mart(
            records.build_behavior_records(signals, name_lookup), "behavioral_records"
        )
        return dashboard.summarise_signals(mart).drop("first_company_ids")

    def load_finances() -> DataFrame:
        mart = write_mart(
            records.build_finance_records(finances, name_lookup), "financial_records"
        )
        return aggregate(mart, financial_rows="count(*)")

    loaders = (load_scores, load_trends, load_applications, load_signals, load_finances)
    rows = run_concurrently(spark, lambda loader: loader().first(), loaders)
    summary = {name: value for row in rows for name, value in row.asDict().items()}
    storage.write_json(spark, f"{output_dir}/{SUMMARY}", summary)
    return create_local_df(
        spark, [[summary[name] for name in _OVERVIEW.columns]], _OVERVIEW.ddl
    )
