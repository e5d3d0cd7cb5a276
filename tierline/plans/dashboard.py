"""Queries over the dashboard's text feeds, which may be tables or CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import storage
from tierline.operators import dashboard, records
from tierline.operators.dashboard import Search
from tierline.plans import inputs
from tierline.sources import schemas
from tierline.sources.feeds import read_feed

SAVED_SEARCHES = (
    Search(" LAB ", sort_by="score", descending=True),
    Search("ÉQUIPE", action="Monitor", sort_by="arr"),
    Search("review", sort_by="name"),
)


def company_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display name and category per company."""
    return inputs.names(spark, data_dir)


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores as typed records with company names, ranked by score."""
    return records.scores(
        inputs.load_score_feed(spark, data_dir), inputs.names(spark, data_dir)
    )


def trend_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score history as typed records with company names and trend chart points."""
    return records.build_trend_records(
        inputs.load_score_feed(spark, data_dir), inputs.names(spark, data_dir)
    )


def application_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capital applications as typed records with company names and current terms."""
    return records.build_application_records(
        read_feed(spark, data_dir, schemas.APPLICATION_FEED),
        inputs.load_score_feed(spark, data_dir),
        inputs.names(spark, data_dir),
    )


def behavioral_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly behaviour signals as typed records with company names."""
    feed_df = read_feed(spark, data_dir, schemas.SIGNAL_FEED)
    return records.build_behavior_records(feed_df, inputs.names(spark, data_dir))


def financial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly financial metrics as typed records with company names."""
    feed_df = read_feed(spark, data_dir, schemas.FINANCE_FEED)
    return records.build_finance_records(feed_df, inputs.names(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest scores in one row: count, mean score and total revenue."""
    summary_df = dashboard.summarise_scores(
        inputs.load_latest_score_records(spark, data_dir)
    )
    return summary_df.drop("action_counts", "tier_counts")


def action_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest scores per credit action and per tier, including empty groups."""
    return dashboard.count_by_action_and_tier(
        inputs.load_latest_score_records(spark, data_dir)
    )


def signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each latest score into five labelled signal rows."""
    return dashboard.explode_signals(inputs.load_latest_score_records(spark, data_dir))


def weakest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest score's two weakest signals and the recommendation for the company."""
    return dashboard.with_weakest_signals(
        inputs.load_latest_score_records(spark, data_dir)
    ).selectExpr(
        "row_no",
        "company_id",
        "weakest[0].signal_label AS weakest_label",
        "weakest[0].signal_value AS weakest_value",
        "weakest[1].signal_label AS second_label",
        "weakest[1].signal_value AS second_value",
        "recommendation",
    )


def advance_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest score's advance, potential lift from behavioural data and colour."""
    return dashboard.with_offer(
        inputs.load_latest_score_records(spark, data_dir)
    ).selectExpr(
        "row_no",
        "company_id",
        "arr",
        "final_advance_rate",
        "advance_amount",
        "without_behavioral",
        "with_behavioral",
        "lift",
        "score_tone",
    )


def search_scores(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Return the latest scores matching each search, numbered in that search's sort order."""
    scores_df = records.with_names(
        inputs.load_latest_score_records(spark, data_dir), inputs.names(spark, data_dir)
    )
    return dashboard.run_searches(scores_df, searches)


def company_scorecard(
    spark: SparkSession, data_dir: str, company_id: str | None = None
) -> DataFrame:
    """Return the current decision with score and risk history, for one company or all.

    ``data_dir`` holds either the raw feeds or the marts built from them by ``load_dashboard``.
    With the marts, a single-company lookup scans little more than that company's rows.
    """
    mart_paths = [f"{data_dir}/{name}_records.parquet" for name in ("score", "trend")]
    if storage.exists(spark, mart_paths[0]):
        latest_df, history_df = map(spark.read.parquet, mart_paths)
    else:
        feed_df = inputs.load_score_feed(spark, data_dir)
        latest_df = records.with_names(
            records.parse_latest_scores(feed_df), inputs.names(spark, data_dir)
        )
        history_df = records.parse_score_history(feed_df)
    if company_id is not None:
        company_filter = F.col("company_id") == company_id
        latest_df = latest_df.filter(company_filter)
        history_df = history_df.filter(company_filter)
    return dashboard.build_scorecards(latest_df, history_df)


def application_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise applications in one row: consent, mean reported ARR and first five company IDs."""
    feed_df = read_feed(spark, data_dir, schemas.APPLICATION_FEED)
    return dashboard.summarise_applications(records.parse_feed(feed_df))


def behavioral_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the behaviour feed: row count, mean acceptance rate and first four company IDs."""
    feed_df = read_feed(spark, data_dir, schemas.SIGNAL_FEED)
    return dashboard.summarise_signals(records.parse_feed(feed_df))


def application_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve top-ranked applicants for the funding workflow."""
    return dashboard.build_shortlist(application_records(spark, data_dir))
