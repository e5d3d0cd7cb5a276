"""Weekly jobs that score companies with a deployed model and publish the decisions."""

from pyspark.sql import DataFrame, SparkSession

from tierline import policy, storage
from tierline.functions.frames import with_columns
from tierline.model import training
from tierline.operators import portfolio, revenue
from tierline.operators.weeks import COMPANY_WEEK, filter_weeks, get_latest_weeks
from tierline.plans import behavior, inputs
from tierline.session import run_concurrently
from tierline.sources import feeds, schemas
from tierline.sources.csv_files import read_written_csv, write_csv
from tierline.sources.incremental import UpsertTable
from tierline.sources.tables import read_table

SCORE_HISTORY = "score_history"


def score_connected_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    rule_weight_pct: float = policy.RULE_WEIGHT_PCT,
) -> DataFrame:
    """Score the latest week for every company with billing history, including inactive ones.

    The decisions are upserted into ``score_history``. ``model_path`` points to a saved model or a
    table of model terms, and defaults to the one in ``data_dir``.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "connected-scores")
    model = inputs.resolve_model(spark, data_dir, model_path)
    financials, latest_week = revenue.compute_latest_features(
        read_table(spark, data_dir, schemas.INVOICE_LINES)
    )
    reports = behavior.with_usage_and_support(spark, data_dir, financials, latest_week)
    scored = training.score_reports(reports, model, rule_weight_pct)
    decisions = storage.checkpoint(portfolio.present(scored, portfolio.LATEST_COLUMNS))
    history = UpsertTable(
        f"{output_dir}/{SCORE_HISTORY}",
        decisions.schema,
        COMPANY_WEEK,
        "unix_date(week_start)",
    )
    history.upsert(decisions)
    return decisions


def publish_handoff_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    rule_weight_pct: float = policy.RULE_WEIGHT_PCT,
) -> DataFrame:
    """Write the four CSV files consumed by the dashboard, finance and product teams.

    They contain the latest week's scores, which are returned, and eight weeks of scores, revenue and
    behaviour for that week's top ten companies. The dashboard job reads them under the same names.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "handoff")
    reports = inputs.reports(spark, data_dir)
    recent_weeks = get_latest_weeks(reports, portfolio.RECENT_WEEKS)
    decisions = with_columns(
        training.score_reports(
            reports, inputs.resolve_model(spark, data_dir, model_path), rule_weight_pct
        ),
        scoring_date="week_start",
        data_sources="'weekly_reports,risk_model'",
    )
    top_company_history = storage.checkpoint(
        portfolio.get_top_company_history(decisions, recent_weeks)
    )
    latest_scores = portfolio.present(
        filter_weeks(decisions, recent_weeks[:1]),
        ("company_id", "scoring_date", *portfolio.SCORECARD_COLUMNS, "data_sources"),
    )
    marts = {
        feeds.LATEST_SCORES_FILE: latest_scores,
        feeds.SCORE_TREND_FILE: portfolio.present(
            top_company_history, portfolio.TREND_COLUMNS
        ),
        feeds.FINANCE_FILE: portfolio.present(
            top_company_history, portfolio.FINANCE_COLUMNS
        ),
        feeds.SIGNALS_FILE: portfolio.present(
            top_company_history, (*portfolio.BEHAVIOR_COLUMNS, "data_sources")
        ),
    }
    run_concurrently(
        spark, lambda name: write_csv(marts[name], f"{output_dir}/{name}"), marts
    )
    return read_written_csv(
        spark, f"{output_dir}/{feeds.LATEST_SCORES_FILE}", latest_scores.schema
    )
