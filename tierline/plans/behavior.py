"""Queries over product events, vendor exports, connector configs and support tickets."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.numeric import nan_to_null
from tierline.operators import (
    configs,
    exports,
    features,
    revenue,
    scoring,
    support,
    usage,
)
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import billing, inputs
from tierline.sources import schemas
from tierline.sources.event_files import read_event_files
from tierline.sources.tables import read_table

_EVENT_COLUMNS = ("company_id", "user_id", "event_name", "event_time")


def resolve_connector_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest event-name mapping, with all fallbacks and defaults applied."""
    return inputs.load_connector_settings(spark, data_dir)


def output_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields that a company's output contract requires but the connector does not provide."""
    return configs.find_contract_violations(
        inputs.load_connector_settings(spark, data_dir)
    )


def fetch_company_events(
    spark: SparkSession,
    data_dir: str,
    company_id: str = "co_00000000",
    start: datetime = datetime(2025, 4, 7),
    end: datetime = datetime(2025, 10, 6),
) -> DataFrame:
    """Return one company's raw events in ``[start, end)``."""
    events_df = read_table(spark, data_dir, schemas.PRODUCT_EVENTS)
    return usage.get_company_events(events_df, company_id, start, end).selectExpr(
        "event_id",
        *_EVENT_COLUMNS,
        f"{nan_to_null('duration_seconds')} AS duration_seconds",
    )


def ingest_event_files(
    spark: SparkSession, folder: str, settings: DataFrame
) -> DataFrame:
    """Load company CSV files into one typed event table, normalising the duration column name."""
    events_df = usage.parse_event_times(read_event_files(spark, folder, settings))
    return events_df.selectExpr(*_EVENT_COLUMNS, "duration_seconds")


def _read_vendor_lines(spark: SparkSession, data_dir: str, vendor: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.VENDOR_EXPORTS).filter(
        f"vendor = '{vendor}'"
    )


def ingest_mixpanel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Mixpanel's nested JSON lines into the standard event schema, skipping malformed ones."""
    parsed_df = exports.parse_lines_with_duration(
        _read_vendor_lines(spark, data_dir, exports.MIXPANEL),
        inputs.load_connector_settings(spark, data_dir),
    )
    return parsed_df.filter(exports.IS_MAPPED).selectExpr(
        *exports.EVENT_COLUMNS, "duration_seconds"
    )


def ingest_amplitude_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Amplitude's flat JSON lines into the standard event schema.

    For logged-out users, ``user_id`` falls back to the Amplitude ID.
    """
    parsed_df = exports.parse_lines(
        _read_vendor_lines(spark, data_dir, exports.AMPLITUDE)
    )
    return parsed_df.filter(exports.IS_MAPPED).selectExpr(*exports.EVENT_COLUMNS)


def event_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each company's event names are classified, and which are unmapped or never sent."""
    return usage.compute_mapping_coverage(
        inputs.load_valid_events(spark, data_dir),
        inputs.load_connector_settings(spark, data_dir),
    )


def _load_weekly_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.weekly_totals(
        usage.aggregate_user_events(inputs.load_classified_events(spark, data_dir))
    )


def _load_weekly_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = read_table(spark, data_dir, schemas.PRODUCT_EVENTS)
    return usage.aggregate_weekly_events(
        events_df, inputs.load_connector_settings(spark, data_dir)
    )


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, session and active user counts and events per session, by company and week."""
    return _load_weekly_user_totals(spark, data_dir).selectExpr(
        *COMPANY_WEEK,
        "total_events",
        "session_count",
        "active_users",
        "events_per_session",
    )


def weekly_output_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output acceptance and regeneration counts and rates, by company and week."""
    return usage.with_acceptance(_load_weekly_event_totals(spark, data_dir)).selectExpr(
        *COMPANY_WEEK,
        "accepted_outputs",
        "regenerated_outputs",
        "generated_outputs",
        "acceptance_rate",
        "regeneration_rate",
    )


def weekly_champion_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of users with sessions who meet their company's weekly champion threshold."""
    return _load_weekly_user_totals(spark, data_dir).selectExpr(
        *COMPANY_WEEK,
        "champion_min_sessions",
        "users_with_sessions",
        "champion_users",
        "champion_user_rate",
    )


def session_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean session duration by company and week, and its change over four observed weeks."""
    return usage.with_duration_trend(
        _load_weekly_event_totals(spark, data_dir)
    ).selectExpr(
        *COMPANY_WEEK,
        "used_session_end",
        "avg_session_duration",
        "session_duration_change_pct",
    )


def calendar_duration_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean session minutes and their four-week change on a gap-filled weekly calendar."""
    return usage.compute_calendar_duration_trend(
        _load_weekly_event_totals(spark, data_dir)
    )


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-close and restated signals for company-weeks with late-arriving events."""
    return usage.compute_late_restatements(
        inputs.load_classified_events(spark, data_dir, "received_at")
    )


def _load_weekly_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.aggregate_weekly_tickets(
        read_table(spark, data_dir, schemas.SUPPORT_TICKETS)
    )


def weekly_support_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count, mean frustration and sentiment score, by company and week."""
    return scoring.with_band_scores(
        _load_weekly_tickets(spark, data_dir), "sentiment_score"
    )


def with_signals_and_support(
    spark: SparkSession, data_dir: str, financials: DataFrame, signals: DataFrame
) -> DataFrame:
    """Join ``financials`` with ``signals`` and the support signals and segments in ``data_dir``."""
    company_names_df = read_table(
        spark,
        data_dir,
        schemas.COMPANY_NAMES.requiring("company_id", "company_segment"),
    )
    return features.join_weekly_features(
        financials,
        signals,
        _load_weekly_tickets(spark, data_dir),
        features.get_company_segments(company_names_df),
    )


def with_usage_and_support(
    spark: SparkSession,
    data_dir: str,
    financials: DataFrame,
    weeks: Sequence[date] | None = None,
) -> DataFrame:
    """Join ``financials`` with the usage signals, support signals and segments in ``data_dir``.

    If ``financials`` covers only a few weeks, pass them as ``weeks`` to skip most event processing.
    """
    events_df = inputs.load_classified_events(spark, data_dir)
    signals = (
        usage.weekly_signals(events_df)
        if weeks is None
        else usage.compute_signals_for_weeks(events_df, weeks)
    )
    return with_signals_and_support(spark, data_dir, financials, signals)


def company_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, usage, support and segment features per company and calendar week."""
    financials = revenue.compute_financial_features(
        billing.load_weekly_totals(spark, data_dir)
    )
    return with_usage_and_support(spark, data_dir, financials).selectExpr(
        *COMPANY_WEEK, *features.FEATURE_COLUMNS
    )
