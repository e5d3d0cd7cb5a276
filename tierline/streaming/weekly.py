"""Streaming updates to weekly revenue and usage tables, using the same operators as the batch queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierline import policy, storage
from tierline.functions.frames import with_columns
from tierline.operators import invoices, revenue, usage
from tierline.operators.configs import SIGNAL_COLUMNS
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import inputs
from tierline.sources import schemas
from tierline.sources.incremental import SubtotalLog
from tierline.sources.tables import ParquetSource, table_source
from tierline.streaming.history import WeeklyHistoryUpdater, create_weekly_table
from tierline.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_REVENUE_SCHEMA = """
    company_id string, week_start date, gross_revenue double, net_revenue double,
    cancellation_amount double, invoice_count bigint, cancellation_count bigint,
    active_customers bigint, units_sold bigint, top_customer_revenue double,
    top_customer_concentration double, cancellation_rate double
"""
# The last seven columns are stored to recompute other weeks' duration change when late events arrive.
_SIGNAL_SCHEMA = """
    company_id string, week_start date, total_events bigint, acceptance_rate double,
    session_count bigint, session_duration_change_pct double, active_users bigint,
    events_per_session double, champion_user_rate double,
    session_ends bigint,
    ends_timed bigint, ends_seconds decimal(38, 15), ends_extreme_seconds double,
    all_timed bigint, all_seconds decimal(38, 15), all_extreme_seconds double
"""
_COMBINED_SCHEMA = """
    company_id string, week_start date, gross_revenue double, net_revenue double,
    active_customers bigint, session_count bigint, active_users bigint, acceptance_rate double,
    coverage string
"""


def _create_subtotal_log(output_dir: str, *detail_keys: str) -> SubtotalLog:
    threshold_agg = {"champion_min_sessions": "max"}
    return SubtotalLog(
        f"{output_dir}/subtotals", COMPANY_WEEK, detail_keys, threshold_agg
    )


def _read_invoice_line_stream(source: ParquetSource, pace: TriggerConfig) -> DataFrame:
    return source.stream(pace.files_per_batch).selectExpr(
        *schemas.INVOICE_LINES.required
    )


def _read_event_stream(source: ParquetSource, pace: TriggerConfig) -> DataFrame:
    events = source.stream(pace.files_per_batch)
    return events.selectExpr(*schemas.PRODUCT_EVENTS.required, "duration_seconds")


def _compute_revenue_subtotals(lines: DataFrame) -> DataFrame:
    return revenue.compute_subtotals(invoices.clean_lines(lines))


def _aggregate_events_by_user(events: DataFrame, settings: DataFrame) -> DataFrame:
    return usage.aggregate_user_events(usage.classify(events, settings))


def stream_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update weekly revenue, cancellation and concentration metrics from invoice lines."""
    output_dir = output_dir or storage.make_unique_path(spark, "revenue-stream")
    subtotal_log = _create_subtotal_log(output_dir, *revenue.SUBTOTAL_KEYS)
    table = create_weekly_table(f"{output_dir}/weekly_revenue", _REVENUE_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        affected_subtotals = subtotal_log.add(
            batch_id, _compute_revenue_subtotals(lines)
        )
        table.upsert(
            revenue.with_ratios(revenue.compute_weekly_totals(affected_subtotals))
        )

    source = table_source(spark, data_dir, schemas.INVOICE_LINES)
    run_stream(
        _read_invoice_line_stream(source, pace),
        [source],
        process_batch,
        output_dir,
        pace,
    )
    return table.read(spark)


def stream_weekly_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each company's weekly behaviour signals from product events."""
    output_dir = output_dir or storage.make_unique_path(spark, "signal-stream")
    settings = inputs.load_connector_settings(spark, data_dir)
    subtotal_log = _create_subtotal_log(output_dir, "user_id")
    table = create_weekly_table(f"{output_dir}/weekly_signals", _SIGNAL_SCHEMA)
    base_columns = [
        name for name in table.schema.names if name != "session_duration_change_pct"
    ]
    with_trend = partial(usage.with_duration_trend, use_session_ends="ever")
    history_updater = WeeklyHistoryUpdater(
        table, with_trend, reach=policy.TREND_WEEKS, ever="session_ends > 0"
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        totals = usage.weekly_totals(
            subtotal_log.add(batch_id, _aggregate_events_by_user(events, settings))
        )
        history_updater.restate(batch_id, totals.selectExpr(*base_columns))

    source = table_source(spark, data_dir, schemas.PRODUCT_EVENTS)
    run_stream(
        _read_event_stream(source, pace), [source], process_batch, output_dir, pace
    )
    return table.read(spark).selectExpr(*COMPANY_WEEK, "total_events", *SIGNAL_COLUMNS)


def stream_revenue_with_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a full outer join of billing and usage by company and week, flagging unmatched rows.

    The sources are unioned into one stream, so the table has a single writer even if either lags.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "revenue-usage-stream")
    settings = inputs.load_connector_settings(spark, data_dir)
    subtotal_log = _create_subtotal_log(output_dir, *revenue.SUBTOTAL_KEYS, "user_id")
    table = create_weekly_table(f"{output_dir}/revenue_with_usage", _COMBINED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_revenue = _compute_revenue_subtotals(batch_df.filter("is_billing"))
        batch_usage = _aggregate_events_by_user(
            batch_df.filter("NOT is_billing"), settings
        )
        affected_subtotals = subtotal_log.add(
            batch_id, batch_revenue.unionByName(batch_usage, allowMissingColumns=True)
        )
        revenue_df = affected_subtotals.filter("gross_cents IS NOT NULL").selectExpr(
            *batch_revenue.columns
        )
        usage_df = affected_subtotals.filter("total_events IS NOT NULL").selectExpr(
            *batch_usage.columns
        )
        joined_df = revenue.compute_weekly_totals(revenue_df).join(
            usage.weekly_totals(usage_df), [*COMPANY_WEEK], "full"
        )
        coverage_expr = (
            "CASE WHEN total_events IS NULL THEN 'billing_only'"
            " WHEN gross_revenue IS NULL THEN 'usage_only' ELSE 'both' END"
        )
        table.upsert(with_columns(joined_df, coverage=coverage_expr))

    billing_source = table_source(spark, data_dir, schemas.INVOICE_LINES)
    event_source = table_source(spark, data_dir, schemas.PRODUCT_EVENTS)
    lines = with_columns(
        _read_invoice_line_stream(billing_source, pace), is_billing="true"
    )
    events = with_columns(_read_event_stream(event_source, pace), is_billing="false")
    stream = lines.unionByName(events, allowMissingColumns=True)
    run_stream(stream, [billing_source, event_source], process_batch, output_dir, pace)
    return table.read(spark)
