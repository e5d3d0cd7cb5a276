"""Incremental weekly refresh: merge a delivery of invoice lines into the stored weekly table.

Lines from earlier deliveries are never reread. Each delivery appends its per-customer and
per-invoice subtotals to a log, from which only the company-weeks affected by a new delivery are
re-aggregated. Trends and labels are then recomputed for the weeks that depend on them. Older
monthly partitions are only rewritten to backfill zero-filled weeks for new companies.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline import policy, storage
from tierline.functions.frames import with_columns
from tierline.functions.times import normalize_time_text, to_month_key
from tierline.operators import invoices, labels, revenue
from tierline.operators.weeks import COMPANY_WEEK, WeekRange, filter_weeks, week_span
from tierline.session import run_concurrently
from tierline.sources import schemas
from tierline.sources.incremental import SubtotalLog, UpsertTable, upsert_rows
from tierline.sources.tables import read_path, read_table

logger = logging.getLogger(__name__)

DELIVERY_CUTOFFS = (date(2026, 1, 5), date(2026, 2, 16))

# How far back a week's sales affect labels, and the lookback needed to compute its trends.
_MAX_LABEL_HORIZON = timedelta(weeks=max(policy.HORIZONS))
_TREND_HISTORY = timedelta(weeks=revenue.TREND_HISTORY_WEEKS)

_COLUMNS = """
    company_id string, week_start date, gross_revenue double, net_revenue double,
    cancellation_amount double, invoice_count bigint, cancellation_count bigint,
    active_customers bigint, units_sold bigint, top_customer_revenue double,
    top_customer_concentration double, cancellation_rate double, rolling_4w_revenue double,
    mrr double, arr double, mrr_change_pct double, active_customer_change_pct double,
    bad_outcome_4w int, bad_outcome_8w int, bad_outcome_12w int, is_trainable_8w boolean,
    last_delivery int
"""


def weekly_table(store_dir: str) -> UpsertTable:
    """Return the weekly financials table, keyed by company-week and partitioned by month."""
    return UpsertTable(
        f"{store_dir}/weekly_financials",
        StructType.fromDDL(_COLUMNS),
        COMPANY_WEEK,
        to_month_key("week_start"),
    )


def _with_trends_and_labels(
    totals: DataFrame, week_range: WeekRange | None
) -> DataFrame:
    return labels.with_labels(revenue.compute_financial_features(totals, week_range))


def _build_zero_filled_weeks(
    companies: DataFrame, start: date, end: date, schema: StructType
) -> DataFrame:
    """Build a zero-filled row per company and week, from ``start`` up to but excluding ``end``."""
    measures = [
        field for field in schema if field.name not in (*COMPANY_WEEK, "last_delivery")
    ]
    return companies.selectExpr(
        "company_id",
        f"explode(sequence(DATE '{start}', DATE '{end}' - 7, INTERVAL 7 DAYS)) AS week_start",
        *(
            f"CAST(0 AS {field.dataType.simpleString()}) AS {field.name}"
            for field in measures
        ),
    )


def _recompute_affected_rows(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute every row of the weekly table that the new ``totals`` may insert or update."""
    totals = storage.checkpoint(totals)
    stored_range, new_range = run_concurrently(
        totals.sparkSession, week_span, (stored, totals)
    )
    if stored_range is None or new_range is None:
        return _with_trends_and_labels(totals, new_range)

    first_week = min(stored_range.first, new_range.first)
    recompute_from = (
        max(min(new_range.first, stored_range.last), first_week + _MAX_LABEL_HORIZON)
        - _MAX_LABEL_HORIZON
    )
    input_range = WeekRange(
        max(recompute_from, first_week + _TREND_HISTORY) - _TREND_HISTORY,
        max(stored_range.last, new_range.last),
    )
    merged = upsert_rows(
        stored.filter(f"week_start >= DATE '{input_range.first}'"), totals, COMPANY_WEEK
    )
    recomputed = _with_trends_and_labels(merged, input_range).filter(
        f"week_start >= DATE '{recompute_from}'"
    )
    if recompute_from == first_week:
        return recomputed
    existing_companies = filter_weeks(stored, [stored_range.last]).select("company_id")
    new_companies = totals.select("company_id").subtract(existing_companies)
    backfill = _build_zero_filled_weeks(
        new_companies, first_week, recompute_from, stored.schema
    )
    return recomputed.unionByName(backfill, allowMissingColumns=True)


def apply_delivery(lines: DataFrame, delivery: int, store_dir: str) -> bool:
    """Merge one numbered delivery of raw lines; return False if it was already applied.

    The resulting table matches a full rebuild over all applied lines. Every step is idempotent
    and the commit marker is written last, so an interrupted run can safely be retried.
    """
    spark = lines.sparkSession
    marker_path = f"{store_dir}/applied_deliveries/{delivery}.json"
    if storage.exists(spark, marker_path):
        logger.info("delivery %d was applied before", delivery)
        return False
    # Deliveries may be numbered and retried in any order, so their log batches are not compacted.
    subtotal_log = SubtotalLog(
        f"{store_dir}/subtotals",
        COMPANY_WEEK,
        revenue.SUBTOTAL_KEYS,
        {"last_delivery": "max"},
        max_batches=None,
    )
    subtotals = revenue.compute_subtotals(invoices.clean_lines(lines))
    affected_subtotals = subtotal_log.add(
        delivery, with_columns(subtotals, last_delivery=f"int({delivery})")
    )
    totals = revenue.compute_weekly_totals(
        affected_subtotals, last_delivery="max(last_delivery)"
    )
    table = weekly_table(store_dir)
    table.recover(spark)
    table.upsert(_recompute_affected_rows(table.read(spark), totals))
    storage.write_json(spark, marker_path, {"delivery": delivery})
    logger.info("applied delivery %d", delivery)
    return True


def apply_delivery_file(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    delivery: int,
    time_format: str | None = None,
) -> DataFrame:
    """Merge a Parquet or CSV delivery of invoice lines and return the updated weekly table.

    Writes the delivery's line counts by outcome (kept, or the rejection reason) to ``line_reports``.
    """
    lines = read_path(spark, lines_path, schemas.INVOICE_LINES)
    lines = with_columns(
        lines, invoice_date=normalize_time_text("invoice_date", time_format)
    )
    if apply_delivery(lines, delivery, output_dir):
        outcome_counts = dict(
            invoices.with_outcome(lines).groupBy("outcome").count().collect()
        )
        storage.write_json(
            spark, f"{output_dir}/line_reports/{delivery}.json", outcome_counts
        )
        logger.info("lines of delivery %d: %s", delivery, outcome_counts)
    return weekly_table(output_dir).read(spark)


def refresh_weekly_financials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Split invoice lines by load time into deliveries 1, 2, ..., apply them and return the table."""
    output_dir = output_dir or storage.make_unique_path(spark, "weekly-financials")
    lines = read_table(spark, data_dir, schemas.INVOICE_LINES.requiring("loaded_at"))
    cutoff_filters = [
        "false",
        *(f"loaded_at < TIMESTAMP_NTZ '{cutoff}'" for cutoff in sorted(cuts)),
        "true",
    ]
    for delivery, (before_start, before_end) in enumerate(
        pairwise(cutoff_filters), start=1
    ):
        apply_delivery(
            lines.filter(f"{before_end} AND NOT {before_start}"), delivery, output_dir
        )
    return weekly_table(output_dir).read(spark)
