"""Weekly revenue metrics from cleaned invoice lines.

Lines are first aggregated per customer and per invoice within each company-week. These keys are
granular enough to distribute even the largest company across the cluster, and the remaining
counts, sums and maxima are partially aggregated before the shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tierline import policy
from tierline.functions.frames import aggregate, aggregate_sorted, with_columns
from tierline.functions.numeric import (
    to_cents,
    double,
    from_cents,
    safe_divide,
    trend_change,
)
from tierline.operators.invoices import clean_lines
from tierline.operators.weeks import (
    COMPANY_WEEK,
    COMPANY_WINDOW,
    WeekRange,
    fill_calendar,
    filter_weeks,
    lag_sql,
)
from tierline.storage import checkpoint

SALES_COLUMNS = (
    "gross_revenue",
    "net_revenue",
    "cancellation_amount",
    "invoice_count",
    "cancellation_count",
    "active_customers",
    "units_sold",
)
TOTAL_COLUMNS = (*SALES_COLUMNS, "top_customer_revenue")
RATIO_COLUMNS = ("top_customer_concentration", "cancellation_rate")
TREND_COLUMNS = (
    "rolling_4w_revenue",
    "mrr",
    "arr",
    "mrr_change_pct",
    "active_customer_change_pct",
)
FINANCIAL_COLUMNS = (*TOTAL_COLUMNS, *RATIO_COLUMNS, *TREND_COLUMNS)

# A mean over one to four weeks is a whole number of twelfths of a cent. MRR changes are computed
# from that number, which is proportional to MRR but free of rounding error.
REVENUE_LEVEL = "rint(rolling_4w_revenue * 1200)"

SUBTOTAL_KEYS = ("customer_id", "invoice_no")

# Number of preceding weeks needed to compute one week's trends.
TREND_HISTORY_WEEKS = 2 * policy.TREND_WEEKS - 1

_LINE_SUMS = {
    name: f"sum({name})"
    for name in (
        "gross_cents",
        "net_cents",
        "cancelled_cents",
        "cancellation_count",
        "units_sold",
    )
}
_CONCENTRATION = safe_divide(
    to_cents("top_customer_revenue"), to_cents("gross_revenue")
)


def preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines to one row per customer, week and invoice, with a ``line_count``."""
    return aggregate(
        lines.groupBy("week_start", *SUBTOTAL_KEYS), **_LINE_SUMS, line_count="count(*)"
    )


def compute_subtotals(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute per-customer and per-invoice subtotals for each company-week.

    Customer rows have a null ``invoice_no``, and invoice rows a null ``customer_id``. Subtotals
    are additive across batches.
    """
    group_keys = [*COMPANY_WEEK, *extra_keys]
    grouping_sets = [[*group_keys, subtotal_key] for subtotal_key in SUBTOTAL_KEYS]
    return aggregate(
        lines.groupingSets(grouping_sets, *group_keys, *SUBTOTAL_KEYS), **_LINE_SUMS
    )


def compute_weekly_totals(subtotals: DataFrame, **extra_metrics: str) -> DataFrame:
    """Roll up the output of ``compute_subtotals`` to one row per company and week with sales."""
    customer_filter = "FILTER (WHERE customer_id IS NOT NULL)"
    return aggregate(
        subtotals.groupBy(*COMPANY_WEEK),
        gross_revenue=from_cents(f"sum(gross_cents) {customer_filter}"),
        net_revenue=from_cents(f"sum(net_cents) {customer_filter}"),
        cancellation_amount=from_cents(f"sum(cancelled_cents) {customer_filter}"),
        invoice_count="count(invoice_no)",
        cancellation_count=f"sum(cancellation_count) {customer_filter}",
        active_customers="count(customer_id)",
        units_sold=f"sum(units_sold) {customer_filter}",
        top_customer_revenue=from_cents(f"max(gross_cents) {customer_filter}"),
        **extra_metrics,
    )


def _aggregate_by_customer(lines: DataFrame) -> DataFrame:
    return aggregate(lines.groupBy(*COMPANY_WEEK, "customer_id"), **_LINE_SUMS)


def get_top_customers(lines: DataFrame) -> DataFrame:
    """Return each company-week's top customer (lowest id on ties) and its share of revenue."""
    top_customer_expr = "min_by(customer_id, struct(-gross_cents, customer_id))"
    weekly = aggregate_sorted(
        _aggregate_by_customer(lines),
        COMPANY_WEEK,
        gross_revenue=from_cents("sum(gross_cents)"),
        top_customer_id=f"{top_customer_expr} FILTER (WHERE gross_cents > 0)",
        top_customer_revenue=from_cents("max(gross_cents)"),
    )
    return with_columns(weekly, top_customer_concentration=_CONCENTRATION)


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add top customer concentration and cancellation rate.

    The cancellation rate is cancelled lines divided by the sum of invoices and cancelled lines.
    """
    return with_columns(
        totals,
        top_customer_concentration=_CONCENTRATION,
        cancellation_rate=safe_divide(
            "cancellation_count", "invoice_count + cancellation_count"
        ),
    )


def fill_missing_weeks(
    totals: DataFrame, week_range: WeekRange | None = None
) -> DataFrame:
    """Align all companies to one continuous calendar, zero-filling weeks without sales."""
    return fill_calendar(totals, dict.fromkeys(TOTAL_COLUMNS, "0"), week_range)


def with_trend(dense_totals: DataFrame) -> DataFrame:
    """Add MRR and ARR from a four-week rolling mean, plus four-week MRR and customer changes."""
    rolling_window = f"OVER ({COMPANY_WINDOW} ROWS {policy.TREND_WEEKS - 1} PRECEDING)"
    smoothed = with_columns(
        dense_totals,
        rolling_4w_revenue=f"sum({to_cents('gross_revenue')}) {rolling_window} / (100 * count(*) {rolling_window})",
    )
    mrr = f"({double(policy.WEEKS_PER_MONTH)} * rolling_4w_revenue)"
    return with_columns(
        smoothed,
        mrr=mrr,
        arr=f"12 * {mrr}",
        mrr_change_pct=trend_change(
            REVENUE_LEVEL, lag_sql(REVENUE_LEVEL, policy.TREND_WEEKS)
        ),
        active_customer_change_pct=trend_change(
            "active_customers", lag_sql("active_customers", policy.TREND_WEEKS)
        ),
    )


def compute_financial_features(
    totals: DataFrame, week_range: WeekRange | None = None
) -> DataFrame:
    """Compute financial features per company and calendar week from ``compute_weekly_totals``."""
    return with_trend(with_ratios(fill_missing_weeks(totals, week_range)))


def compute_latest_features(raw_lines: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return every company's financial features for the latest week, and a list with that week.

    The list is empty if there is no data. A first pass over a few columns finds the companies and
    the date range. Only the weeks in the trend lookback are then aggregated, using a filter on the
    raw date string that can be pushed down to the scan to skip files.
    """
    lines = clean_lines(raw_lines)
    company_ranges = checkpoint(
        aggregate(
            lines.groupBy("company_id"), first="min(week_start)", last="max(week_start)"
        )
    )
    first_week, last_week = aggregate(
        company_ranges, first="min(first)", last="max(last)"
    ).first()
    if last_week is None:
        return (
            compute_financial_features(compute_weekly_totals(compute_subtotals(lines))),
            [],
        )
    week_range = WeekRange(
        max(first_week, last_week - timedelta(weeks=TREND_HISTORY_WEEKS)), last_week
    )
    recent_lines = clean_lines(
        raw_lines.filter(f"invoice_date >= '{week_range.first}'")
    )
    inactive_companies = company_ranges.filter(
        f"last < DATE '{week_range.first}'"
    ).selectExpr(
        "company_id",
        f"DATE '{last_week}' AS week_start",
        *(f"0L AS {name}" for name in TOTAL_COLUMNS),
    )
    totals = compute_weekly_totals(compute_subtotals(recent_lines)).unionByName(
        inactive_companies
    )
    return filter_weeks(compute_financial_features(totals, week_range), [last_week]), [
        last_week
    ]


def compute_revenue_history(lines: DataFrame) -> DataFrame:
    """Compute only the financial features needed for trends and labels, skipping invoice counts."""
    totals = aggregate(
        _aggregate_by_customer(lines).groupBy(*COMPANY_WEEK),
        gross_revenue=from_cents("sum(gross_cents)"),
        cancellation_amount=from_cents("sum(cancelled_cents)"),
        active_customers="count(*)",
    )
    return with_trend(fill_missing_weeks(totals))
