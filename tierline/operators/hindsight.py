"""Point-in-time metrics as of each week's cut-off, excluding late-arriving lines and events.

Raw rows are pre-aggregated once, by event week and by the first week whose cut-off they meet. Only
those aggregates are replicated to the few later weeks whose lookback window includes them. Each
(company, as-of week) snapshot is passed to the standard trend operators as a separate company with
a short history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import policy
from tierline.functions.frames import aggregate, with_columns, create_local_df
from tierline.functions.numeric import from_cents
from tierline.functions.times import truncate_to_week
from tierline.operators import revenue, usage
from tierline.operators.weeks import COMPANY_WEEK, COMPANY_WINDOW, lead_sql
from tierline.storage import checkpoint

# Days from the start of a week (Monday) to its midnight scoring cut-off.
CUT_OFF_DAYS = 8

_WEEKS_BETWEEN = "explode(sequence({}, {}, INTERVAL 7 DAYS))".format


def _with_known_from(df: DataFrame, arrival_col: str, cut_off_days: int) -> DataFrame:
    """Add ``known_from``: the first week from ``week_start`` on whose cut-off is after arrival."""
    last_missed_week = truncate_to_week(
        f"(CAST({arrival_col} AS date) - {cut_off_days})"
    )
    return with_columns(df, known_from=f"greatest(week_start, {last_missed_week} + 7)")


def _to_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    return with_columns(snapshots, company_id="struct(company_id, as_of)")


def _select_as_of_weeks(snapshots: DataFrame) -> DataFrame:
    as_of_rows = snapshots.filter("week_start = as_of")
    return with_columns(as_of_rows, company_id="company_id.company_id").drop("as_of")


def _get_scoring_weeks(subtotals: DataFrame) -> DataFrame:
    """Return each week with on-time lines (``as_of``) and its lookback start (``since``)."""
    # Safe to collect: at most one row per pair of weeks.
    week_pairs = subtotals.select("week_start", "known_from").distinct().collect()
    lookback = timedelta(weeks=revenue.TREND_HISTORY_WEEKS)
    windows = [
        (
            as_of,
            max(
                as_of - lookback,
                min(
                    week
                    for week, available_from in week_pairs
                    if available_from <= as_of
                ),
            ),
        )
        for as_of, known_from in week_pairs
        if as_of == known_from
    ]
    return F.broadcast(
        create_local_df(subtotals.sparkSession, windows, "as_of date, since date")
    )


def compute_point_in_time_financials(
    lines: DataFrame, cut_off_days: int = CUT_OFF_DAYS
) -> DataFrame:
    """Compute financial metrics per company and week from lines loaded by that week's cut-off."""
    tagged_lines = _with_known_from(lines, "loaded_at", cut_off_days)
    subtotals = checkpoint(revenue.compute_subtotals(tagged_lines, "known_from"))
    on_time_totals = revenue.compute_weekly_totals(
        subtotals.filter("known_from = week_start")
    )

    customers = with_columns(
        subtotals.filter("customer_id IS NOT NULL"),
        first_known="min(known_from) OVER (PARTITION BY company_id, week_start, customer_id)",
    )
    increments = aggregate(
        customers.groupBy(*COMPANY_WEEK, "known_from"),
        gross_cents="sum(gross_cents)",
        new_customers="count_if(known_from = first_known)",
    )
    last_as_of = f"week_start + {7 * revenue.TREND_HISTORY_WEEKS}"
    exploded_increments = with_columns(
        increments.filter(f"known_from <= {last_as_of}"),
        as_of=_WEEKS_BETWEEN("known_from", last_as_of),
    )

    scoring_weeks = _get_scoring_weeks(subtotals)
    companies = aggregate(subtotals.groupBy("company_id"), first="min(known_from)")
    companies = companies.withColumn(
        "last", scoring_weeks.selectExpr("max(as_of)").scalar()
    )
    company_weeks = with_columns(
        companies.filter("first <= last"), as_of=_WEEKS_BETWEEN("first", "last")
    )
    date_spine = with_columns(
        company_weeks.join(scoring_weeks, "as_of"),
        week_start=_WEEKS_BETWEEN("since", "as_of"),
    )
    snapshots = aggregate(
        date_spine.unionByName(
            exploded_increments.join(scoring_weeks, "as_of"), allowMissingColumns=True
        ).groupBy(*COMPANY_WEEK, "as_of"),
        gross_revenue=from_cents("coalesce(sum(gross_cents), 0)"),
        active_customers="coalesce(sum(new_customers), 0)",
    )
    trends = _select_as_of_weeks(revenue.with_trend(_to_snapshot_keys(snapshots)))
    totals = trends.select(*COMPANY_WEEK, *revenue.TREND_COLUMNS).join(
        on_time_totals, [*COMPANY_WEEK], "left"
    )
    return revenue.with_ratios(totals.fillna(0, list(revenue.TOTAL_COLUMNS)))


def compute_point_in_time_signals(
    classified_events: DataFrame, cut_off_days: int = CUT_OFF_DAYS
) -> DataFrame:
    """Compute usage metrics per company and week from events received by that week's cut-off."""
    tagged_events = _with_known_from(classified_events, "received_at", cut_off_days)
    user_totals = checkpoint(usage.aggregate_user_events(tagged_events, "known_from"))
    on_time_totals = usage.weekly_totals(
        user_totals.filter("known_from = week_start").drop("known_from")
    )

    sum_exprs = {name: f"sum({name})" for name in usage.DURATION_TOTAL_COLUMNS}
    increments = aggregate(
        user_totals.groupBy(*COMPANY_WEEK, "known_from"), **sum_exprs
    )
    # A week leaves the trend window once this many subsequent weeks all have data available.
    window_size = policy.TREND_WEEKS + 1
    forward_window = (
        f"{COMPANY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {window_size} FOLLOWING"
    )
    expiry_week = f"max(first_known) OVER ({forward_window})"
    over_company = "OVER (PARTITION BY company_id)"
    weekly_availability = aggregate(
        increments.groupBy(*COMPANY_WEEK),
        first_known="min(known_from)",
        ends_known="min(if(session_ends > 0, known_from, NULL))",
    )
    has_expiry = f"{lead_sql('week_start', window_size)} IS NOT NULL"
    validity_ranges = with_columns(
        weekly_availability,
        last_look=f"if({has_expiry}, {expiry_week}, max(week_start) {over_company})",
        ends_known=f"min(ends_known) {over_company}",
    )
    exploded_increments = with_columns(
        increments.join(validity_ranges, [*COMPANY_WEEK]).filter(
            "known_from <= last_look"
        ),
        as_of=_WEEKS_BETWEEN("known_from", "last_look"),
    )
    snapshots = aggregate(
        exploded_increments.groupBy(*COMPANY_WEEK, "as_of", "ends_known"), **sum_exprs
    )
    trends = usage.with_duration_trend(
        _to_snapshot_keys(snapshots), "coalesce(ends_known <= as_of, false)"
    )
    duration_changes = _select_as_of_weeks(trends).select(
        *COMPANY_WEEK, "session_duration_change_pct"
    )
    return on_time_totals.join(duration_changes, [*COMPANY_WEEK])
