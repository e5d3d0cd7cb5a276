"""Helpers for the company-week grain that most tables share.

Windows over a company's weekly rows are safe from skew: partition size is bounded by the number of
calendar weeks, however many lines or events the company has.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.storage import checkpoint

COMPANY_WEEK = ("company_id", "week_start")
COMPANY_WINDOW = "PARTITION BY company_id ORDER BY week_start"


class WeekRange(NamedTuple):
    """An inclusive range of weeks, each identified by its Monday."""

    first: date
    last: date


def lag_sql(expr: str, offset: int) -> str:
    """Build SQL for ``expr`` ``offset`` rows earlier within a company, ignoring calendar gaps."""
    return f"lag({expr}, {offset}) OVER ({COMPANY_WINDOW})"


def lead_sql(expr: str, offset: int) -> str:
    """Build SQL for ``expr`` ``offset`` rows later within a company, ignoring calendar gaps."""
    return f"lead({expr}, {offset}) OVER ({COMPANY_WINDOW})"


def week_offset_sql(expr: str, offset_weeks: int) -> str:
    """Build SQL for a company's ``expr`` exactly ``offset_weeks`` calendar weeks later.

    A negative offset looks back. The result is null if the company has no row for that week.
    """
    bound = (
        f"{abs(offset_weeks) * 7} {'FOLLOWING' if offset_weeks > 0 else 'PRECEDING'}"
    )
    window_spec = "PARTITION BY company_id ORDER BY unix_date(week_start)"
    return f"max({expr}) OVER ({window_spec} RANGE BETWEEN {bound} AND {bound})"


def get_latest_weeks(weekly: DataFrame, num_weeks: int) -> list[date]:
    """Return the latest ``num_weeks`` distinct weeks in descending order."""
    weeks_df = weekly.select("week_start").distinct().orderBy(F.desc("week_start"))
    return [row.week_start for row in weeks_df.take(num_weeks)]


def filter_weeks(weekly: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Filter to the given weeks, using literals so the predicate can be pushed down to the scan."""
    return weekly.filter(F.col("week_start").isin(list(weeks)))


def filter_latest_week(weekly: DataFrame) -> DataFrame:
    """Filter to the table's latest week."""
    return filter_weeks(weekly, get_latest_weeks(weekly, 1))


def week_span(weekly: DataFrame) -> WeekRange | None:
    """Return the table's first and last week, or ``None`` if it is empty."""
    first, last = aggregate(
        weekly, first="min(week_start)", last="max(week_start)"
    ).first()
    return first and WeekRange(first, last)


def fill_calendar(
    weekly: DataFrame,
    fill_exprs: Mapping[str, str],
    week_range: WeekRange | None = None,
) -> DataFrame:
    """Fill gaps so that every company has a row for each week in ``week_range``.

    The range must cover the table, and defaults to its first and last week. Added rows use
    ``fill_exprs``, with null in all other non-key columns. Each row generates its adjacent missing
    weeks, which avoids a calendar join, and later windows need the same shuffle by company anyway.
    """
    if week_range is None:
        weekly = checkpoint(weekly)
        week_range = week_span(weekly)
    if week_range is None:
        return weekly
    epoch_day = "unix_date(week_start)"
    first_day, last_day = (f"unix_date(DATE '{week}')" for week in week_range)
    bounds_df = with_columns(
        weekly,
        _from=f"if({lag_sql('week_start', 1)} IS NULL, {first_day}, {epoch_day})",
        _to=f"coalesce({lead_sql(epoch_day, 1)} - 7, {last_day})",
    )
    return with_columns(bounds_df, _day="explode(sequence(_from, _to, 7))").selectExpr(
        "company_id",
        "date_from_unix_date(_day) AS week_start",
        *(
            f"if(_day = {epoch_day}, {name}, {fill_exprs.get(name, 'NULL')}) AS {name}"
            for name in weekly.columns
            if name not in COMPANY_WEEK
        ),
    )
