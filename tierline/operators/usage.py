"""Weekly behaviour signals from product events, classified by each company's event-name mapping.

User metrics are first aggregated by company, week and user. That key distributes even the largest
company across partitions, and reduces exact distinct user counts to row counts.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import policy
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import is_finite, safe_divide, trend_change
from tierline.functions.times import is_valid_time, truncate_to_week, to_time
from tierline.operators.configs import MISSING_FIELDS, with_settings
from tierline.operators.weeks import (
    COMPANY_WEEK,
    COMPANY_WINDOW,
    fill_calendar,
    lag_sql,
)
from tierline.storage import checkpoint

FEATURE_SOURCE = "behavioral_connector_v1"

_EVENT_NAME_SETTINGS = (
    "session_start_event",
    "session_end_event",
    "accepted_output_events",
    "rejected_output_events",
)
USAGE_SETTINGS = (*_EVENT_NAME_SETTINGS, "champion_min_sessions")

# Roles a company can map an event name to. Matching is exact, and a name may have several roles.
_ROLES = {
    "is_session_start": "coalesce(event_name = session_start_event, false)",
    "is_session_end": "coalesce(event_name = session_end_event, false)",
    "is_accepted": "coalesce(array_contains(accepted_output_events, event_name), false)",
    "is_rejected": "coalesce(array_contains(rejected_output_events, event_name), false)",
}

_HAS_DURATION = is_finite("duration_seconds")
_FITS_DECIMAL = "(duration_seconds = 0 OR abs(duration_seconds) BETWEEN 1e-6 AND 1e12)"

# Each event's contribution to the totals. Seconds are summed as decimals so that means do not
# depend on row order. The rare durations that do not fit a decimal are summed separately as doubles.
_AMOUNTS = {
    "events": "1L",
    "timed": f"if({_HAS_DURATION}, 1L, 0L)",
    "seconds": f"CAST(if({_FITS_DECIMAL}, duration_seconds, NULL) AS decimal(28, 15))",
    "extreme_seconds": f"if({_HAS_DURATION} AND NOT {_FITS_DECIMAL}, duration_seconds, 0D)",
}
_DURATION_AMOUNTS = ("timed", "seconds", "extreme_seconds")

# Totals used to compute mean durations, over session-end events and over all events.
DURATION_TOTAL_COLUMNS = (
    "session_ends",
    *(
        f"{source}_{amount}"
        for source in ("ends", "all")
        for amount in _DURATION_AMOUNTS
    ),
)

_ALL_WEEKS = (
    f"{COMPANY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_HAS_ANY_SESSION_END = f"max(session_ends) OVER ({_ALL_WEEKS}) > 0"
_USER_WEEK = (*COMPANY_WEEK, "user_id")


def parse_event_times(events_df: DataFrame) -> DataFrame:
    """Parse ``event_time`` and add ``week_start``, dropping events with invalid timestamps."""
    valid_df = events_df.filter(is_valid_time("event_time"))
    return with_columns(
        valid_df,
        event_time=to_time("event_time"),
        week_start=truncate_to_week("event_time"),
    )


def get_valid_events(events_df: DataFrame) -> DataFrame:
    """Return parsed events with a company ID and valid timestamp; only these feed the signals."""
    return parse_event_times(events_df.filter("company_id IS NOT NULL"))


def get_company_events(
    events_df: DataFrame, company_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one company's valid events in ``[start, end)``. Naive datetimes are treated as UTC.

    Valid timestamp strings sort chronologically, so the range filter is also applied to the raw
    strings, where predicate pushdown lets the scan skip files.
    """
    start, end = (
        bound.astimezone(timezone.utc).replace(tzinfo=None) if bound.tzinfo else bound
        for bound in (start, end)
    )
    prefiltered_df = events_df.filter(
        (F.col("company_id") == company_id)
        & F.col("event_time").between(
            start.isoformat(" ", "seconds"), end.isoformat(" ")
        )
    )
    return get_valid_events(prefiltered_df).filter(
        f"event_time >= TIMESTAMP_NTZ '{start}' AND event_time < TIMESTAMP_NTZ '{end}'"
    )


def with_roles(events_df: DataFrame) -> DataFrame:
    """Add role flags to events already joined with their company's ``USAGE_SETTINGS``."""
    return with_columns(events_df, **_ROLES)


def _with_company_roles(
    df: DataFrame, settings_df: DataFrame, raw_events_df: DataFrame
) -> DataFrame:
    # Partitioning by user still lets a large company's rows be partially aggregated before the
    # next shuffle.
    partition_keys = ["week_start", "user_id"]
    return with_roles(
        with_settings(
            df, settings_df, USAGE_SETTINGS, partition_keys, sized_like=raw_events_df
        )
    )


def classify(events_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Filter to valid events and add role flags from each company's event-name mapping."""
    return _with_company_roles(get_valid_events(events_df), settings_df, events_df)


def classify_all_events(events_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Add role flags like ``classify``, but keep invalid events with a null company or week."""
    dated_df = with_columns(
        events_df,
        week_start=f"if({is_valid_time('event_time')}, {truncate_to_week('event_time')}, NULL)",
    )
    return _with_company_roles(dated_df, settings_df, events_df)


def _role_aggregates(amount_exprs: Mapping[str, str]) -> dict[str, str]:
    """Build SQL sums of ``_AMOUNTS`` by role, which are additive across users and deliveries."""

    def sum_sql(amount: str, role: str = "true") -> str:
        return f"coalesce(sum({amount_exprs[amount]}) FILTER (WHERE {role}), 0)"

    return {
        "total_events": sum_sql("events"),
        "session_count": sum_sql("events", "is_session_start"),
        "accepted_outputs": sum_sql("events", "is_accepted"),
        "regenerated_outputs": sum_sql("events", "is_rejected"),
        "session_ends": sum_sql("events", "is_session_end"),
        **{
            f"ends_{amount}": sum_sql(amount, "is_session_end")
            for amount in _DURATION_AMOUNTS
        },
        **{f"all_{amount}": sum_sql(amount) for amount in _DURATION_AMOUNTS},
    }


def aggregate_weekly_events(events_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Aggregate raw events by company and week, for metrics that do not depend on users.

    Events are pre-aggregated by name before the settings join to avoid shuffling raw events.
    """
    name_totals_df = aggregate(
        get_valid_events(events_df).groupBy(*COMPANY_WEEK, "event_name"),
        **{name: f"sum({amount})" for name, amount in _AMOUNTS.items()},
    )
    joined_df = with_settings(
        name_totals_df,
        settings_df,
        _EVENT_NAME_SETTINGS,
        ["week_start", "event_name"],
        events_df,
    )
    amount_exprs = {name: name for name in _AMOUNTS}
    return aggregate(
        with_roles(joined_df).groupBy(*COMPANY_WEEK), **_role_aggregates(amount_exprs)
    )


def aggregate_user_events(
    classified_df: DataFrame, *extra_keys: str, **extra_aggregates: str
) -> DataFrame:
    """Aggregate events by company, week and user; events with a null user ID form one group."""
    return aggregate(
        classified_df.groupBy(*_USER_WEEK, *extra_keys),
        champion_min_sessions="max(champion_min_sessions)",
        **_role_aggregates(_AMOUNTS),
        **extra_aggregates,
    )


def weekly_totals(user_totals_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_user_events`` output by company and week, with user counts and rates."""
    has_sessions = "user_id IS NOT NULL AND session_count > 0"
    sum_exprs = {
        name: f"sum({name})"
        for name in user_totals_df.columns
        if name not in _USER_WEEK
    }
    totals_df = aggregate(
        user_totals_df.groupBy(*COMPANY_WEEK),
        **(sum_exprs | {"champion_min_sessions": "max(champion_min_sessions)"}),
        active_users="count(user_id)",
        users_with_sessions=f"count_if({has_sessions})",
        champion_users=f"count_if({has_sessions} AND session_count >= champion_min_sessions)",
    )
    return with_columns(
        with_acceptance(totals_df),
        events_per_session=safe_divide("total_events", "session_count"),
        champion_user_rate=safe_divide("champion_users", "users_with_sessions"),
    )


def with_acceptance(weekly: DataFrame) -> DataFrame:
    """Add the acceptance rate (0 if no outputs were accepted or rejected) and its complement."""
    total_outputs = "accepted_outputs + regenerated_outputs"
    acceptance_rate = safe_divide("accepted_outputs", total_outputs)
    return with_columns(
        weekly,
        generated_outputs=total_outputs,
        acceptance_rate=acceptance_rate,
        regeneration_rate=f"1 - {acceptance_rate}",
    )


def with_mean_duration(
    weekly: DataFrame, use_session_ends: str = _HAS_ANY_SESSION_END
) -> DataFrame:
    """Add the weekly mean session duration.

    By default, this uses session-end events if the company ever sent one, otherwise all events.
    """

    def mean_sql(source: str) -> str:
        decimal_term, extreme_term = (
            f"try_divide({source}_{suffix}, {source}_timed)"
            for suffix in ("seconds", "extreme_seconds")
        )
        return f"double({decimal_term}) + {extreme_term}"

    return with_columns(
        with_columns(weekly, used_session_end=use_session_ends),
        avg_session_duration=f"if(used_session_end, {mean_sql('ends')}, {mean_sql('all')})",
    )


def _with_duration_change(weekly: DataFrame) -> DataFrame:
    lagged_duration = lag_sql("avg_session_duration", policy.TREND_WEEKS)
    return with_columns(
        weekly,
        session_duration_change_pct=trend_change(
            "avg_session_duration", lagged_duration
        ),
    )


def with_duration_trend(
    weekly: DataFrame, use_session_ends: str = _HAS_ANY_SESSION_END
) -> DataFrame:
    """Add mean session duration and its four-week change, counting only weeks with events."""
    return _with_duration_change(with_mean_duration(weekly, use_session_ends))


def compute_calendar_duration_trend(weekly: DataFrame) -> DataFrame:
    """Compute mean session minutes and their exact 28-day change on a gap-filled calendar."""
    observed_df = with_mean_duration(weekly).selectExpr(
        *COMPANY_WEEK, "true AS has_events", "avg_session_duration"
    )
    return _with_duration_change(
        fill_calendar(observed_df, {"has_events": "false"})
    ).selectExpr(
        *COMPANY_WEEK,
        "has_events",
        "avg_session_duration / 60 AS avg_session_duration_min",
        "session_duration_change_pct",
    )


def weekly_signals(classified_df: DataFrame) -> DataFrame:
    """Compute all usage metrics for each company and week with events."""
    return with_duration_trend(weekly_totals(aggregate_user_events(classified_df)))


def compute_signals_for_weeks(
    classified_df: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Return ``weekly_signals`` output for the given weeks only.

    Other weeks only affect the duration trend, so their user IDs are set to null. Partial
    aggregation then reduces them to one row per company and week before the shuffle.
    """
    is_target_week = F.col("week_start").isin(list(weeks))
    masked_df = classified_df.withColumn(
        "user_id", F.when(is_target_week, F.col("user_id"))
    )
    return weekly_signals(masked_df).filter(is_target_week)


def select_deliverable_signals(
    signals_df: DataFrame, settings_df: DataFrame, identity_note: str = ""
) -> DataFrame:
    """Filter signals to companies whose output contract can be met, and add provenance columns."""
    joined_df = with_settings(
        signals_df,
        settings_df,
        ["analytics_sources", "output_contract"],
        spread_by=["week_start"],
    )
    return joined_df.filter(f"size({MISSING_FIELDS}) = 0").withColumns(
        {
            "company_identity_note": F.lit(identity_note),
            "data_sources": F.array_join("analytics_sources", ","),
            "behavioral_feature_source": F.lit(FEATURE_SOURCE),
        }
    )


def compute_late_restatements(classified_df: DataFrame) -> DataFrame:
    """Return week-close and restated signals for company-weeks with late-arriving events."""
    metric_filters = {
        "events": "true",
        "session_count": "is_session_start",
        "accepted": "is_accepted",
        "rejected": "is_rejected",
    }
    snapshot_filters = {
        "first": "datediff(CAST(received_at AS date), week_start) < 7",
        "final": "true",
    }
    count_exprs = {
        f"{snapshot}_{name}": f"count_if({snapshot_filter} AND {metric_filter})"
        for snapshot, snapshot_filter in snapshot_filters.items()
        for name, metric_filter in metric_filters.items()
    }
    user_totals_df = aggregate(classified_df.groupBy(*_USER_WEEK), **count_exprs)
    weekly = aggregate(
        user_totals_df.groupBy(*COMPANY_WEEK),
        **{name: f"sum({name})" for name in count_exprs},
        first_active_users="count_if(user_id IS NOT NULL AND first_events > 0)",
        final_active_users="count(user_id)",
    )
    return weekly.filter("final_events > first_events").selectExpr(
        *COMPANY_WEEK,
        "final_events - first_events AS late_events",
        "final_events AS total_events",
        "first_session_count",
        "final_session_count",
        "first_active_users",
        "final_active_users",
        f"{safe_divide('first_accepted', 'first_accepted + first_rejected')} AS first_acceptance_rate",
        f"{safe_divide('final_accepted', 'final_accepted + final_rejected')} AS final_acceptance_rate",
    )


def compute_mapping_coverage(events_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return roles, count and last-seen time for each event name a company sent or configured."""
    observed_df = checkpoint(
        aggregate(
            events_df.groupBy("company_id", "event_name"),
            event_count="count(*)",
            last_seen="max(event_time)",
        )
    )
    companies_df = observed_df.select("company_id").distinct()
    company_settings_df = with_settings(
        companies_df, settings_df, _EVENT_NAME_SETTINGS, spread_by=["company_id"]
    )
    configured_names_df = with_columns(
        company_settings_df,
        event_name=(
            "explode(concat(array(session_start_event, session_end_event),"
            " accepted_output_events, rejected_output_events))"
        ),
    )
    roles_df = with_roles(configured_names_df).selectExpr(
        "company_id", "event_name", *_ROLES
    )
    all_names_df = observed_df.unionByName(roles_df, allowMissingColumns=True).filter(
        "event_name IS NOT NULL"
    )
    return aggregate(
        all_names_df.groupBy("company_id", "event_name"),
        event_count="coalesce(sum(event_count), 0)",
        **{role: f"coalesce(max({role}), false)" for role in _ROLES},
        is_unmapped="count(is_session_start) = 0",
        last_seen="max(last_seen)",
    )
