"""Tests for behavioural signals, using small event sets that can be verified by hand."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.tables import make_event, make_df, week_date
from tierline.operators import configs, scoring, usage
from tierline.sources.schemas import CONNECTOR_CONFIGS, PRODUCT_EVENTS

MAPPING = {
    "session_start_event": "open",
    "session_end_event": "close",
    "accepted_output_events": ["keep", "both"],
    "rejected_output_events": ["redo", "both"],
}
CONFIGS = [
    {
        "config_id": 1,
        "company_id": "a",
        "mixpanel": MAPPING,
        "amplitude": {"champion_user_rule": ">=2 sessions per week"},
    },
    {"config_id": 2, "company_id": "b", "mixpanel": MAPPING},
]


def make_events_and_settings(spark, events):
    settings = configs.resolve_settings(make_df(spark, CONNECTOR_CONFIGS, CONFIGS))
    return make_df(spark, PRODUCT_EVENTS, events).coalesce(1), settings


def classify_events(spark, events):
    return usage.classify(*make_events_and_settings(spark, events))


def collect_by_key(weekly_df):
    return {(row.company_id, row.week_start): row for row in weekly_df.collect()}


def test_computes_signals_for_single_week(spark):
    events = [
        *[make_event(0, "open", "regular")] * 2,
        make_event(0, "open", ""),
        *[make_event(0, "open", None)] * 2,
        *[make_event(0, "keep", "no sessions")] * 2,
        make_event(0, "both", None),
        make_event(0, "Keep", "regular"),
        make_event(0, None, "regular"),
        make_event(0, "session_start", company_id="no config"),
    ]
    rows_by_key = collect_by_key(usage.weekly_signals(classify_events(spark, events)))
    row = rows_by_key["a", week_date(0)]
    assert (row.total_events, row.session_count, row.events_per_session) == (10, 5, 2)
    assert (row.active_users, row.champion_user_rate, row.acceptance_rate) == (
        3,
        0.5,
        0.75,
    )
    default_row = rows_by_key["no config", week_date(0)]
    assert (default_row.session_count, default_row.champion_min_sessions) == (1, 3)
    assert (default_row.acceptance_rate, default_row.regeneration_rate) == (0, 1)


def test_duration_uses_session_end_events_only_if_company_has_any(spark):
    events = [
        make_event(0, "keep", duration_seconds=10.0),
        make_event(1, "keep", duration_seconds=10.0),
        make_event(1, "close", duration_seconds=70.0),
        make_event(0, "keep", company_id="b", duration_seconds=10.0),
    ]
    rows_by_key = collect_by_key(usage.weekly_signals(classify_events(spark, events)))
    means = {key: row.avg_session_duration for key, row in rows_by_key.items()}
    assert means == {
        ("a", week_date(0)): None,
        ("a", week_date(1)): 70,
        ("b", week_date(0)): 10,
    }


def test_only_calendar_duration_trend_includes_inactive_weeks(spark):
    durations = {0: 100.0, 1: 80.0, 2: 1.0, 3: 1.0, 5: 120.0}
    events = [
        make_event(week, "close", duration_seconds=value)
        for week, value in durations.items()
    ]
    weekly_df = usage.aggregate_weekly_events(*make_events_and_settings(spark, events))
    observed = collect_by_key(usage.with_duration_trend(weekly_df))
    calendar = collect_by_key(usage.compute_calendar_duration_trend(weekly_df))
    assert observed["a", week_date(5)].session_duration_change_pct == 0.2
    assert calendar["a", week_date(5)].session_duration_change_pct == 0.5
    assert tuple(calendar["a", week_date(4)])[2:] == (False, None, 0)


@pytest.mark.parametrize("last_week", [(0.1, 0.2, 0.3), (0.3, 0.2, 0.1), (0.2,) * 7])
def test_equal_mean_durations_give_zero_change_regardless_of_order(spark, last_week):
    weeks = [*[(0.1, 0.2, 0.3)] * 4, last_week]
    events = [
        make_event(n, "close", duration_seconds=s)
        for n, durations in enumerate(weeks)
        for s in durations
    ]
    signals = usage.weekly_signals(classify_events(spark, events))
    row = collect_by_key(scoring.with_band_scores(signals, "engagement_score"))[
        "a", week_date(4)
    ]
    assert (row.session_duration_change_pct, row.engagement_score) == (0, 92)


def test_mean_duration_includes_extreme_finite_values(spark):
    weeks = [(1e300, 1.0), (1e-200, 0.0), (3e12, -1e12, float("inf"))]
    events = [
        make_event(n, "close", duration_seconds=s)
        for n, durations in enumerate(weeks)
        for s in durations
    ]
    rows_by_key = collect_by_key(usage.weekly_signals(classify_events(spark, events)))
    assert [rows_by_key["a", week_date(n)].avg_session_duration for n in range(3)] == [
        5e299,
        5e-201,
        1e12,
    ]


def test_adjacent_time_ranges_do_not_overlap(spark):
    events = make_df(
        spark, PRODUCT_EVENTS, [make_event(n, "open", event_id=n) for n in range(3)]
    )

    def get_event_ids(company, start, end):
        return [
            row.event_id
            for row in usage.get_company_events(events, company, start, end).collect()
        ]

    first, second, third = (
        datetime.fromisoformat(f"{week_date(n)} 12:00:00") for n in range(3)
    )
    microsecond = timedelta(microseconds=1)
    assert get_event_ids("a", first, second) == [0]
    assert get_event_ids("a", second, third) == [1]
    assert get_event_ids("a", first + microsecond, third + microsecond) == [1, 2]
    assert get_event_ids(
        "a", first.replace(tzinfo=timezone(timedelta(hours=-1))), third
    ) == [1]
    assert get_event_ids("a' OR 'x", first, third) == []
