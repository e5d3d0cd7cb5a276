"""Test row-level expressions against known values and Python reference implementations."""

import math
import re
from datetime import date, datetime
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward
from tests.compare import assert_same_rows
from tierline import policy
from tierline.functions import cells, credit, numeric, times
from tierline.functions.frames import create_local_df
from tierline.operators import scoring


def evaluate(spark, expression, values, data_type="double"):
    """Evaluate a SQL expression for each value of column ``x``."""
    df = create_local_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def parse_time_in_python(text):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


@st.composite
def nearly_a_time(draw):
    chars = list(draw(st.datetimes()).isoformat(" ", "seconds"))
    for index in draw(st.lists(st.integers(0, len(chars) - 1), max_size=2)):
        chars[index] = draw(st.sampled_from([*"0123456789-: TZ.+\n", ""]))
    return "".join(chars)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(nearly_a_time(), min_size=30, max_size=60))
def test_timestamp_validation_requires_exact_format_and_valid_datetime(spark, texts):
    texts = [*texts, *awkward.EDGE_CASE_TIMES]
    parse_expr = f"if({times.is_valid_time('x')}, {times.to_time('x')}, NULL)"
    assert evaluate(spark, parse_expr, texts, "string") == [
        parse_time_in_python(text) for text in texts
    ]


def test_timestamp_validation_rejects_other_formats_of_same_length(spark):
    variants = product(
        ("", " ", "\t", "+", "-", "0"),
        ("2025-", "0000-", "025-", "12025-"),
        ("1-2", "01-2", "1-02", "01-02"),
        (" ", "T", "  "),
        ("3:4", "03:4", "3:04", "03:04"),
        (":5", ":05", ":", ""),
        ("", " ", "\n", "Z", ".", ".1", ".12", "+1", "+01", ":12", "+1:00", " UT", "é"),
    )
    texts = [
        text for text in map("".join, variants) if 19 in (len(text), len(text.encode()))
    ]
    actual = evaluate(spark, times.is_valid_time("x"), texts, "string")
    assert actual == [parse_time_in_python(text) is not None for text in texts]


def test_precise_timestamp_allows_up_to_six_fractional_digits(spark):
    expected_by_suffix = {
        "": True,
        ".5": True,
        ".123456": True,
        ".": False,
        ".1234567": False,
        "Z": False,
    }
    texts = [f"2025-01-06 12:00:00{suffix}" for suffix in expected_by_suffix]
    assert evaluate(spark, times.is_valid_precise_time("x"), texts, "string") == [
        *expected_by_suffix.values()
    ]


def test_truncate_to_week_uses_monday_to_sunday_weeks(spark):
    texts = ["2025-01-05 23:59:59", "2025-01-06 00:00:00", "2025-01-12 23:59:59"]
    mondays = [date(2024, 12, 30), date(2025, 1, 6), date(2025, 1, 6)]
    assert evaluate(spark, times.truncate_to_week("x"), texts, "string") == mondays


def test_trend_change_is_clamped_and_zero_when_undefined(spark):
    change_expr = numeric.trend_change("95D", "x")
    assert evaluate(spark, change_expr, [100.0, 95.0, 1.0, -1.0, 0.0, None]) == [
        -0.05,
        0,
        3,
        -1,
        0,
        0,
    ]


def test_round_half_up_rounds_ties_toward_positive_infinity(spark):
    values = [0.5, 1.5, 2.5, -0.5, -2.5, 0.49999999999999994, 1e300]
    assert evaluate(spark, numeric.round_half_up("x"), values) == [
        1,
        2,
        3,
        0,
        -2,
        0,
        1e300,
    ]


def test_number_or_null_parses_only_finite_decimals(spark):
    valid = {"89.5": 89.5, "-3": -3, "+.5": 0.5, "5.": 5, "6.5E1": 65, "\t7\x0b ": 7}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,204.50",
        "12d",
        "0x1p3",
        "1\x00",
    ]
    numbers = evaluate(spark, cells.number_or_null("x"), [*valid, *invalid], "string")
    assert numbers == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (cells.tier, {"1": 1, "1.9": 1, "3e0": 3, "0.9": 4, "7": 4, "two": 4, None: 4}),
        (
            cells.flag,
            {"True": True, "TRUE": True, "yes": False, "1": False, None: False},
        ),
        (cells.comma_list, {"a, b,,a": ["a", "b", "a"], " , ": [], None: []}),
        (cells.action, {"Hold": "Hold", "": "", None: "Declined"}),
        (cells.trimmed, {" \t\r\n\x0b\x0ca b ": "a b", "\xa0a": "\xa0a"}),
    ],
)
def test_cell_parsers(spark, reader, cases):
    assert evaluate(spark, reader("x"), cases, "string") == list(cases.values())


def test_band_thresholds_are_inclusive_and_missing_values_score_minimum(spark):
    higher_is_better_expr = credit.band_points(
        policy.ScoreBand("x", (0.70, 0.60, 0.45))
    )
    lower_is_better_expr = credit.band_points(
        policy.ScoreBand("x", (5, 10, 20), higher_is_better=False)
    )
    expected = [92, 75, 75, 45, 18, 18, 18]
    assert (
        evaluate(
            spark,
            higher_is_better_expr,
            [0.70, 0.699, 0.60, 0.45, 0.449, None, math.nan],
        )
        == expected
    )
    assert (
        evaluate(
            spark,
            lower_is_better_expr,
            [5.0, 5.001, 10.0, 20.0, 20.001, None, math.nan],
        )
        == expected
    )


def test_scores_map_to_tiers_actions_and_advance_rates(spark):
    tiers = evaluate(
        spark,
        credit.score_to_tier("x"),
        [85.0, 84.99, 70.0, 55.0, 54.99, None, math.nan],
    )
    assert tiers == [1, 2, 2, 3, 4, 4, 4]
    actions = evaluate(spark, credit.tier_to_action("x"), [1, 2, 3, 4], "int")
    assert actions == ["Advance eligible", "Monitor", "Review", "Declined"]
    rates = evaluate(spark, credit.tier_to_advance_rate("x"), [1, 2, 3, 4], "int")
    assert rates == [0.875, 0.75, 0.575, 0]


def test_advance_amount_is_six_months_of_revenue_times_rate(spark):
    advance_expr = credit.advance_amount("x", "0.875D")
    assert evaluate(spark, advance_expr, [450000.0, -1.0, math.inf, None]) == [
        196875,
        0,
        0,
        0,
    ]
    assert evaluate(spark, credit.advance_amount("450000D", "x"), [0.0, math.nan]) == [
        0,
        0,
    ]


def test_score_colours(spark):
    colours = evaluate(
        spark, credit.score_to_colour("x"), [90.0, 85.0, 70.0, 55.0, 40.0, math.nan]
    )
    assert colours == ["green", "green", "amber", "amber", "red", "red"]


def test_rule_score_is_exact_for_all_grade_combinations(spark):
    points = (92, 75, 45, 18)
    metric_specs = {
        "acceptance_rate": (25, (0.9, 0.65, 0.5, 0.1)),
        "session_duration_change_pct": (20, (0.1, -0.01, -0.1, -0.9)),
        "frustration_score": (20, (1.0, 7.0, 15.0, 50.0)),
        "champion_user_rate": (13, (0.9, 0.3, 0.2, 0.0)),
        "mrr_change_pct": (7, (0.1, -0.01, -0.1, -0.9)),
        "top_customer_concentration": (15, (0.1, 0.3, 0.4, 0.9)),
    }
    rows = []
    for grades in product(range(4), repeat=len(metric_specs)):
        graded_metrics = list(zip(metric_specs.values(), grades))
        total = sum(
            Fraction(weight * points[grade], 100)
            for (weight, _), grade in graded_metrics
        )
        rows.append(
            [float(total), *(values[grade] for (_, values), grade in graded_metrics)]
        )
    weekly_df = create_local_df(
        spark, rows, ", ".join(f"{name} double" for name in ("exact", *metric_specs))
    )
    scored_df = scoring.with_rule_scores(weekly_df)
    assert scored_df.filter("capital_ready_rule_score = exact").count() == 4096


def test_final_tier_uses_rounded_score(spark):
    predictions_df = create_local_df(
        spark,
        [(85.0, 0.1501), (85.0, 0.1502), (92.0, 0.1304303)],
        f"capital_ready_rule_score double, {scoring.RISK} double",
    )
    decisions_df = scoring.with_decision(predictions_df).select(
        "capital_ready_score", "final_tier"
    )
    assert decisions_df.collect() == [(85.0, 1), (84.99, 2), (90.23, 1)]


@pytest.mark.parametrize(
    "other", [[(1, 0.5001)], [(1.0, 0.5)], [(1, None)], [(1, 0.5)] * 2, []]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
