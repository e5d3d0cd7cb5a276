"""Tests for dashboard records and business rules, using a few hand-written rows."""

import pytest

from tests.tables import write_table
from tierline.operators.dashboard import SORT_COLUMNS, Search
from tierline.plans import dashboard
from tierline.sources.schemas import COMPANY_NAMES, SCORE_FEED

HIGH_SCORE_ROW = {
    "feed": "latest",
    "company_id": "a",
    "capital_ready_score": "89.5",
    "final_tier": "1",
    "final_credit_action": "Advance eligible",
    "final_advance_rate": "0.875",
    "ml_bad_outcome_probability_8w": "0.12",
    "output_acceptance_score": "92",
    "engagement_score": "75",
    "retention_score": "45",
    "concentration_score": "18",
    "sentiment_score": "",
    "arr": "450000",
    "mrr": "37500",
    "data_sources": "billing, events",
}
LOW_SCORE_ROW = HIGH_SCORE_ROW | {
    "company_id": "b",
    "capital_ready_score": "58",
    "final_tier": "3",
    "final_credit_action": "Review",
    "ml_bad_outcome_probability_8w": "0.4",
    "arr": "100000",
    "mrr": "8333.33",
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("feeds")
    score_rows = [
        LOW_SCORE_ROW,
        HIGH_SCORE_ROW,
        HIGH_SCORE_ROW | {"feed": "trend", "week_start": "2026-02-23"},
        LOW_SCORE_ROW
        | {"feed": "trend", "company_id": "a", "scoring_date": "2026-02-16"},
    ]
    write_table(
        data_dir, SCORE_FEED, [row | {"row_no": n} for n, row in enumerate(score_rows)]
    )
    name_rows = [(0, " a", "Old"), (1, "a", "100% Labs"), (2, "a", " ")]
    columns = ("row_no", "company_id", "company_name")
    write_table(data_dir, COMPANY_NAMES, [dict(zip(columns, row)) for row in name_rows])
    return str(data_dir)


def test_score_records_are_parsed_named_and_ranked(spark, feeds):
    high_score, low_score = (
        dashboard.score_records(spark, feeds).orderBy("score_rank").collect()
    )
    assert (high_score.company_name, high_score.company_category) == (
        "100% Labs",
        "Demo company",
    )
    assert (high_score.capital_ready_score, high_score.final_tier) == (89.5, 1)
    assert high_score.sentiment_score is None
    assert high_score.data_sources == ["billing", "events"]
    assert (low_score.company_name, low_score.score_rank) == ("b", 2)


def test_recommendation_names_two_weakest_non_null_signals(spark, feeds):
    recommendation = dashboard.weakest_signals(spark, feeds).first().recommendation
    assert (
        recommendation
        == "Improve concentration and retention to move closer to Tier 1 terms."
    )


def test_advance_offer_includes_lift_from_behavioural_data(spark, feeds):
    offer = dashboard.advance_offers(spark, feeds).filter("company_id = 'a'").first()
    assert tuple(offer)[4:] == (196875, 129375, 196875, 67500, "green")


def test_portfolio_summary_and_action_tier_counts(spark, feeds):
    summary = dashboard.portfolio_summary(spark, feeds).first()
    assert tuple(summary) == pytest.approx((2, 73.75, 550000, 45833.33))
    counts = dashboard.action_tier_counts(spark, feeds).collect()
    assert len(counts) == 8
    nonzero_counts = {
        row.label: row.company_count for row in counts if row.company_count
    }
    assert nonzero_counts == {"Advance eligible": 1, "Review": 1, "1": 1, "3": 1}


def test_scorecard_lookup_by_company_id(spark, feeds):
    (scorecard,) = dashboard.company_scorecard(spark, feeds, "a").collect()
    assert (scorecard.trend_weeks, scorecard.trend_risk_percents) == (
        ["02-16", "02-23"],
        [40, 12],
    )
    assert dashboard.company_scorecard(spark, feeds, "b").first().trend_scores == []
    assert dashboard.company_scorecard(spark, feeds, "nobody").isEmpty()


def test_search_matches_literally_and_sorts_by_each_supported_column(spark, feeds):
    expected = {
        Search(" % l"): ["a"],
        Search("_"): [],
        Search("DEMO", action="Review"): ["b"],
        Search("", action="review"): [],
    }
    for sort_key in SORT_COLUMNS:
        ascending = ["b", "a"] if sort_key in ("score", "arr", "mrr") else ["a", "b"]
        expected[Search(sort_by=sort_key)] = ascending
        expected[Search(sort_by=sort_key, descending=True)] = ascending[::-1]
    results = (
        dashboard.search_scores(spark, feeds, list(expected))
        .orderBy("result_no")
        .collect()
    )
    for search_no, (search, company_ids) in enumerate(expected.items(), start=1):
        assert [
            row.company_id for row in results if row.search_no == search_no
        ] == company_ids, search


def test_rejects_unknown_sort_column():
    with pytest.raises(ValueError, match="cannot sort by"):
        Search(sort_by="email")
