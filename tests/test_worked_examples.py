"""Tests for reports and marts, using small tables with hand-calculated expected values."""

import math
from datetime import datetime, time, timedelta

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_event, make_invoice_line, week_date, write_table
from tierline.operators.scoring import RISK
from tierline.plans import behavior, billing, dashboard, models, scores
from tierline.sources import schemas


@pytest.fixture
def expect(spark):
    """Return a helper that compares selected columns of a filtered query with expected rows."""

    def assert_query_rows(query, data_dir, columns, expected, where="true"):
        result = query(spark, str(data_dir)).filter(where).selectExpr(*columns.split())
        assert_same_rows(collect_rows(result), expected)

    return assert_query_rows


def week_filter(week):
    return f"week_start = '{week_date(week)}'"


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Company a sells 100 in week 0, and then 60 a week with a cancellation; b sells only once."""
    lines = [make_invoice_line(0, 50, customer_id=customer) for customer in (2, 1)]
    lines += [make_invoice_line(week, 60) for week in range(1, 9)]
    lines += [
        make_invoice_line(8, 48, -1, invoice_no="C8"),
        make_invoice_line(0, 20, company_id="b"),
    ]
    lines += [make_invoice_line(0, 5, -1, company_id="c")]
    data_dir = tmp_path_factory.mktemp("ledger")
    write_table(data_dir, schemas.INVOICE_LINES, lines)
    return data_dir


def test_top_customer_breaks_ties_by_lowest_id_and_is_null_without_sales(
    expect, ledger
):
    columns = "company_id gross_revenue top_customer_id top_customer_concentration"
    expected = [("a", 100.0, 1, 0.5), ("b", 20.0, 1, 1.0), ("c", 0.0, None, 0.0)]
    expect(billing.weekly_top_customer, ledger, columns, expected, week_filter(0))


def test_computes_current_and_future_pressure(expect, ledger):
    expected = [
        (week_date(0), 0.35 * 0.5, (0.4 - 0.08) / 0.35),
        (week_date(4), 0.35 + 0.20 * 0.4, 0.0),
        (week_date(8), 0.45 / 3 + 0.35, 0.0),
    ]
    where = f"company_id = 'a' AND ({week_filter(0)} OR {week_filter(4)} OR {week_filter(8)})"
    columns = "week_start current_pressure future_pressure"
    expect(billing.pressure_index, ledger, columns, expected, where)


def test_forward_changes_are_null_for_inactive_or_out_of_range_weeks(expect, ledger):
    expected = [
        ("a", week_date(0), 4, -0.4, -0.5, 0.0, True),
        ("a", week_date(0), 8, -0.4, -0.5, 0.1, True),
        ("a", week_date(0), 12, None, None, 0.1, False),
        *(
            ("b", week_date(0), weeks, None, None, None, weeks < 12)
            for weeks in (4, 8, 12)
        ),
    ]
    expect(
        billing.forward_changes,
        ledger,
        "*",
        expected,
        f"company_id < 'c' AND {week_filter(0)}",
    )


def test_company_counts_under_each_label_condition_unless_inactive(expect, ledger):
    expected = [(week_date(0), weeks, 2, 1, 1, 0, 1, 0.5, 1) for weeks in (4, 8)]
    expect(billing.label_horizon_comparison, ledger, "*", expected, week_filter(0))


@pytest.fixture(scope="module")
def connected(spark, tmp_path_factory):
    """One company with two weeks of sales, plus events and tickets in the first week."""
    data_dir = tmp_path_factory.mktemp("connected")
    cutoff = datetime.combine(week_date(1), time())
    before_cutoff = cutoff - timedelta(seconds=1)
    mapping = {
        "accepted_output_events": ["keep", "keep"],
        "rejected_output_events": ["redo"],
    }
    config = {"config_id": 1, "company_id": "a", "mixpanel": mapping}
    events = [
        make_event(0, name, received_at=before_cutoff) for name in ("keep", "Keep")
    ]
    tickets = [
        {
            "ticket_id": ticket_id,
            "company_id": "a",
            "opened_at": before_cutoff,
            "frustration": rating,
        }
        for ticket_id, rating in [(1, 4), (1, 4), (2, 16), (3, None)]
    ]
    names = [
        {"row_no": 1, "company_id": "a", "company_segment": "old"},
        {"row_no": 2, "company_id": " a", "company_segment": "new "},
    ]
    write_table(data_dir, schemas.CONNECTOR_CONFIGS, [config])
    write_table(
        data_dir,
        schemas.PRODUCT_EVENTS,
        [*events, make_event(0, "redo", "v", received_at=cutoff)],
    )
    write_table(data_dir, schemas.SUPPORT_TICKETS, tickets)
    write_table(data_dir, schemas.COMPANY_NAMES, names)
    write_table(
        data_dir,
        schemas.INVOICE_LINES,
        [make_invoice_line(0, 100), make_invoice_line(1, 300)],
    )
    return data_dir


def test_mapping_coverage_reports_mapped_unmapped_and_unseen_events(expect, connected):
    noon = datetime.combine(week_date(0), time(12))
    expected = [
        ("a", "keep", 1, False, False, True, False, False, noon),
        ("a", "Keep", 1, False, False, False, False, True, noon),
        ("a", "redo", 1, False, False, False, True, False, noon),
        ("a", "session_start", 0, True, False, False, False, False, None),
    ]
    expect(behavior.event_mapping_coverage, connected, "*", expected)


def test_event_received_at_cutoff_is_late(expect, connected):
    expected = [("a", week_date(0), 1, 3, 0, 0, 1, 2, 1.0, 0.5)]
    expect(behavior.late_event_restatement, connected, "*", expected)


def test_tickets_are_deduplicated_and_frustration_threshold_is_inclusive(
    expect, connected
):
    expect(
        behavior.weekly_support_signals,
        connected,
        "*",
        [("a", week_date(0), 3, 10.0, 75.0)],
    )


def test_week_without_events_has_null_usage_and_zero_tickets(expect, connected):
    columns = "company_segment mrr acceptance_rate active_users support_ticket_count"
    expected = [("new ", 434.5, 0.5, 2, 3), ("new ", 869.0, None, None, 0)]
    expect(behavior.company_week_features, connected, columns, expected)


# Every metric is at its top-band threshold, giving a rule score of 92. With no metrics it is 18.
HEALTHY = {
    "acceptance_rate": 0.7,
    "session_duration_change_pct": 0.0,
    "frustration_score": 5.0,
    "champion_user_rate": 0.4,
    "mrr_change_pct": 0.0,
    "top_customer_concentration": 0.2,
}


def make_report(company, week, mrr, **fields):
    return {"company_id": company, "week_start": week_date(week), "mrr": mrr} | fields


def write_model(data_dir, **weights):
    """Write a model whose features are imputed with 1 and standardised as ``(value - 1) / 2``."""
    scaling = {"fill_value": 1.0, "center": 1.0, "spread": 2.0}
    terms = [
        {"term": term, "weight": weight} | scaling for term, weight in weights.items()
    ]
    write_table(data_dir, schemas.MODEL_TERMS, terms)


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory):
    """Predicted risk is 0.2, or 0.8 with five tickets, so healthy rows score 87.8 or 66.8."""
    data_dir = tmp_path_factory.mktemp("portfolio")
    write_model(data_dir, intercept=-math.log(4), support_ticket_count=math.log(4))
    reports = [
        make_report("a", 0, 50.0, **HEALTHY, session_count=1, bad_outcome_8w=False),
        make_report("b", 0, 100.0, **HEALTHY, session_count=2, bad_outcome_8w=True),
        make_report("c", 0, 100.0, session_count=3, bad_outcome_8w=True),
        make_report("a", 3, 49.99, **HEALTHY, bad_outcome_8w=True),
        make_report("b", 3, 100.0, **HEALTHY),
        make_report("gone", 3, 100.0, **HEALTHY),
        make_report("a", 4, 100.0, **HEALTHY),
        make_report("b", 4, 50.0, **HEALTHY, support_ticket_count=5),
        make_report("c", 4, math.nan),
        make_report("B", 4, 300.0, **HEALTHY),
    ]
    write_table(data_dir, schemas.WEEKLY_REPORTS, reports)
    return data_dir


def test_stored_model_imputes_and_standardises_features(expect, portfolio):
    expected = [("a", 0.2, 11), ("b", 0.8, 10), ("c", 0.2, 20), ("B", 0.2, 11)]
    columns = f"company_id {RISK} missing_features"
    expect(scores.stored_model_risk, portfolio, columns, expected, week_filter(4))


def test_risk_reasons_include_only_features_that_increase_risk(expect, portfolio):
    expected = [("b", week_date(4), 1, "support_ticket_count", 2 * math.log(4))]
    expect(scores.risk_reasons, portfolio, "*", expected)


def test_latest_scores_break_ties_by_code_point_and_exclude_inactive_companies(
    expect, portfolio
):
    expected = [
        (1, "B", 3600.0, 87.8, "Advance eligible"),
        (2, "a", 1200.0, 87.8, "Advance eligible"),
        (3, "b", 600.0, 66.8, "Review"),
        (4, "c", None, 39.7, "Declined"),
    ]
    columns = "score_rank company_id arr capital_ready_score final_credit_action"
    expect(scores.latest_scores, portfolio, columns, expected)


@pytest.mark.parametrize(
    ("mart", "columns", "earlier", "newest"),
    [
        (scores.top_companies_trend, "composite_risk_score_legacy", 12.2, 33.2),
        (scores.top_companies_trend, "advance_rate_applied", 0.875, 0.875),
        (
            scores.financial_metrics_mart,
            "arr*final_advance_rate",
            1200 * 0.875,
            600 * 0.575,
        ),
        (scores.behavioral_signals_mart, "champion_user_rate", 0.4, 0.4),
    ],
)
def test_marts_use_latest_rank_and_preserve_gaps(
    expect, portfolio, mart, columns, earlier, newest
):
    expected = [
        (3, week_date(0), earlier),
        (3, week_date(3), earlier),
        (3, week_date(4), newest),
    ]
    where = "company_id IN ('b', 'gone')"
    expect(mart, portfolio, f"score_rank week_start {columns}", expected, where)


def test_tier_migration_compares_only_consecutive_weeks(expect, portfolio):
    expected = [
        (week_date(4), 1, 1, 1, 0.5, 1200.0),
        (week_date(4), 1, 3, 1, 0.5, 600.0),
    ]
    expect(scores.tier_migration, portfolio, "*", expected)


def test_tier_backtest_excludes_mrr_below_fifty(expect, portfolio):
    expected = [(8, 1, 1, 2, 2, 1, 0.5, 0.2), (8, 4, 4, 1, 1, 1, 1.0, 0.2)]
    expect(scores.tier_outcome_backtest, portfolio, "*", expected)


def test_portfolio_history_includes_empty_tiers_and_ignores_missing_revenue(
    expect, portfolio
):
    expected = [
        (week_date(4), "unknown", 1, 2, 87.8, 400.0, 4800.0, 2100.0),
        (week_date(4), "unknown", 2, 0, 0.0, 0.0, 0.0, 0.0),
        (week_date(4), "unknown", 3, 1, 66.8, 50.0, 600.0, 172.5),
        (week_date(4), "unknown", 4, 1, 39.7, 0.0, 0.0, 0.0),
    ]
    expect(scores.portfolio_history, portfolio, "*", expected, week_filter(4))


def test_constant_signal_has_null_correlation_with_future_revenue(expect, portfolio):
    expected = [("session_count", 4, 2, -1.0), ("acceptance_rate", 4, 2, None)]
    where = "pairs > 0 AND signal IN ('session_count', 'acceptance_rate')"
    expect(scores.early_warning_correlation, portfolio, "*", expected, where)


def test_rule_score_auc_counts_tied_pairs_as_half(expect, portfolio):
    columns = "week_start row_count positives roc_auc"
    where = "score_name LIKE 'capital%'"
    expect(
        models.rule_score_discrimination,
        portfolio,
        columns,
        [(week_date(0), 3, 2, 0.75)],
        where,
    )


@pytest.fixture(scope="module")
def ten_weeks(spark, tmp_path_factory):
    """The eight training weeks have ticket counts of 1, 1, 1, 3, null, 5, 5 and 5."""
    data_dir = tmp_path_factory.mktemp("ten-weeks")
    write_model(data_dir, intercept=-math.log(4), support_ticket_count=math.log(4))
    weeks = enumerate(zip([1, 1, 1, 3, None, 5, 5, 5, 7, None], "xYxxxxxxxz"))
    reports = [
        make_report(
            "a",
            n,
            50.0,
            support_ticket_count=count,
            company_segment=s,
            bad_outcome_8w=n > 5,
        )
        for n, (count, s) in weeks
    ]
    write_table(data_dir, schemas.WEEKLY_REPORTS, reports)
    return data_dir


def test_model_matrix_uses_only_training_statistics(expect, ten_weeks):
    expected = [
        ("validation", 4 / math.sqrt(24 / 7), 0.0, [0, 1]),
        ("test", 0.0, 0.0, [0, 0]),
    ]
    columns = "split support_ticket_count mrr segment_vector"
    expect(models.model_matrix, ten_weeks, columns, expected, "split != 'train'")


def test_calibration_with_eight_rows_leaves_two_deciles_empty(expect, ten_weeks):
    expected = list(
        zip([1, 2, 3, 4, 6, 7, 8, 9], [0.2] * 4 + [0.5] + [0.8] * 3, [0] * 6 + [1] * 2)
    )
    columns = "decile mean_probability positives"
    expect(models.risk_calibration, ten_weeks, columns, expected, "split = 'train'")


def test_out_of_range_value_drifts_more_than_missing_value(expect, ten_weeks):
    def compute_psi(*shares):
        return sum(
            (current - baseline) * math.log(current / baseline)
            for current, baseline in shares
        )

    empty_bins = [(0.0001, 3 / 8), (0.0001, 1 / 8), (0.0001, 3 / 8)]
    expected = [
        (week_date(8), 0.0, compute_psi(*empty_bins, (0.0001, 1 / 8), (1, 0.0001))),
        (week_date(9), 1.0, compute_psi(*empty_bins, (1, 1 / 8))),
    ]
    where = f"feature = 'support_ticket_count' AND week_start > '{week_date(7)}'"
    columns = "week_start missing_share stability_index"
    expect(models.weekly_feature_drift, ten_weeks, columns, expected, where)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Synthetic feed rows with deliberately padded, blank or malformed values."""
    data_dir = tmp_path_factory.mktemp("feeds")
    score_defaults = {"feed": "latest", "capital_ready_score": "70", "final_tier": "2"}
    tables = [
        (
            schemas.COMPANY_NAMES,
            [{"company_id": "a", "company_name": n} for n in ("Old", "New")],
        ),
        (
            schemas.SCORE_FEED,
            [
                score_defaults
                | {
                    "company_id": "a",
                    "engagement_score": "6.5e1",
                    "sentiment_score": "",
                },
                score_defaults
                | {"company_id": "b", "capital_ready_score": "60", "final_tier": "1"},
            ],
        ),
        (
            schemas.SIGNAL_FEED,
            [
                {
                    "company_id": " a\t",
                    "acceptance_rate": ".5",
                    "data_sources": "x, ,y,x",
                },
                {"acceptance_rate": "Infinity", "week_start": "soon"},
            ],
        ),
        (
            schemas.FINANCE_FEED,
            [
                {
                    "company_id": "a",
                    "mrr": "-1.5",
                    "final_tier": "1.9",
                    "final_credit_action": "",
                },
                {"company_id": "b", "mrr": "1,204.50", "final_tier": "5"},
            ],
        ),
        (
            schemas.APPLICATION_FEED,
            [
                {"company_id": "a", "arr": "100", "behavioral_consent": " TRUE "},
                {"company_id": "a", "arr": "300", "behavioral_consent": "yes"},
                {"company_id": "b", "arr": "n/a"},
                {"company_id": "unscored"},
            ],
        ),
    ]
    for table, rows in tables:
        write_table(
            data_dir,
            table,
            [{"row_no": n} | fields for n, fields in enumerate(rows, 1)],
        )
    return data_dir


def test_parses_and_aggregates_behavioral_records(expect, feeds):
    expected = [
        ("a", "New", "", 0.5, ["x", "y", "x"]),
        ("unknown", "unknown", "soon", 0.0, []),
    ]
    columns = "company_id company_name week_start acceptance_rate data_sources"
    expect(dashboard.behavioral_records, feeds, columns, expected)
    expect(dashboard.behavioral_overview, feeds, "*", [(2, 0.25, ["a", "unknown"])])


def test_financial_records_distinguish_blank_from_missing_action(expect, feeds):
    expected = [("New", -1.5, 1, ""), ("b", 0.0, 4, "Declined")]
    columns = "company_name mrr final_tier final_credit_action"
    expect(dashboard.financial_records, feeds, columns, expected)


def test_signal_breakdown_is_null_only_for_blank_sentiment(expect, feeds):
    keys = ["outputAcceptance", "engagement", "retention", "concentration", "sentiment"]
    expected = list(zip(range(1, 6), keys, [0.0, 65.0, 0.0, 0.0, None]))
    columns = "signal_no signal_key signal_value"
    expect(dashboard.signal_breakdown, feeds, columns, expected, "company_id = 'a'")


def test_aggregates_applications_and_ranks_shortlist_by_tier_then_score(expect, feeds):
    overview = (4, 1, 0.25, 100.0, ["a", "a", "b", "unscored"])
    expect(dashboard.application_overview, feeds, "*", [overview])
    expected = [(1, "b", 3, 1, 0.0), (2, "a", 2, 2, 300.0)]
    expect(
        dashboard.application_shortlist,
        feeds,
        "place company_id row_no applications arr",
        expected,
    )
