"""Test every exact-result query against its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_matches_sql
from tierline.jobs import connectors, datasets, refresh, replays, scoring
from tierline.jobs import dashboard as dashboard_job
from tierline.jobs import results_sql as job_sql
from tierline.model.split import InsufficientDataError
from tierline.plans import (
    behavior,
    behavior_sql,
    billing,
    billing_sql,
    dashboard,
    dashboard_sql,
    models,
    models_sql,
    scores,
    scores_sql,
)
from tierline.streaming import decisions, landing, weekly
from tierline.streaming import results_sql as stream_sql

REFERENCE_SQL = {
    datasets.build_weekly_dataset: job_sql.WEEKLY_DATASET,
    datasets.build_proxy_dataset: job_sql.PROXY_DATASET,
    datasets.build_dealt_proxy_dataset: job_sql.DEALT_PROXY_DATASET,
    connectors.run_signal_connector: job_sql.EVENT_SIGNALS,
    connectors.run_shared_config_connector: job_sql.SHARED_CONFIG_SIGNALS,
    connectors.run_export_connector: job_sql.EXPORT_SIGNALS,
    refresh.refresh_weekly_financials: job_sql.REFRESHED_FINANCIALS,
    scoring.score_connected_companies: job_sql.CONNECTED_DECISIONS,
    replays.backtest_credit_policies: job_sql.POLICY_COMPARISON,
    scoring.publish_handoff_marts: job_sql.HANDOFF_SCORES,
    dashboard_job.load_dashboard: job_sql.DASHBOARD_OVERVIEW,
    billing.clean_invoice_lines: billing_sql.CLEAN_INVOICE_LINES,
    billing.invoice_reject_report: billing_sql.INVOICE_REJECT_REPORT,
    billing.weekly_revenue: billing_sql.WEEKLY_REVENUE,
    billing.weekly_top_customer: billing_sql.WEEKLY_TOP_CUSTOMER,
    billing.dense_weekly_revenue: billing_sql.DENSE_WEEKLY_REVENUE,
    billing.recurring_revenue_trend: billing_sql.RECURRING_REVENUE_TREND,
    billing.pressure_index: billing_sql.PRESSURE_INDEX,
    billing.forward_changes: billing_sql.FORWARD_CHANGES,
    billing.deterioration_labels: billing_sql.DETERIORATION_LABELS,
    billing.label_horizon_comparison: billing_sql.LABEL_HORIZON_COMPARISON,
    billing.dataset_metadata: billing_sql.DATASET_METADATA,
    billing.assign_customers_greedy: billing_sql.GREEDY_CUSTOMER_ASSIGNMENT,
    behavior.resolve_connector_configs: behavior_sql.CONNECTOR_SETTINGS,
    behavior.output_contract_violations: behavior_sql.OUTPUT_CONTRACT_VIOLATIONS,
    behavior.fetch_company_events: behavior_sql.COMPANY_EVENTS_IN_RANGE,
    behavior.ingest_mixpanel_export: behavior_sql.MIXPANEL_EVENTS,
    behavior.ingest_amplitude_export: behavior_sql.AMPLITUDE_EVENTS,
    behavior.event_mapping_coverage: behavior_sql.EVENT_MAPPING_COVERAGE,
    behavior.weekly_activity: behavior_sql.WEEKLY_ACTIVITY,
    behavior.weekly_output_acceptance: behavior_sql.WEEKLY_OUTPUT_ACCEPTANCE,
    behavior.weekly_champion_users: behavior_sql.WEEKLY_CHAMPION_USERS,
    behavior.session_duration_trend: behavior_sql.SESSION_DURATION_TREND,
    behavior.calendar_duration_change: behavior_sql.CALENDAR_DURATION_CHANGE,
    behavior.late_event_restatement: behavior_sql.LATE_EVENT_RESTATEMENT,
    behavior.weekly_support_signals: behavior_sql.WEEKLY_SUPPORT_SIGNALS,
    behavior.company_week_features: behavior_sql.COMPANY_WEEK_FEATURES,
    scores.rule_scores: scores_sql.RULE_SCORES,
    scores.stored_model_risk: scores_sql.STORED_MODEL_RISK,
    scores.blended_scores: scores_sql.BLENDED_SCORES,
    scores.latest_scores: scores_sql.LATEST_SCORES,
    scores.risk_reasons: scores_sql.RISK_REASONS,
    scores.top_companies_trend: scores_sql.TOP_COMPANIES_TREND,
    scores.financial_metrics_mart: scores_sql.FINANCIAL_METRICS_MART,
    scores.behavioral_signals_mart: scores_sql.BEHAVIORAL_SIGNALS_MART,
    scores.tier_migration: scores_sql.TIER_MIGRATION,
    scores.tier_outcome_backtest: scores_sql.TIER_OUTCOME_BACKTEST,
    scores.portfolio_history: scores_sql.PORTFOLIO_HISTORY,
    scores.early_warning_correlation: scores_sql.EARLY_WARNING_CORRELATION,
    models.time_split: models_sql.TIME_SPLIT,
    models.feature_statistics: models_sql.FEATURE_STATISTICS,
    models.model_matrix: models_sql.MODEL_MATRIX,
    models.risk_metrics_by_split: models_sql.RISK_METRICS_BY_SPLIT,
    models.risk_calibration: models_sql.RISK_CALIBRATION,
    models.rule_score_discrimination: models_sql.RULE_SCORE_DISCRIMINATION,
    models.weekly_feature_drift: models_sql.WEEKLY_FEATURE_DRIFT,
    dashboard.company_name_lookup: dashboard_sql.COMPANY_NAME_LOOKUP,
    dashboard.score_records: dashboard_sql.SCORE_RECORDS,
    dashboard.trend_records: dashboard_sql.TREND_RECORDS,
    dashboard.application_records: dashboard_sql.APPLICATION_RECORDS,
    dashboard.behavioral_records: dashboard_sql.BEHAVIORAL_RECORDS,
    dashboard.financial_records: dashboard_sql.FINANCIAL_RECORDS,
    dashboard.portfolio_summary: dashboard_sql.PORTFOLIO_SUMMARY,
    dashboard.action_tier_counts: dashboard_sql.ACTION_TIER_COUNTS,
    dashboard.signal_breakdown: dashboard_sql.SIGNAL_BREAKDOWN,
    dashboard.weakest_signals: dashboard_sql.WEAKEST_SIGNALS,
    dashboard.advance_offers: dashboard_sql.ADVANCE_OFFERS,
    dashboard.search_scores: dashboard_sql.SAVED_SEARCH_RESULTS,
    dashboard.company_scorecard: dashboard_sql.COMPANY_SCORECARDS,
    dashboard.application_overview: dashboard_sql.APPLICATION_OVERVIEW,
    dashboard.behavioral_overview: dashboard_sql.BEHAVIORAL_OVERVIEW,
    dashboard.application_shortlist: dashboard_sql.APPLICATION_SHORTLIST,
    weekly.stream_weekly_signals: stream_sql.WEEKLY_SIGNALS,
    weekly.stream_weekly_revenue: stream_sql.WEEKLY_REVENUE,
    weekly.stream_revenue_with_usage: stream_sql.REVENUE_WITH_USAGE,
    landing.stream_event_landing: stream_sql.LANDED_EVENTS,
    landing.stream_export_ingest: stream_sql.DAILY_EXPORT_COUNTS,
    decisions.stream_current_scores: stream_sql.CURRENT_SCORES,
    decisions.stream_tier_downgrades: stream_sql.TIER_DOWNGRADES,
}

QUERIES_REQUIRING_TIME_SPLIT = (
    models.time_split,
    models.feature_statistics,
    models.model_matrix,
    models.risk_metrics_by_split,
    models.risk_calibration,
    models.weekly_feature_drift,
)


def compare(spark: SparkSession, query: Callable, data_dir: str) -> None:
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.fixture(scope="module")
def comparisons(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.nodeid: pool.submit(
            compare,
            spark,
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_result_matches_sql(comparisons, request, query, tables):
    comparison = comparisons[request.node.nodeid]
    if tables == "empty_dir" and query in QUERIES_REQUIRING_TIME_SPLIT:
        assert isinstance(comparison.exception(), InsufficientDataError)
    else:
        comparison.result()
