"""Test physical plans for scalability: column pruning, predicate pushdown, shuffles and joins."""

import re

import pytest

from tests.compare import assert_matches_sql
from tierline.jobs.dashboard import load_dashboard
from tierline.operators import revenue
from tierline.operators.ranking import with_row_number
from tierline.plans import behavior, billing, dashboard, dashboard_sql, models, scores


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


def get_scan_details(plan, field):
    return " ".join(re.findall(rf"^{field}: (.*)", plan, re.MULTILINE))


def test_revenue_prunes_columns_and_aggregates_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(billing.weekly_revenue(spark, tiny_dir))
    assert not re.search(
        "description|country|loaded_at", get_scan_details(plan, "ReadSchema")
    )
    assert "GreaterThan(unit_price" in get_scan_details(plan, "PushedFilters")
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (1, 2, 4)


def test_company_and_time_range_filters_are_pushed_down(spark, tiny_dir, plan_of):
    pushed_filters = get_scan_details(
        plan_of(behavior.fetch_company_events(spark, tiny_dir)), "PushedFilters"
    )
    assert (
        "EqualTo(company_id" in pushed_filters
        and "GreaterThanOrEqual(event_time" in pushed_filters
    )


def test_weekly_scoring_pushes_down_eight_week_lookback_filter(
    spark, tiny_dir, plan_of
):
    latest_df, _ = revenue.compute_latest_features(
        spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet")
    )
    pushed_filters = get_scan_details(plan_of(latest_df), "PushedFilters")
    assert "GreaterThanOrEqual(invoice_date,2026-01-05)" in pushed_filters


def test_events_are_aggregated_before_settings_join(wide_spark, tiny_dir, plan_of):
    plan = plan_of(behavior.session_duration_trend(wide_spark, tiny_dir))
    bottom_up_nodes = re.findall(
        r"^\(\d+\) (\w*(?:Aggregate|Exchange|Join))", plan, re.MULTILINE
    )
    assert (
        bottom_up_nodes[:2] == ["HashAggregate", "Exchange"]
        and "ShuffledHashJoin" in bottom_up_nodes
    )


def test_scorecard_company_filter_is_pushed_down_to_marts(
    spark, awkward_dir, tmp_path, plan_of
):
    load_dashboard(spark, awkward_dir, str(tmp_path))
    plan = plan_of(dashboard.company_scorecard(spark, str(tmp_path), "hot"))
    assert get_scan_details(plan, "PushedFilters").count("EqualTo(company_id,hot)") == 2
    scorecards_df = dashboard.company_scorecard(spark, str(tmp_path))
    assert_matches_sql(scorecards_df, dashboard_sql.COMPANY_SCORECARDS, awkward_dir)


def test_scoring_has_no_shuffles_joins_or_python_udfs(spark, tiny_dir, plan_of):
    plan = plan_of(scores.blended_scores(spark, tiny_dir))
    assert count_plan_nodes(plan, r"\w*(Exchange|Join|Python|Pandas|Arrow)\w*") == 0


def test_calendar_trends_and_all_label_horizons_share_one_shuffle(
    spark, tiny_dir, plan_of
):
    """Expect two sorts: one to find missing weeks and another after gap filling."""
    plan = plan_of(billing.deterioration_labels(spark, tiny_dir))
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Sort")) == (
        1,
        2,
    )


def test_ranking_shuffles_by_explicit_partition_id(wide_spark, plan_of):
    plan = plan_of(with_row_number(wide_spark.range(1000), "place", ["id"]))
    assert plan.lower().count("shufflepartitionidpassthrough") == 1


@pytest.mark.parametrize(
    "query",
    [
        behavior.company_week_features,
        billing.balance_customer_buckets,
        scores.latest_scores,
        models.risk_metrics_by_split,
        dashboard.score_records,
    ],
)
def test_plan_has_no_single_partition_cartesian_product_or_nested_loop_join(
    wide_spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(wide_spark, tiny_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)
