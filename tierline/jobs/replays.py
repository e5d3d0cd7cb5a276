"""Backtest and backfill jobs that rescore the connected companies' full history."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.model import training
from tierline.operators import hindsight, labels, revenue
from tierline.operators.policies import compare_policies
from tierline.operators.scoring import DECISION_COLUMNS, RISK
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import behavior, billing, inputs

POLICY_COMPARISON = "policy_comparison.parquet"
BACKFILLED_SCORES = "backfilled_scores.parquet"


def backtest_credit_policies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    rule_weights_pct: Sequence[int] = (0, 50, 65, 100),
    horizons: Sequence[int] = (4, 8, 12, 26),
    min_mrrs: Sequence[int] = (50, 1000),
) -> DataFrame:
    """Compare tier sizes and outcomes across blend weights, horizons and minimum MRR thresholds."""
    output_dir = output_dir or storage.make_unique_path(spark, "policy-backtest")
    model = inputs.resolve_model(spark, data_dir, model_path)
    financials = revenue.compute_financial_features(
        billing.load_weekly_totals(spark, data_dir)
    )
    labelled = labels.with_labels(financials, horizons, min_mrr=-math.inf)
    decisions = training.score_reports(
        behavior.with_usage_and_support(spark, data_dir, labelled), model
    )
    comparison = compare_policies(decisions, rule_weights_pct, horizons, min_mrrs)
    return storage.write_parquet(comparison, f"{output_dir}/{POLICY_COMPARISON}")


def backfill_score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    cut_off_days: int = hindsight.CUT_OFF_DAYS,
) -> DataFrame:
    """Backfill point-in-time decisions from the billing and events received by each week's cutoff.

    A week's cutoff is midnight, ``cut_off_days`` after its Monday. The ``restated`` columns are
    computed from all data, including late arrivals. The output is partitioned by week.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "score-backfill")
    model = inputs.resolve_model(spark, data_dir, model_path)
    lines = inputs.load_clean_invoice_lines(spark, data_dir, "loaded_at")
    events = inputs.load_classified_events(spark, data_dir, "received_at")
    point_in_time_features = behavior.with_signals_and_support(
        spark,
        data_dir,
        hindsight.compute_point_in_time_financials(lines, cut_off_days),
        hindsight.compute_point_in_time_signals(events, cut_off_days),
    )
    restated = training.score_reports(
        behavior.company_week_features(spark, data_dir), model
    ).selectExpr(
        *COMPANY_WEEK,
        "capital_ready_score AS restated_score",
        "final_tier AS restated_tier",
    )
    decisions = training.score_reports(point_in_time_features, model).select(
        *COMPANY_WEEK,
        "mrr",
        "mrr_change_pct",
        "acceptance_rate",
        "session_duration_change_pct",
        "capital_ready_rule_score",
        RISK,
        *DECISION_COLUMNS,
    )
    history = decisions.join(restated, [*COMPANY_WEEK])
    return storage.write_parquet(
        history, f"{output_dir}/{BACKFILLED_SCORES}", "week_start"
    )
