"""Queries that score weekly reports with the rules and stored model, and aggregate the results."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.numeric import is_finite
from tierline.model.features import NUMERIC_FEATURES
from tierline.model.training import score_reports
from tierline.operators import portfolio, scoring
from tierline.operators.weeks import COMPANY_WEEK, filter_latest_week, get_latest_weeks
from tierline.plans import inputs


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's rule scores and the resulting tier, action and advance rate."""
    scored = scoring.with_rule_scores(inputs.reports(spark, data_dir))
    return scored.selectExpr(*COMPANY_WEEK, *scoring.RULE_COLUMNS)


def stored_model_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's predicted risk and the number of imputed features per report."""
    missing_count_expr = " + ".join(
        f"if({is_finite(f'double({name})')}, 0, 1)" for name in NUMERIC_FEATURES
    )
    predictions = inputs.load_stored_model(spark, data_dir).predict(
        inputs.load_reports_with_features(spark, data_dir)
    )
    return predictions.selectExpr(
        *COMPANY_WEEK, scoring.RISK, f"{missing_count_expr} AS missing_features"
    )


def blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's blended rule and model score, final tier, action and advance rate."""
    return inputs.load_decisions(spark, data_dir).selectExpr(
        *COMPANY_WEEK, *scoring.BLEND_COLUMNS
    )


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies that reported in the latest week by their final score."""
    reports = filter_latest_week(inputs.reports(spark, data_dir))
    decisions = score_reports(reports, inputs.load_stored_model(spark, data_dir))
    ranked = portfolio.with_score_rank(
        portfolio.present(decisions, portfolio.LATEST_COLUMNS)
    )
    return ranked.selectExpr("score_rank", *portfolio.LATEST_COLUMNS)


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features increasing each company's predicted risk in the latest week."""
    latest_reports = filter_latest_week(
        inputs.load_reports_with_features(spark, data_dir)
    )
    return inputs.load_stored_model(spark, data_dir).reasons(latest_reports)


def _load_top_companies_history(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = inputs.reports(spark, data_dir)
    decisions = score_reports(reports, inputs.load_stored_model(spark, data_dir))
    return portfolio.get_top_company_history(
        decisions, get_latest_weeks(reports, portfolio.RECENT_WEEKS)
    )


def top_companies_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight weeks of scores and signals for the latest week's top ten companies."""
    return portfolio.present(
        _load_top_companies_history(spark, data_dir), portfolio.TREND_COLUMNS
    )


def financial_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight weeks of revenue metrics and credit decisions for the top ten companies."""
    return portfolio.present(
        _load_top_companies_history(spark, data_dir), portfolio.FINANCE_COLUMNS
    )


def behavioral_signals_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight weeks of the six behavioural signals for the top ten companies."""
    return portfolio.present(
        _load_top_companies_history(spark, data_dir), portfolio.BEHAVIOR_COLUMNS
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that moved between each pair of tiers, by week."""
    return portfolio.count_tier_transitions(inputs.load_decisions(spark, data_dir))


def tier_outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bad outcome rates by rule and final tier to backtest the model's tier changes."""
    return portfolio.compute_tier_outcomes(inputs.load_decisions(spark, data_dir))


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company count, mean score, revenue and advance capacity by week, segment and tier."""
    return portfolio.compute_tier_history(inputs.load_decisions(spark, data_dir))


def early_warning_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each behavioural signal with future revenue change, by horizon."""
    return portfolio.compute_warning_correlations(inputs.reports(spark, data_dir))
