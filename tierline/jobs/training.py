"""Jobs that train risk models and save them with their metrics and per-report predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline import policy, storage
from tierline.jobs import datasets
from tierline.model import evaluation, training
from tierline.model.boosted import BoostedModel
from tierline.model.features import (
    FEATURE_GROUPS,
    PRIMARY_TARGET,
    TARGETS,
    with_features,
)
from tierline.model.logistic import LogisticModel
from tierline.model.split import TEST, TimeSplit
from tierline.operators import portfolio
from tierline.operators.scoring import RISK
from tierline.operators.weeks import COMPANY_WEEK, filter_latest_week
from tierline.plans import inputs
from tierline.session import run_concurrently
from tierline.sources import schemas
from tierline.sources.csv_files import read_written_csv, write_csv
from tierline.sources.feeds import LATEST_SCORES_FILE
from tierline.sources.reports import read_reports
from tierline.sources.tables import table_path

logger = logging.getLogger(__name__)

MODEL = "model"
METRICS = "metrics.json"
RISKS = "risks.parquet"


def _write_risks(
    predictions: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Write predictions with the columns needed for evaluation, to avoid recomputing them."""
    output_df = predictions.selectExpr(
        *COMPANY_WEEK, *columns, "mrr", *TARGETS.values()
    )
    return storage.write_parquet(output_df, f"{output_dir}/{RISKS}")


def _save_model_and_metrics(
    spark: SparkSession, model: training.RiskModel, metrics: dict, output_dir: str
) -> None:
    training.save_model(spark, model, f"{output_dir}/{MODEL}")
    metrics_report = {
        "kind": model.kind,
        "target": model.target,
        "feature_groups": FEATURE_GROUPS,
        "splits": metrics,
    }
    storage.write_json(spark, f"{output_dir}/{METRICS}", metrics_report)
    logger.info(
        "saved a %s model of %s; on its test: %s",
        model.kind,
        model.target,
        metrics[TEST],
    )


def train_from_table(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    target: str = PRIMARY_TARGET,
    kind: str = BoostedModel.kind,
    rule_weight_pct: float = policy.RULE_WEIGHT_PCT,
) -> DataFrame:
    """Train on a weekly table's time-based split and publish the latest week's decisions, best first.

    The table may be weekly reports or a built weekly dataset, as Parquet or CSV.
    """
    if target not in TARGETS.values():
        raise ValueError(
            f"unknown target {target!r}; choose one of {', '.join(TARGETS.values())}"
        )
    reports = read_reports(spark, reports_path)
    features_df = with_features(reports)
    split = TimeSplit.of(reports, target)
    model = training.train(features_df, split, kind)
    predictions = _write_risks(
        model.predict(split.label(features_df)), ["split", RISK], output_dir
    )
    _save_model_and_metrics(
        spark,
        model,
        evaluation.compute_metrics_by_split(predictions, {RISK: split})[RISK],
        output_dir,
    )
    decisions = training.score_reports(
        filter_latest_week(reports), model, rule_weight_pct
    )
    latest_scores = portfolio.present(decisions, portfolio.LATEST_COLUMNS)
    write_csv(
        latest_scores.orderBy(*portfolio.decision_order()),
        f"{output_dir}/{LATEST_SCORES_FILE}",
    )
    return read_written_csv(
        spark, f"{output_dir}/{LATEST_SCORES_FILE}", latest_scores.schema
    )


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = PRIMARY_TARGET,
    kind: str = BoostedModel.kind,
) -> DataFrame:
    """Run ``train_from_table`` on the weekly reports in ``data_dir``."""
    output_dir = output_dir or storage.make_unique_path(spark, "train-and-score")
    reports_path = table_path(data_dir, schemas.WEEKLY_REPORTS)
    return train_from_table(spark, reports_path, output_dir, target, kind)


def train_on_connected_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = LogisticModel.kind,
) -> DataFrame:
    """Build the weekly dataset from raw data, then train and score on it."""
    output_dir = output_dir or storage.make_unique_path(spark, "connected-training")
    datasets.build_weekly_dataset(spark, data_dir, output_dir)
    return train_from_table(
        spark, f"{output_dir}/{datasets.WEEKLY_DATASET}", output_dir, kind=kind
    )


def multi_horizon_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = LogisticModel.kind,
) -> DataFrame:
    """Predict each report's 4-week warning, 8-week underwriting and 12-week monitoring risk.

    Every horizon has its own split and model, saved with its metrics under its target's name.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "multi-horizon")
    features_df = inputs.load_reports_with_features(spark, data_dir)
    splits = run_concurrently(
        spark, lambda target: TimeSplit.of(features_df, target), TARGETS.values()
    )
    models = training.train_models(features_df, splits, kind)
    split_columns, risk_columns = (
        [f"{prefix}_{weeks}w" for weeks in TARGETS] for prefix in ("split", "risk")
    )
    predictions = features_df
    for model, split, split_column, risk_column in zip(
        models, splits, split_columns, risk_columns, strict=True
    ):
        predictions = model.predict(split.label(predictions, split_column), risk_column)
    predictions = _write_risks(predictions, [*split_columns, *risk_columns], output_dir)
    metrics = evaluation.compute_metrics_by_split(
        predictions, dict(zip(risk_columns, splits, strict=True))
    )
    for model, risk_column in zip(models, risk_columns, strict=True):
        _save_model_and_metrics(
            spark, model, metrics[risk_column], f"{output_dir}/{model.target}"
        )
    return predictions.selectExpr(*COMPANY_WEEK, *split_columns, *risk_columns)
