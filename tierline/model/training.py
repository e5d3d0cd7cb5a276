"""Train, save, load and apply boosted and logistic risk models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierline import policy, storage
from tierline.model.boosted import BoostedModel
from tierline.model.features import with_features
from tierline.model.logistic import LogisticModel
from tierline.model.split import TRAIN, TimeSplit, build_training_sets
from tierline.operators.scoring import with_decision
from tierline.session import run_concurrently
from tierline.sources.schemas import MODEL_TERMS
from tierline.sources.tables import read_path

RiskModel = BoostedModel | LogisticModel
MODEL_KINDS = {BoostedModel.kind: BoostedModel, LogisticModel.kind: LogisticModel}

_METADATA_FILE = "model.json"


def train_models(
    features_df: DataFrame, splits: Sequence[TimeSplit], kind: str
) -> Sequence[RiskModel]:
    """Fit a model of the given kind for each split's target."""
    if kind == BoostedModel.kind:
        return run_concurrently(
            features_df.sparkSession, partial(BoostedModel.fit, features_df), splits
        )
    if kind == LogisticModel.kind:
        specs = [(split.condition(TRAIN), split.target) for split in splits]
        return LogisticModel.fit_all(
            features_df, build_training_sets(features_df, specs)
        )
    raise ValueError(
        f"unknown model kind {kind!r}; choose one of {', '.join(MODEL_KINDS)}"
    )


def train(features_df: DataFrame, split: TimeSplit, kind: str) -> RiskModel:
    """Fit one model of the given kind for the split's target."""
    return train_models(features_df, [split], kind)[0]


def score_reports(
    reports: DataFrame,
    model: RiskModel,
    rule_weight_pct: float = policy.RULE_WEIGHT_PCT,
) -> DataFrame:
    """Add rule scores, predicted risk and the blended credit decision to each weekly report."""
    return with_decision(model.predict(with_features(reports)), rule_weight_pct)


def save_model(spark: SparkSession, model: RiskModel, path: str) -> None:
    """Save a model with its kind, target, features and preprocessing."""
    metadata = {"kind": model.kind, **model.to_document()}
    storage.write_json(spark, f"{path}/{_METADATA_FILE}", metadata)


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a model from a ``save_model`` directory or a table of logistic regression terms."""
    if not storage.exists(spark, f"{path}/{_METADATA_FILE}"):
        return LogisticModel.from_terms(read_path(spark, path, MODEL_TERMS))
    metadata = storage.read_json(spark, f"{path}/{_METADATA_FILE}")
    return MODEL_KINDS[metadata["kind"]].from_document(metadata)
