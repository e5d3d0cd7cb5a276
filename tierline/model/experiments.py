"""Experiments that fit multiple logistic models in shared passes over the data."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import policy, storage
from tierline.functions.frames import with_columns
from tierline.model.evaluation import compute_risk_metrics
from tierline.model.features import (
    ALL_INPUTS,
    BEHAVIORAL_FEATURES,
    FINANCIAL_FEATURES,
    Inputs,
    trainable_condition,
)
from tierline.model.logistic import LogisticModel
from tierline.model.split import TEST, VALIDATION, TimeSplit, build_training_sets
from tierline.operators.scoring import RISK

FEATURE_SETS = {
    "financial": Inputs(FINANCIAL_FEATURES, segment=False),
    "behavioral": Inputs(BEHAVIORAL_FEATURES, segment=False),
    "all": ALL_INPUTS,
}


def compare_feature_sets(features_df: DataFrame, split: TimeSplit) -> DataFrame:
    """Fit one model per feature set and return its validation and test metrics."""
    training_set = split.training_set(features_df)
    models = LogisticModel.fit_all(
        features_df,
        [replace(training_set, inputs=inputs) for inputs in FEATURE_SETS.values()],
    )
    holdout_df = split.rows(features_df, VALIDATION, TEST)
    for name, model in zip(FEATURE_SETS, models, strict=True):
        holdout_df = model.predict(holdout_df, f"risk_{name}")
    stack_args = ", ".join(f"'{name}', risk_{name}" for name in FEATURE_SETS)
    predictions_df = holdout_df.selectExpr(
        "*", f"stack({len(models)}, {stack_args}) AS (feature_set, {RISK})"
    )
    return compute_risk_metrics(predictions_df, ["feature_set", "split"], split.target)


def walk_forward(features_df: DataFrame, split: TimeSplit) -> DataFrame:
    """Score each test week with a model trained only on the labels available as of that week.

    A label becomes available one full horizon after its report. The risk is null for weeks whose
    training data does not contain both classes.
    """
    is_trainable = trainable_condition(split.target)
    cutoffs = {
        week: week - timedelta(weeks=policy.PRIMARY_HORIZON)
        for week in split.parts[TEST]
    }
    conditions = (
        f"({is_trainable} AND week_start <= DATE '{day}')" for day in cutoffs.values()
    )
    training_sets = build_training_sets(
        features_df, [(condition, split.target) for condition in conditions]
    )
    trainable_sets = [
        training_set for training_set in training_sets if training_set.has_both_outcomes
    ]
    models = dict(
        zip(
            trainable_sets,
            LogisticModel.fit_all(features_df, trainable_sets),
            strict=True,
        )
    )

    # Partition by week so that each model reads only the reports it scores.
    path = storage.make_unique_path(features_df.sparkSession, "test-weeks")
    test_df = storage.write_parquet(
        split.rows(features_df, TEST), path, partition_by="week_start"
    )
    prediction_dfs = []
    for (week, cutoff), training_set in zip(
        cutoffs.items(), training_sets, strict=True
    ):
        last_training_week = max((w for w in split.weeks if w <= cutoff), default=None)
        week_df = with_columns(
            test_df.filter(f"week_start = DATE '{week}'"),
            training_rows=f"{training_set.rows}L",
            **{RISK: "double(NULL)"},
        ).withColumn("trained_through", F.lit(last_training_week).cast("date"))
        prediction_dfs.append(
            models[training_set].predict(week_df) if training_set in models else week_df
        )
    return reduce(DataFrame.unionByName, prediction_dfs)
