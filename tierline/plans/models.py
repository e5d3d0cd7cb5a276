"""Queries that prepare, train and evaluate risk models on weekly reports."""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.model import drift, evaluation, experiments, training
from tierline.model.boosted import BoostedModel
from tierline.model.features import PRIMARY_TARGET, trainable_condition
from tierline.model.logistic import LogisticModel
from tierline.model.preprocessing import Preprocessing, compute_feature_scales
from tierline.model.split import TRAIN, TimeSplit
from tierline.operators.scoring import RISK
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import inputs


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the train, validation and test splits: size, bad outcome rate and weeks."""
    reports_df = inputs.reports(spark, data_dir)
    return TimeSplit.of(reports_df).describe(reports_df)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, mean and scale of each numeric feature on the training split."""
    features_df = inputs.load_reports_with_features(spark, data_dir)
    return compute_feature_scales(TimeSplit.of(features_df).rows(features_df, TRAIN))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, standardise and one-hot encode all reports, fitting on the training split."""
    features_df = inputs.load_reports_with_features(spark, data_dir)
    split = TimeSplit.of(features_df)
    (preprocessing,) = Preprocessing.fit_all(
        features_df, [split.training_set(features_df)]
    )
    encoded_df = preprocessing.with_segment_vector(
        split.label(features_df), "segment_vector"
    )
    return encoded_df.selectExpr(
        *COMPANY_WEEK,
        "split",
        *(
            f"{preprocessing.standardised(name)} AS {name}"
            for name in preprocessing.scales
        ),
        "segment_vector",
    )


def fit_model_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic model and return it as a terms table that can replace the stored model.

    The table is written to ``fitted_terms.parquet``; deploying it is a separate step.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "model-terms")
    features_df = inputs.load_reports_with_features(spark, data_dir)
    model = training.train(features_df, TimeSplit.of(features_df), LogisticModel.kind)
    terms_df = model.to_terms(spark).coalesce(1)
    return storage.write_parquet(terms_df, f"{output_dir}/fitted_terms.parquet")


def _train_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    output_dir = output_dir or storage.make_unique_path(spark, f"{kind}-model")
    features_df = inputs.load_reports_with_features(spark, data_dir)
    split = TimeSplit.of(features_df)
    model = training.train(features_df, split, kind)
    training.save_model(spark, model, f"{output_dir}/model")
    predictions_df = model.predict(split.label(features_df))
    return predictions_df.selectExpr(*COMPANY_WEEK, "split", PRIMARY_TARGET, RISK)


def logistic_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic model on the training split, save it and predict each report's 8-week risk."""
    return _train_and_predict(spark, data_dir, output_dir, LogisticModel.kind)


def boosted_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees on the training split, save them and predict each report's 8-week risk."""
    return _train_and_predict(spark, data_dir, output_dir, BoostedModel.kind)


def _predict_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = inputs.load_reports_with_features(spark, data_dir)
    return inputs.load_stored_model(spark, data_dir).predict(
        TimeSplit.of(features_df).rows(features_df)
    )


def risk_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's exact ROC AUC, average precision and Brier score per split."""
    return evaluation.compute_risk_metrics(_predict_splits(spark, data_dir))


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's predicted risk with observed outcomes by split and decile."""
    return evaluation.compute_calibration(_predict_splits(spark, data_dir))


def rule_score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly AUC of the rule score and its five signals for predicting bad outcomes."""
    trainable_df = inputs.load_reports_with_features(spark, data_dir).filter(
        trainable_condition()
    )
    return evaluation.compute_rule_score_auc(trainable_df)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining, predicting each test week from outcomes known at that time."""
    features_df = inputs.load_reports_with_features(spark, data_dir)
    return experiments.walk_forward(features_df, TimeSplit.of(features_df)).selectExpr(
        *COMPANY_WEEK, PRIMARY_TARGET, "training_rows", "trained_through", RISK
    )


def behavior_signal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the predictive lift of behavioural features over a financial-only baseline."""
    features_df = inputs.load_reports_with_features(spark, data_dir)
    return experiments.compare_feature_sets(features_df, TimeSplit.of(features_df))


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift of each risk model feature relative to the training split."""
    features_df = inputs.load_reports_with_features(spark, data_dir)
    return drift.compute_weekly_drift(
        features_df, TimeSplit.of(features_df).condition(TRAIN)
    )
