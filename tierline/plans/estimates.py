"""Single-pass approximate queries with known error bounds and small, mergeable state."""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.model import evaluation
from tierline.model.features import NUMERIC_FEATURES, trainable_condition
from tierline.model.split import TRAIN, TimeSplit
from tierline.operators import sketches
from tierline.plans import inputs


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and trailing four-week active users per company.

    The sketches are written to ``user_sketches.parquet`` so that
    ``sketches.estimate_users_between`` can reuse them for any other range of weeks.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "user-sketches")
    sketches_df = sketches.build_user_sketches(
        inputs.load_valid_events(spark, data_dir)
    )
    stored_sketches_df = storage.write_parquet(
        sketches_df, f"{output_dir}/user_sketches.parquet"
    )
    return sketches.estimate_trailing_users(stored_sketches_df)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices per company, per week and for the portfolio."""
    return sketches.estimate_customer_reach(
        inputs.load_clean_invoice_lines(spark, data_dir)
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature medians and tail quantiles on the training split (0.01% rank error)."""
    features_df = inputs.load_reports_with_features(spark, data_dir)
    train_df = TimeSplit.of(features_df).rows(features_df, TRAIN)
    return sketches.estimate_feature_quantiles(train_df, NUMERIC_FEATURES)


def approx_risk_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored model's ROC AUC per segment over all trainable reports."""
    trainable_df = inputs.load_reports_with_features(spark, data_dir).filter(
        trainable_condition()
    )
    predictions_df = inputs.load_stored_model(spark, data_dir).predict(trainable_df)
    return evaluation.estimate_auc(predictions_df, "company_segment")
