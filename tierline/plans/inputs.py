"""Shared loaders that read and prepare the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tierline.model.features import with_features
from tierline.model.logistic import LogisticModel
from tierline.model.training import RiskModel, score_reports, load_model
from tierline.operators import configs, invoices, records, usage
from tierline.sources import schemas
from tierline.sources.feeds import read_feed
from tierline.sources.tables import read_table


def load_clean_invoice_lines(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Load and clean invoice lines."""
    lines_df = read_table(
        spark, data_dir, schemas.INVOICE_LINES.requiring(*required_columns)
    )
    return invoices.clean_lines(lines_df)


def load_connector_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each company's resolved connector settings."""
    return configs.resolve_settings(
        read_table(spark, data_dir, schemas.CONNECTOR_CONFIGS)
    )


def load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product events that have a company ID and a valid timestamp."""
    return usage.get_valid_events(read_table(spark, data_dir, schemas.PRODUCT_EVENTS))


def load_classified_events(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Load valid product events and classify them by event name."""
    events_df = read_table(
        spark, data_dir, schemas.PRODUCT_EVENTS.requiring(*required_columns)
    )
    return usage.classify(events_df, load_connector_settings(spark, data_dir))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw weekly reports."""
    return read_table(spark, data_dir, schemas.WEEKLY_REPORTS)


def load_reports_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly reports and add all model features."""
    return with_features(reports(spark, data_dir))


def load_stored_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Load the currently deployed risk model."""
    return LogisticModel.from_terms(read_table(spark, data_dir, schemas.MODEL_TERMS))


def resolve_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> RiskModel:
    """Load the saved model or terms table at ``model_path`` if given, else the deployed model."""
    return (
        load_model(spark, model_path)
        if model_path
        else load_stored_model(spark, data_dir)
    )


def load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly reports with rule scores, stored model predictions and credit decisions."""
    return score_reports(reports(spark, data_dir), load_stored_model(spark, data_dir))


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of company display names."""
    return records.build_name_lookup(read_feed(spark, data_dir, schemas.COMPANY_NAMES))


def load_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw text feed of latest scores and score history."""
    return read_feed(spark, data_dir, schemas.SCORE_FEED)


def load_latest_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest scores as typed records."""
    return records.parse_latest_scores(load_score_feed(spark, data_dir))
