"""Readers for behavioural connector inputs in each supported file format."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.frames import with_columns
from tierline.sources.event_files import read_event_files
from tierline.sources.schemas import CONNECTOR_CONFIGS, PRODUCT_EVENTS, VENDOR_EXPORTS
from tierline.sources.tables import has_suffix, read_path


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    """Read configs from a ``.parquet`` table, a JSON file or a directory of JSON files.

    For JSON, a missing ``config_id`` defaults to the file's modification time. Malformed documents
    fail the read, since their companies would otherwise be scored on the default event names.
    """
    if has_suffix(path, ".parquet"):
        return read_path(spark, path, CONNECTOR_CONFIGS)
    documents = spark.read.schema(CONNECTOR_CONFIGS.ddl).json(
        path,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    return with_columns(
        documents,
        config_id="coalesce(config_id, unix_millis(_metadata.file_modification_time))",
    )


def read_events(spark: SparkSession, path: str, settings: DataFrame) -> DataFrame:
    """Read raw events from a ``.parquet`` table, a CSV file or a directory of CSV files."""
    if has_suffix(path, ".parquet"):
        return read_path(spark, path, PRODUCT_EVENTS)
    return read_event_files(spark, path, settings)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read vendor exports from a ``.parquet`` table, or from plain or gzipped JSON Lines files.

    Files must be partitioned as ``vendor=<vendor>/company_id=<id>/``, since the records contain
    neither field.
    """
    if has_suffix(path, ".parquet"):
        return read_path(spark, path, VENDOR_EXPORTS)
    lines = spark.read.schema("value string, vendor string, company_id string").text(
        path
    )
    return lines.selectExpr("company_id", "vendor", "value AS payload")
