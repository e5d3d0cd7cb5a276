"""Jobs that build a labelled weekly training table from raw data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline import policy, storage
from tierline.functions.frames import with_columns
from tierline.functions.times import normalize_time_text
from tierline.model.features import PRIMARY_TARGET
from tierline.operators import (
    features,
    invoices,
    labels,
    proxies,
    revenue,
    scoring,
    usage,
)
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import behavior, billing
from tierline.sources import schemas
from tierline.sources.csv_files import read_written_csv, write_csv
from tierline.sources.tables import read_path, table_path

logger = logging.getLogger(__name__)

WEEKLY_DATASET = "weekly_dataset.parquet"
PROXY_DATASET = "proxy_dataset.csv"
METADATA = "metadata.json"

ASSIGNMENT_METHODS = {
    "dealt": proxies.deal_customers,
    "greedy": proxies.place_customers,
}

_FINANCIAL_SCORES = ("mrr_trend_score", "concentration_score")


def _write_metadata(
    dataset: DataFrame, source: str, output_dir: str, name: str, **details: object
) -> None:
    metadata = {
        "input": source,
        "output": f"{output_dir}/{name}",
        "primary_label": PRIMARY_TARGET,
        **details,
        **labels.profile_dataset(dataset).first().asDict(),
    }
    storage.write_json(dataset.sparkSession, f"{output_dir}/{METADATA}", metadata)
    logger.info("built a weekly table: %s", metadata)


def build_weekly_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = policy.HORIZONS,
    min_mrr: float = policy.MIN_LABELLED_MRR,
) -> DataFrame:
    """Build the scored, labelled table and its metadata from invoice lines, events and tickets.

    In addition to the returned columns, the written table includes the forward-looking changes used
    to derive the labels, and lineage columns for the feature sources and scoring policy version.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "weekly-dataset")
    # Add labels first, while the rows are still partitioned by company from computing the trends.
    financials = revenue.compute_financial_features(
        billing.load_weekly_totals(spark, data_dir)
    )
    labelled = labels.with_labels(financials, horizons, min_mrr)
    scored = with_columns(
        scoring.with_rule_scores(
            behavior.with_usage_and_support(spark, data_dir, labelled)
        ),
        financial_feature_source="'invoice_lines_v1'",
        behavioral_feature_source=f"'{usage.FEATURE_SOURCE}'",
        score_version=f"'{scoring.SCORE_VERSION}'",
    )
    # Sorting lets readers skip weeks using Parquet statistics, without a shuffle to partition.
    sorted_by_week = scored.sortWithinPartitions("week_start")
    dataset = storage.write_parquet(sorted_by_week, f"{output_dir}/{WEEKLY_DATASET}")
    _write_metadata(dataset, data_dir, output_dir, WEEKLY_DATASET, min_mrr=min_mrr)
    columns = (*COMPANY_WEEK, *features.FEATURE_COLUMNS, *scoring.RULE_COLUMNS)
    return dataset.selectExpr(*columns, *labels.label_columns(horizons))


def build_ledger_dataset(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    company_count: int = proxies.DEFAULT_COMPANY_COUNT,
    method: str = "dealt",
    horizons: Sequence[int] = policy.HORIZONS,
    min_mrr: float = policy.MIN_LABELLED_MRR,
    time_format: str | None = None,
) -> DataFrame:
    """Group a ledger's customers into proxy companies and build their labelled weekly table.

    Writes the table as CSV, its metadata, and the customer-to-company mapping. The written table
    includes label availability flags, so a model can be trained on its financial features.
    """
    proxies.validate_company_count(company_count)
    raw = read_path(spark, ledger_path, schemas.LEDGER)
    normalized = with_columns(
        raw, invoice_date=normalize_time_text("invoice_date", time_format)
    )
    lines = storage.checkpoint(
        revenue.preaggregate_lines(invoices.clean_lines(normalized))
    )
    assignment = storage.write_parquet(
        ASSIGNMENT_METHODS[method](lines, company_count),
        f"{output_dir}/assignment.parquet",
    )
    totals = revenue.compute_weekly_totals(
        revenue.compute_subtotals(proxies.assign_lines_to_proxies(lines, assignment))
    )
    labelled = labels.with_labels(
        revenue.compute_financial_features(totals), horizons, min_mrr
    )
    label_columns = labels.label_columns(horizons)
    columns = (
        *COMPANY_WEEK,
        *revenue.FINANCIAL_COLUMNS,
        *_FINANCIAL_SCORES,
        *label_columns,
    )
    weekly = scoring.with_band_scores(labelled, *_FINANCIAL_SCORES).selectExpr(
        *columns,
        *(name for name in labelled.columns if name.startswith("label_available")),
    )
    write_csv(weekly, f"{output_dir}/{PROXY_DATASET}")
    dataset = read_written_csv(spark, f"{output_dir}/{PROXY_DATASET}", weekly.schema)
    (valid_count,) = lines.selectExpr("coalesce(sum(line_count), 0)").first()
    counts = {"kept_lines": valid_count, "skipped_lines": raw.count() - valid_count}
    _write_metadata(
        dataset, ledger_path, output_dir, PROXY_DATASET, min_mrr=min_mrr, **counts
    )
    return dataset.selectExpr(*columns)


def _build_from_data_dir(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    company_count: int,
    method: str,
) -> DataFrame:
    output_dir = output_dir or storage.make_unique_path(spark, "proxy-dataset")
    ledger_path = table_path(data_dir, schemas.LEDGER)
    return build_ledger_dataset(spark, ledger_path, output_dir, company_count, method)


def build_dealt_proxy_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company_count: int = proxies.DEFAULT_COMPANY_COUNT,
) -> DataFrame:
    """Run ``build_ledger_dataset`` on the invoice lines in ``data_dir``, ignoring company IDs."""
    return _build_from_data_dir(spark, data_dir, output_dir, company_count, "dealt")


def build_proxy_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company_count: int = proxies.DEFAULT_COMPANY_COUNT,
) -> DataFrame:
    """Build the proxy dataset from the invoice lines in ``data_dir`` using greedy assignment.

    Balances better than ``build_dealt_proxy_dataset``, and handles up to about 10 million customers.
    """
    return _build_from_data_dir(spark, data_dir, output_dir, company_count, "greedy")
