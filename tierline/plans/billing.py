"""Queries over invoice lines: cleaning, weekly revenue, labels and proxy companies."""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.functions.frames import create_local_df
from tierline.functions.numeric import from_cents
from tierline.operators import invoices, labels, proxies, revenue
from tierline.operators.weeks import COMPANY_WEEK
from tierline.plans import inputs
from tierline.sources import schemas
from tierline.sources.tables import read_table


def load_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid invoice lines into sums and counts per company and week."""
    return revenue.compute_weekly_totals(
        revenue.compute_subtotals(inputs.load_clean_invoice_lines(spark, data_dir))
    )


def _load_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.compute_revenue_history(
        inputs.load_clean_invoice_lines(spark, data_dir)
    )


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid invoice lines with their week, revenue and cancellation flag."""
    return inputs.load_clean_invoice_lines(spark, data_dir).selectExpr(
        "company_id",
        "invoice_no",
        "string(customer_id) AS customer_id",
        "invoice_date",
        "week_start",
        "quantity",
        "double(unit_price) AS unit_price",
        f"{from_cents('net_cents')} AS line_revenue",
        "is_cancellation",
        f"{from_cents('gross_cents')} AS gross_line_revenue",
        f"{from_cents('cancelled_cents')} AS cancellation_line_amount",
    )


def invoice_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count valid and rejected invoice lines per company, broken down by rejection reason.

    Rejected lines are written unchanged, with their ``reason``, to ``quarantine``.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "invoice-rejects")
    outcomes_df = invoices.with_outcome(
        read_table(spark, data_dir, schemas.INVOICE_LINES)
    )
    rejected_df = outcomes_df.filter(f"outcome != '{invoices.KEPT}'").withColumnRenamed(
        "outcome", "reason"
    )
    storage.write_parquet(rejected_df, f"{output_dir}/quarantine")
    return invoices.build_outcome_report(outcomes_df)


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cancellations, invoices, customers and units per company-week with sales."""
    return load_weekly_totals(spark, data_dir).selectExpr(
        *COMPANY_WEEK, *revenue.SALES_COLUMNS
    )


def weekly_top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top customer's share of each company's weekly revenue."""
    return revenue.get_top_customers(inputs.load_clean_invoice_lines(spark, data_dir))


def dense_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals, concentration and cancellation rate, zero-filling missing weeks."""
    return revenue.with_ratios(
        revenue.fill_missing_weeks(load_weekly_totals(spark, data_dir))
    )


def recurring_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR, ARR and four-week changes in revenue and active customers."""
    return _load_revenue_history(spark, data_dir).selectExpr(
        *COMPANY_WEEK, "gross_revenue", "active_customers", *revenue.TREND_COLUMNS
    )


def pressure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current financial stress and subsequent revenue decline for each company-week."""
    features_df = revenue.compute_financial_features(
        load_weekly_totals(spark, data_dir)
    )
    return labels.with_financial_stress(features_df).selectExpr(
        *COMPANY_WEEK, "current_pressure", "future_pressure"
    )


def forward_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue change, customer change and cancellation ratio 4, 8 and 12 weeks ahead."""
    return labels.compute_forward_changes(
        _load_revenue_history(spark, data_dir)
    ).selectExpr(*COMPANY_WEEK, "horizon_weeks", *labels.FORWARD_MEASURES)


def deterioration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label deterioration at 4-, 8- and 12-week horizons and flag trainable rows."""
    return labels.with_labels(_load_revenue_history(spark, data_dir)).selectExpr(
        *COMPANY_WEEK, "mrr", *labels.label_columns()
    )


def label_horizon_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad outcome rate and counts by trigger for each week and horizon."""
    return labels.count_triggers(_load_revenue_history(spark, data_dir))


def dataset_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One row on the training table's size, span and labels; also written as ``metadata.json``."""
    output_dir = output_dir or storage.make_unique_path(spark, "dataset-metadata")
    profile_df = labels.profile_dataset(deterioration_labels(spark, data_dir))
    row = profile_df.first()
    storage.write_json(spark, f"{output_dir}/metadata.json", row.asDict())
    return create_local_df(spark, [row], profile_df.schema.toDDL())


def assign_customers_greedy(
    spark: SparkSession,
    data_dir: str,
    company_count: int = proxies.DEFAULT_COMPANY_COUNT,
) -> DataFrame:
    """Greedily assign customers, largest first, to the proxy company with the lowest revenue."""
    assignments_df = proxies.place_customers(
        inputs.load_clean_invoice_lines(spark, data_dir), company_count
    )
    return assignments_df.drop("cents")


def balance_customer_buckets(
    spark: SparkSession,
    data_dir: str,
    company_count: int = proxies.DEFAULT_COMPANY_COUNT,
) -> DataFrame:
    """Bucket customers into proxy companies of nearly equal revenue.

    Use this when there are too many customers for sequential greedy assignment.
    """
    assignments_df = proxies.deal_customers(
        inputs.load_clean_invoice_lines(spark, data_dir), company_count
    )
    return proxies.with_company_load(assignments_df).select(
        "customer_id", "gross_revenue", "proxy_company_id", "company_load"
    )
