"""Clean raw invoice lines and report on rejected lines."""

from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import from_cents
from tierline.functions.times import is_valid_time, truncate_to_week, to_time

KEPT = "kept"

# Placeholder for null invoice numbers; all such lines are grouped into one invoice.
MISSING_INVOICE_NO = "nan"

# Rejection rules in priority order; only the first match is reported.
REJECT_REASONS = {
    "missing_customer": "customer_id IS NULL",
    "missing_date": "invoice_date IS NULL",
    "missing_price": "unit_price IS NULL",
    "missing_quantity": "quantity IS NULL",
    "price_not_positive": "unit_price <= 0",
    "bad_date": f"NOT {is_valid_time('invoice_date')}",
}

_LINE_CENTS = "(quantity * CAST(unit_price * 100 AS decimal(12, 0)))"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer, quantity, positive price and valid timestamp, and add amounts.

    A line is a cancellation if its quantity is negative or its invoice number starts with "C".
    Lines are not deduplicated. Amounts are decimal cents, so sums are exact and order-independent.
    """
    valid_lines = lines.filter(
        "customer_id IS NOT NULL AND quantity IS NOT NULL AND unit_price > 0"
        f" AND {is_valid_time('invoice_date')}"
    )
    invoice_no = f"coalesce(invoice_no, '{MISSING_INVOICE_NO}')"
    priced_lines = with_columns(
        valid_lines,
        invoice_no=invoice_no,
        invoice_date=to_time("invoice_date"),
        week_start=truncate_to_week("invoice_date"),
        net_cents=_LINE_CENTS,
        is_cancellation=f"quantity < 0 OR startswith({invoice_no}, 'C')",
    )
    return with_columns(
        priced_lines,
        gross_cents="greatest(net_cents, 0)",
        cancellation_count="if(is_cancellation, 1L, 0L)",
        units_sold="bigint(quantity)",
        cancelled_cents="if(is_cancellation, abs(net_cents), 0)",
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add a validation ``outcome`` to each raw line: "kept" or its rejection reason."""
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_REASONS.items()
    )
    return with_columns(lines, outcome=f"CASE {branches} ELSE '{KEPT}' END")


def build_outcome_report(lines_with_outcome: DataFrame) -> DataFrame:
    """Compute line count, share of company lines and absolute amount per company and outcome."""
    return aggregate(
        lines_with_outcome.groupBy("company_id", "outcome"),
        line_count="count(*)",
        line_share="count(*) / sum(count(*)) OVER (PARTITION BY company_id)",
        absolute_amount=from_cents(f"coalesce(sum(abs({_LINE_CENTS})), 0)"),
    )
