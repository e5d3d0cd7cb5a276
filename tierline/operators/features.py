"""Build one feature row per connected company and week from billing, usage and support data."""

from pyspark.sql import DataFrame

from tierline.functions import cells
from tierline.functions.frames import aggregate, with_columns
from tierline.operators.configs import SIGNAL_COLUMNS
from tierline.operators.revenue import FINANCIAL_COLUMNS
from tierline.operators.weeks import COMPANY_WEEK

UNKNOWN_SEGMENT = "unknown"
SEGMENT = f"coalesce(company_segment, '{UNKNOWN_SEGMENT}')"

USAGE_COLUMNS = (*SIGNAL_COLUMNS, "regeneration_rate")
FEATURE_COLUMNS = (
    "company_segment",
    *FINANCIAL_COLUMNS,
    *USAGE_COLUMNS,
    "frustration_score",
    "support_ticket_count",
)


def get_company_segments(display_names: DataFrame) -> DataFrame:
    """Return each company's segment from its last row in the display-name file."""
    trimmed_df = with_columns(display_names, company_id=cells.trimmed("company_id"))
    return aggregate(
        trimmed_df.groupBy("company_id"),
        company_segment="max_by(company_segment, row_no)",
    )


def join_weekly_features(
    financials: DataFrame, signals: DataFrame, tickets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Left-join usage, support and segment data onto the weekly financials.

    Usage stays null for weeks without events to distinguish missing data from zero usage. All four
    inputs are already unique on their join keys, so none of the joins can be skewed.
    """
    join_keys = list(COMPANY_WEEK)
    joined = (
        financials.join(segments, "company_id", "left")
        .join(signals.selectExpr(*join_keys, *USAGE_COLUMNS), join_keys, "left")
        .join(tickets, join_keys, "left")
    )
    return with_columns(
        joined,
        company_segment=SEGMENT,
        support_ticket_count="coalesce(support_ticket_count, 0)",
    )
