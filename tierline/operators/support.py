"""Weekly support ticket signals."""

from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate
from tierline.functions.times import truncate_to_week
from tierline.operators.weeks import COMPANY_WEEK


def aggregate_weekly_tickets(tickets_df: DataFrame) -> DataFrame:
    """Count tickets opened per company and week, and average their non-null frustration scores.

    Tickets delivered more than once are deduplicated.
    """
    valid_df = tickets_df.filter("company_id IS NOT NULL AND opened_at IS NOT NULL")
    deduplicated_df = valid_df.selectExpr(
        "ticket_id",
        "company_id",
        f"{truncate_to_week('opened_at')} AS week_start",
        "frustration",
    ).distinct()
    return aggregate(
        deduplicated_df.groupBy(*COMPANY_WEEK),
        support_ticket_count="count(*)",
        frustration_score="avg(frustration)",
    )
