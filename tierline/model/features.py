"""Feature definitions and training eligibility rules for the risk model."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierline import policy
from tierline.functions.frames import with_columns
from tierline.functions.numeric import double
from tierline.operators.features import SEGMENT
from tierline.operators.scoring import with_rule_scores

FINANCIAL_FEATURES = (
    "mrr",
    "arr",
    "mrr_change_pct",
    "gross_revenue",
    "net_revenue",
    "cancellation_amount",
    "cancellation_rate",
    "top_customer_concentration",
    "active_customers",
    "active_customer_change_pct",
    "invoice_count",
)
BEHAVIORAL_FEATURES = (
    "acceptance_rate",
    "regeneration_rate",
    "session_count",
    "active_users",
    "events_per_session",
    "session_duration_change_pct",
    "champion_user_rate",
    "frustration_score",
    "support_ticket_count",
)
SCORE_FEATURES = (*policy.RULE_SCORE_WEIGHTS, "capital_ready_rule_score")
NUMERIC_FEATURES = (*FINANCIAL_FEATURES, *BEHAVIORAL_FEATURES, *SCORE_FEATURES)
FEATURE_GROUPS = {
    "financial": FINANCIAL_FEATURES,
    "behavioral": BEHAVIORAL_FEATURES,
    "rule_scores": SCORE_FEATURES,
    "categorical": ("company_segment",),
}

TARGETS = {weeks: f"bad_outcome_{weeks}w" for weeks in policy.HORIZONS}
PRIMARY_TARGET = TARGETS[policy.PRIMARY_HORIZON]

# MRR is finite and at least the minimum. Written as two comparisons to allow predicate pushdown.
HAS_REVENUE = f"(mrr >= {double(policy.MIN_LABELLED_MRR)} AND mrr < double('Infinity'))"


class Inputs(NamedTuple):
    """A model's input columns."""

    numeric: Sequence[str]
    segment: bool


ALL_INPUTS = Inputs(NUMERIC_FEATURES, segment=True)


def with_features(reports_df: DataFrame) -> DataFrame:
    """Add the segment, plus derived features and rule scores based on the metrics as reported."""
    return with_columns(
        with_rule_scores(reports_df),
        arr="12 * mrr",
        regeneration_rate="1 - acceptance_rate",
        company_segment=SEGMENT,
    )


def trainable_condition(target: str = PRIMARY_TARGET) -> str:
    """Return the SQL predicate for trainable reports. The primary target must also be non-null."""
    return f"({target} IS NOT NULL AND {PRIMARY_TARGET} IS NOT NULL AND {HAS_REVENUE})"
