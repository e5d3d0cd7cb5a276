"""Forward-looking metrics and deterioration labels per company and week.

The input is a gap-free weekly table with trends, so ``h`` rows ahead is ``h`` weeks ahead. All
horizons share one window spec, which reuses the shuffle and sort from the trend computation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline import policy
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import (
    to_cents,
    clip,
    double,
    relative_change,
    weighted_sum,
)
from tierline.operators.revenue import REVENUE_LEVEL
from tierline.operators.weeks import COMPANY_WEEK, COMPANY_WINDOW, lead_sql

FORWARD_MEASURES = (
    "mrr_change_next",
    "active_customer_change_next",
    "future_cancel_ratio",
    "label_available",
)


def _resolve_horizons(horizons: Sequence[int]) -> list[int]:
    if min(horizons, default=1) < 1:
        raise ValueError("a horizon must be at least one week")
    return sorted({*horizons, policy.PRIMARY_HORIZON})


def label_columns(horizons: Sequence[int] = policy.HORIZONS) -> list[str]:
    """Return the names of the outcome columns and the trainable flag added by ``with_labels``."""
    return [
        *(f"bad_outcome_{weeks}w" for weeks in _resolve_horizons(horizons)),
        "is_trainable_8w",
    ]


def _forward_change_sql(expr: str, weeks: int) -> str:
    """Build forward relative change SQL; null if either end is 0, so inactivity isn't a decline."""
    return relative_change(f"nullif({lead_sql(expr, weeks)}, 0)", expr)


def _forward_measures(weeks: int) -> dict[str, str]:
    forward_window = (
        f"OVER ({COMPANY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {weeks} FOLLOWING)"
    )
    cancelled_cents = f"sum({to_cents('cancellation_amount')}) {forward_window}"
    gross_cents = f"sum({to_cents('gross_revenue')}) {forward_window}"
    return {
        "mrr_change_next": _forward_change_sql(REVENUE_LEVEL, weeks),
        "active_customer_change_next": _forward_change_sql("active_customers", weeks),
        "future_cancel_ratio": f"try_divide({cancelled_cents}, {gross_cents})",
        "label_available": f"{lead_sql('week_start', weeks)} IS NOT NULL",
    }


def _trigger_conditions(suffix: str = "") -> dict[str, str]:
    """Return the three deterioration predicates. A null metric makes only its own one false."""
    conditions = {
        "revenue_falls": f"mrr_change_next{suffix} <= {double(policy.REVENUE_DECLINE_THRESHOLD)}",
        "customer_falls": f"active_customer_change_next{suffix} < {double(policy.CUSTOMER_DECLINE_THRESHOLD)}",
        "heavy_cancellations": (
            f"future_cancel_ratio{suffix} >= {double(policy.CANCELLATION_RATE_THRESHOLD)}"
        ),
    }
    return {
        name: f"coalesce({condition}, false)" for name, condition in conditions.items()
    }


def _any_trigger_condition(suffix: str = "") -> str:
    return "(" + " OR ".join(_trigger_conditions(suffix).values()) + ")"


def _eligibility_condition(min_mrr: float, suffix: str = "") -> str:
    return f"(label_available{suffix} AND mrr >= {double(min_mrr)})"


def with_labels(
    weekly_df: DataFrame,
    horizons: Sequence[int] = policy.HORIZONS,
    min_mrr: float = policy.MIN_LABELLED_MRR,
) -> DataFrame:
    """Add forward metrics and a binary ``bad_outcome`` per horizon, plus ``is_trainable_8w``.

    A row is labelled 0 if its horizon extends past the last week or its MRR is below ``min_mrr``.
    The primary horizon is always included because it determines which rows are trainable.
    """
    suffixes = {weeks: f"_{weeks}w" for weeks in _resolve_horizons(horizons)}
    metrics = {
        name + suffix: expr
        for weeks, suffix in suffixes.items()
        for name, expr in _forward_measures(weeks).items()
    }
    outcomes = {
        f"bad_outcome{suffix}": f"int({_eligibility_condition(min_mrr, suffix)} AND {_any_trigger_condition(suffix)})"
        for suffix in suffixes.values()
    }
    is_trainable = _eligibility_condition(min_mrr, suffixes[policy.PRIMARY_HORIZON])
    return with_columns(
        with_columns(weekly_df, **metrics), **outcomes, is_trainable_8w=is_trainable
    )


def compute_forward_changes(weekly_df: DataFrame) -> DataFrame:
    """Return forward metrics and current and future MRR per company, week and horizon."""

    def build_horizon_struct(weeks: int) -> str:
        fields = {
            "horizon_weeks": str(weeks),
            **_forward_measures(weeks),
            "mrr_at_horizon": lead_sql("mrr", weeks),
        }
        return (
            "struct("
            + ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
            + ")"
        )

    horizon_structs = ", ".join(
        build_horizon_struct(weeks) for weeks in policy.HORIZONS
    )
    horizons_df = with_columns(weekly_df, outlooks=f"array({horizon_structs})")
    return horizons_df.selectExpr(*COMPANY_WEEK, "mrr", "inline(outlooks)")


def count_triggers(weekly_df: DataFrame) -> DataFrame:
    """Count label-eligible companies and their deterioration triggers per week and horizon."""
    eligible_df = compute_forward_changes(weekly_df).filter(
        _eligibility_condition(policy.MIN_LABELLED_MRR)
    )
    return aggregate(
        eligible_df.groupBy("week_start", "horizon_weeks"),
        eligible="count(*)",
        **{
            name: f"count_if({condition})"
            for name, condition in _trigger_conditions().items()
        },
        bad_outcomes=f"count_if({_any_trigger_condition()})",
        positive_rate=f"count_if({_any_trigger_condition()}) / count(*)",
        silent_not_bad=f"count_if(mrr_at_horizon = 0 AND NOT {_any_trigger_condition()})",
    )


def with_financial_stress(features_df: DataFrame) -> DataFrame:
    """Add scores for current financial stress and future revenue decline, clipped to [0, 1]."""
    future_decline = (
        f"-coalesce({_forward_change_sql(REVENUE_LEVEL, policy.PRIMARY_HORIZON)}, 0D)"
    )
    excess_decline = f"({future_decline} - {double(policy.PRESSURE_DECLINE_START)})"
    return with_columns(
        with_columns(features_df, mrr_fall="greatest(0D - mrr_change_pct, 0D)"),
        current_pressure=clip(weighted_sum(policy.PRESSURE_WEIGHTS), 0, 1),
        future_pressure=clip(
            f"{excess_decline} / {double(policy.PRESSURE_DECLINE_RANGE)}", 0, 1
        ),
    ).drop("mrr_fall")


def profile_dataset(labelled_df: DataFrame) -> DataFrame:
    """Return a one-row profile of dataset size, week range, trainable rows and positive rate."""
    return aggregate(
        labelled_df,
        row_count="count(*)",
        companies="count(DISTINCT company_id)",
        week_min="min(week_start)",
        week_max="max(week_start)",
        trainable_rows_8w="count_if(is_trainable_8w)",
        positive_rate_8w="avg(if(is_trainable_8w, bad_outcome_8w, NULL))",
    )
