"""Data marts and portfolio analytics over weekly reports with credit decisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import policy
from tierline.functions.frames import aggregate, with_columns, create_local_df
from tierline.functions.numeric import (
    double,
    finite_or_null,
    is_finite,
    nan_to_null,
    relative_change,
)
from tierline.operators.configs import SIGNAL_COLUMNS
from tierline.operators.ranking import with_row_number
from tierline.operators.scoring import BLEND_COLUMNS, DECISION_COLUMNS, RISK
from tierline.operators.weeks import (
    COMPANY_WEEK,
    filter_weeks,
    lag_sql,
    week_offset_sql,
)

TOP_COMPANIES = 10
RECENT_WEEKS = 8

# Output columns of the decision tables published to other teams.
LATEST_COLUMNS = (
    *COMPANY_WEEK,
    "mrr",
    "arr",
    *BLEND_COLUMNS,
    "acceptance_rate",
    "session_duration_change_pct",
    "champion_user_rate",
    "frustration_score",
    "top_customer_concentration",
    "mrr_change_pct",
)
SCORECARD_COLUMNS = (
    *DECISION_COLUMNS,
    "composite_risk_score_legacy",
    RISK,
    "output_acceptance_score",
    "engagement_score",
    "retention_score",
    "concentration_score",
    "sentiment_score",
    "arr",
    "mrr",
    "advance_rate_applied",
)
TREND_COLUMNS = ("score_rank", *COMPANY_WEEK, *SCORECARD_COLUMNS)
FINANCE_COLUMNS = (
    "score_rank",
    *COMPANY_WEEK,
    "gross_revenue",
    "net_revenue",
    "mrr",
    "arr",
    "mrr_change_pct",
    "cancellation_amount",
    "cancellation_rate",
    "active_customers",
    "top_customer_concentration",
    *DECISION_COLUMNS,
)
BEHAVIOR_COLUMNS = ("score_rank", *COMPANY_WEEK, *SIGNAL_COLUMNS)

WARNING_SIGNALS = (*SIGNAL_COLUMNS, "frustration_score", "support_ticket_count")


def present(decisions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the output columns, replacing NaN with null. A lower legacy score is healthier."""
    enriched = with_columns(
        decisions, composite_risk_score_legacy="100 - capital_ready_score"
    )
    dtypes = dict(enriched.dtypes)
    return enriched.selectExpr(
        *(
            f"{nan_to_null(name)} AS {name}" if dtypes[name] == "double" else name
            for name in columns
        )
    )


def decision_order() -> list:
    """Return the sort keys for one week's decisions: tier, score descending, then company id."""
    return ["final_tier", F.desc("capital_ready_score"), "company_id"]


def with_score_rank(decisions: DataFrame) -> DataFrame:
    """Add ``score_rank`` to one week's decisions."""
    return with_row_number(decisions, "score_rank", decision_order())


def get_top_company_history(
    decisions: DataFrame, recent_weeks: Sequence[date], top_n: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top companies' decisions in ``recent_weeks``, which must be sorted newest first.

    Company selection and ``score_rank`` are based on the latest week. The few company ids and
    weeks are inlined as literals, so the final scan scores only the rows it returns.
    """
    ranked = (
        filter_weeks(decisions, recent_weeks[:1])
        .orderBy(*decision_order())
        .select("company_id")
    )
    top_ids = [row.company_id for row in ranked.take(top_n)]
    history = filter_weeks(decisions, recent_weeks).filter(
        F.col("company_id").isin(top_ids)
    )
    top_ids_array = F.lit(top_ids).cast("array<string>")
    return history.withColumn(
        "score_rank", F.array_position(top_ids_array, F.col("company_id"))
    )


def with_previous_decision(decisions: DataFrame) -> DataFrame:
    """Add the week, tier and score of the company's previous report, regardless of any gap."""
    return with_columns(
        decisions,
        previous_week=lag_sql("week_start", 1),
        previous_tier=lag_sql("final_tier", 1),
        previous_score=lag_sql("capital_ready_score", 1),
    )


def count_tier_transitions(decisions: DataFrame) -> DataFrame:
    """Count companies per week and tier transition, using reports exactly one week apart."""
    transitions = decisions.selectExpr(
        "week_start",
        f"{week_offset_sql('final_tier', -1)} AS from_tier",
        "final_tier AS to_tier",
        "mrr",
    )
    return aggregate(
        transitions.filter("from_tier IS NOT NULL").groupBy(
            "week_start", "from_tier", "to_tier"
        ),
        companies="count(*)",
        share="count(*) / sum(count(*)) OVER (PARTITION BY week_start, from_tier)",
        total_arr=f"coalesce(12 * sum({finite_or_null('mrr')}), 0D)",
    )


def compute_tier_outcomes(decisions: DataFrame) -> DataFrame:
    """Compute the bad outcome rate per horizon, rule tier and final tier."""
    label_args = ", ".join(
        f"{weeks}, bad_outcome_{weeks}w" for weeks in policy.HORIZONS
    )
    eligible = decisions.filter(
        f"mrr >= {double(policy.MIN_LABELLED_MRR)} AND {is_finite('mrr')}"
    )
    outcomes = eligible.selectExpr(
        "company_id",
        "rule_tier",
        "final_tier",
        RISK,
        f"stack({len(policy.HORIZONS)}, {label_args}) AS (horizon_weeks, is_bad)",
    )
    return aggregate(
        outcomes.filter("is_bad IS NOT NULL").groupBy(
            "horizon_weeks", "rule_tier", "final_tier"
        ),
        reports="count(*)",
        companies="count(DISTINCT company_id)",
        bad_outcomes="count_if(is_bad)",
        bad_rate="count_if(is_bad) / count(*)",
        mean_probability=f"avg({RISK})",
    )


def compute_tier_history(decisions: DataFrame) -> DataFrame:
    """Compute company count, mean score, revenue and advance capacity per week, segment and tier.

    Tiers with no companies are zero-filled.
    """
    metrics = {
        "companies": "count(*)",
        "average_score": "avg(capital_ready_score)",
        "total_mrr": "sum(mrr)",
        "total_arr": "12 * sum(mrr)",
        "advance_capacity": "sum(6 * mrr * final_advance_rate) FILTER (WHERE mrr > 0)",
    }
    tier_stats = aggregate(
        with_columns(decisions, mrr=finite_or_null("mrr")).groupBy(
            "week_start", "company_segment", "final_tier"
        ),
        **metrics,
    )
    segments = aggregate(
        tier_stats.groupBy("week_start", "company_segment"),
        tiers=f"map_from_entries(collect_list(struct(final_tier, struct({', '.join(metrics)}))))",
    )
    tier_numbers = ", ".join(str(tier.number) for tier in policy.TIERS)
    return with_columns(
        segments, final_tier=f"explode(array({tier_numbers}))"
    ).selectExpr(
        "week_start",
        "company_segment",
        "final_tier",
        *(f"coalesce(tiers[final_tier].{name}, 0) AS {name}" for name in metrics),
    )


def compute_warning_correlations(reports: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each behaviour signal with MRR change at each horizon."""
    revenue = with_columns(reports, mrr=f"nullif({finite_or_null('mrr')}, 0)")
    changes = with_columns(
        revenue,
        **{
            f"change_{h}w": relative_change(week_offset_sql("mrr", h), "mrr")
            for h in policy.HORIZONS
        },
    )
    horizon_args = ", ".join(f"{weeks}, change_{weeks}w" for weeks in policy.HORIZONS)
    signal_args = ", ".join(f"'{name}', double({name})" for name in WARNING_SIGNALS)
    pairs = (
        changes.selectExpr(
            *WARNING_SIGNALS,
            f"stack({len(policy.HORIZONS)}, {horizon_args}) AS (horizon_weeks, change)",
        )
        .filter("change IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(WARNING_SIGNALS)}, {signal_args}) AS (signal, value)"
        )
        .filter(is_finite("value"))
        .select("signal", "horizon_weeks", "value", "change")
    )
    # Null placeholder rows keep every signal and horizon in the result, even without data.
    placeholders = create_local_df(
        reports.sparkSession,
        [
            (name, weeks, None, None)
            for name in WARNING_SIGNALS
            for weeks in policy.HORIZONS
        ],
        "signal string, horizon_weeks int, value double, change double",
    )
    has_variance = "min(value) < max(value) AND min(change) < max(change)"
    pearson = (
        "try_divide(covar_pop(value, change), stddev_pop(value) * stddev_pop(change))"
    )
    return aggregate(
        pairs.unionByName(placeholders).groupBy("signal", "horizon_weeks"),
        pairs="count(value)",
        correlation=f"if({has_variance}, {pearson}, NULL)",
    )
