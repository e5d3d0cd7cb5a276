"""Credit decisions from a rule-based score blended with model risk. No step requires a shuffle."""

from pyspark.sql import DataFrame

from tierline import policy
from tierline.functions import credit
from tierline.functions.frames import with_columns
from tierline.functions.numeric import round_score, weighted_sum

RISK = "ml_bad_outcome_probability_8w"
SCORE_VERSION = "tierline-hybrid-v1"

RULE_COLUMNS = (
    "output_acceptance_score",
    "engagement_score",
    "sentiment_score",
    "champion_user_score",
    "mrr_trend_score",
    "retention_score",
    "concentration_score",
    "capital_ready_rule_score",
    "rule_tier",
    "credit_action",
    "advance_rate_applied",
)
DECISION_COLUMNS = (
    "capital_ready_score",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
)
BLEND_COLUMNS = ("capital_ready_rule_score", RISK, "ml_health_score", *DECISION_COLUMNS)


def with_band_scores(features: DataFrame, *score_names: str) -> DataFrame:
    """Add the named signal scores by mapping each one's input metric to its policy band."""
    return with_columns(
        features,
        **{name: credit.band_points(policy.BANDS[name]) for name in score_names},
    )


def with_rule_scores(features: DataFrame) -> DataFrame:
    """Add all signal scores, the weighted rule score, and its tier, action and advance rate."""
    scored = with_band_scores(features, *policy.BANDS)
    scored = with_columns(
        scored, retention_score=weighted_sum(policy.RETENTION_WEIGHTS)
    )
    scored = with_columns(
        scored,
        capital_ready_rule_score=round_score(weighted_sum(policy.RULE_SCORE_WEIGHTS)),
    )
    return with_columns(
        with_columns(
            scored, rule_tier=credit.score_to_tier("capital_ready_rule_score")
        ),
        credit_action=credit.tier_to_action("rule_tier"),
        advance_rate_applied=credit.tier_to_advance_rate("rule_tier"),
    )


def _blended_score_sql(rule_weight_pct: float) -> str:
    if not 0 <= rule_weight_pct <= 100:
        raise ValueError(
            f"the rules' weight must be from 0 to 100 percent, not {rule_weight_pct}"
        )
    weights = {
        "capital_ready_rule_score": rule_weight_pct / 100,
        "ml_health_score": (100 - rule_weight_pct) / 100,
    }
    return round_score(weighted_sum(weights))


def blended_tier_sql(rule_weight_pct: float) -> str:
    """Return a SQL expression for a decision row's tier under the given rule weight."""
    return credit.score_to_tier(_blended_score_sql(rule_weight_pct))


def with_decision(
    scored: DataFrame, rule_weight_pct: float = policy.RULE_WEIGHT_PCT
) -> DataFrame:
    """Blend the rule score with model risk into the final score, tier, action and advance rate.

    The tier uses the displayed score, rounded to two decimals, so 84.996 meets a threshold of 85.
    """
    blended = with_columns(scored, ml_health_score=f"100 * (1 - {RISK})")
    blended = with_columns(
        blended, capital_ready_score=_blended_score_sql(rule_weight_pct)
    )
    return with_columns(
        with_columns(blended, final_tier=credit.score_to_tier("capital_ready_score")),
        final_credit_action=credit.tier_to_action("final_tier"),
        final_advance_rate=credit.tier_to_advance_rate("final_tier"),
    )
