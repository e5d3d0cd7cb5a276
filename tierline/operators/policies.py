"""Backtesting of alternative lending policies against observed outcomes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from tierline import policy
from tierline.functions.frames import aggregate, with_columns, create_local_df
from tierline.operators.scoring import blended_tier_sql

_POLICY_AND_TIER = ("rule_weight_pct", "horizon_weeks", "min_mrr", "final_tier")


def compare_policies(
    decisions: DataFrame,
    rule_weights_pct: Sequence[int],
    horizons: Sequence[int],
    min_mrrs: Sequence[int],
) -> DataFrame:
    """Count eligible rows and their outcomes per rule weight, horizon, minimum MRR and tier.

    ``decisions`` holds the current policy's decisions and, for every horizon, labels computed
    regardless of company size. Upgrades and downgrades are relative to the current policy's tier.
    """
    weights, horizons, mrr_thresholds = map(set, (rule_weights_pct, horizons, min_mrrs))
    tier_structs = (
        f"struct({pct} AS rule_weight_pct, {blended_tier_sql(pct)} AS final_tier)"
        for pct in weights
    )
    outcome_structs = (
        f"struct({weeks} AS horizon_weeks,"
        f" if(label_available_{weeks}w, bad_outcome_{weeks}w, NULL) AS bad)"
        for weeks in horizons
    )
    scenarios = (
        decisions.withColumnRenamed("final_tier", "current_tier")
        .selectExpr("*", f"inline(array({', '.join(tier_structs)}))")
        .selectExpr("*", f"inline(array({', '.join(outcome_structs)}))")
    )
    eligible = with_columns(
        scenarios, min_mrr=f"explode(array({', '.join(map(str, mrr_thresholds))}))"
    ).filter("bad IS NOT NULL AND mrr >= min_mrr")
    policy_tier_grid = create_local_df(
        decisions.sparkSession,
        product(
            weights, horizons, mrr_thresholds, (tier.number for tier in policy.TIERS)
        ),
        ", ".join(f"{name} int" for name in _POLICY_AND_TIER),
    )
    outcomes = eligible.select(*_POLICY_AND_TIER, "current_tier", "bad")
    return aggregate(
        outcomes.unionByName(policy_tier_grid, allowMissingColumns=True).groupBy(
            *_POLICY_AND_TIER
        ),
        company_weeks="count(bad)",
        upgraded="count_if(final_tier < current_tier)",
        downgraded="count_if(final_tier > current_tier)",
        bad_outcomes="count_if(bad = 1)",
        bad_rate="avg(bad)",
    )
