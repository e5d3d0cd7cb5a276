"""Evaluation metrics for predicted risk and rule scores. None sorts a whole split in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import round_score
from tierline.model.features import PRIMARY_TARGET, SCORE_FEATURES
from tierline.model.split import UNUSED, TimeSplit
from tierline.operators.lookup import join_lookup
from tierline.operators.ranking import with_row_number, with_running_totals
from tierline.operators.scoring import RISK
from tierline.operators.weeks import COMPANY_WEEK
from tierline.storage import checkpoint

CALIBRATION_GROUPS = 10

AUC_BINS = 2048

# Refine a group's bins while more than this fraction of its positive-negative pairs is unordered.
# Only bins holding more than this fraction of the group's positives are split.
AUC_TOLERANCE = 0.002

_OUTCOME_COUNTS = {"bad": "count_if(is_bad)", "good": "count_if(NOT is_bad)"}


def compute_risk_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = ("split",),
    target: str = PRIMARY_TARGET,
) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score per group; null if single-class.

    Both ranking metrics share one sort by descending risk. For the AUC, reports with equal risk
    get their average rank, so each tied pair counts as half.
    """
    ranked_df = with_running_totals(
        predictions_df.selectExpr(
            *group_cols, *COMPANY_WEEK, f"{RISK} AS risk", f"int({target}) AS bad"
        ),
        [F.desc("risk"), *COMPANY_WEEK],
        f"struct({', '.join(group_cols)})",
        place="1",
        bad_so_far="bad",
    )
    per_risk_df = aggregate(
        ranked_df.groupBy(*group_cols, "risk"),
        rows="count(*)",
        bad="sum(bad)",
        bad_places="sum(bad) * avg(place)",
        precisions="sum(bad * bad_so_far / place)",
        errors="sum(pow(risk - bad, 2))",
    )
    sum_aggs = {
        name: f"sum({name})"
        for name in ("rows", "bad", "bad_places", "precisions", "errors")
    }
    totals_df = with_columns(
        aggregate(per_risk_df.groupBy(*group_cols), **sum_aggs),
        pairs="double(bad) * (rows - bad)",
    )
    discordant_pairs = "bad_places - bad * (bad + 1D) / 2"
    return totals_df.selectExpr(
        *group_cols,
        "rows AS row_count",
        "bad / rows AS positive_rate",
        f"1 - try_divide({discordant_pairs}, pairs) AS roc_auc",
        "if(pairs > 0, precisions / bad, NULL) AS average_precision",
        "if(pairs > 0, errors / rows, NULL) AS brier",
    )


def compute_metrics_by_split(
    predictions_df: DataFrame, splits: Mapping[str, TimeSplit]
) -> dict[str, dict[str, dict[str, Any]]]:
    """Return week ranges and ``compute_risk_metrics`` per risk column and split, in time order."""
    results = {
        column: {
            name: {"week_min": w[0], "week_max": w[-1]}
            for name, w in split.parts.items()
        }
        for column, split in splits.items()
    }
    stack_args = ", ".join(
        f"'{column}', {column}, {s.part}, {s.target}" for column, s in splits.items()
    )
    outcomes_df = predictions_df.filter(
        " OR ".join(s.condition() for s in splits.values())
    ).selectExpr(
        *COMPANY_WEEK,
        f"stack({len(splits)}, {stack_args}) AS (model, {RISK}, split, is_bad)",
    )
    trainable_df = outcomes_df.filter(f"split != '{UNUSED}'")
    for row in compute_risk_metrics(
        trainable_df, ["model", "split"], "is_bad"
    ).collect():
        metrics = row.asDict()
        results[metrics.pop("model")][metrics.pop("split")].update(metrics)
    return results


def compute_calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare predicted risk with the observed positive rate per split and risk decile."""
    outcomes_df = predictions_df.selectExpr(
        "split", *COMPANY_WEEK, RISK, PRIMARY_TARGET
    )
    ranked_df = with_row_number(
        outcomes_df, "place", [RISK, *COMPANY_WEEK], within="split"
    )
    # Safe to broadcast: at most three rows, one per split.
    split_sizes_df = F.broadcast(
        aggregate(ranked_df.groupBy("split"), split_rows="count(*)")
    )
    deciles_df = with_columns(
        ranked_df.join(split_sizes_df, "split"),
        decile=f"int(1 + {CALIBRATION_GROUPS} * (place - 1) DIV split_rows)",
    )
    return aggregate(
        deciles_df.groupBy("split", "decile"),
        row_count="count(*)",
        min_probability=f"min({RISK})",
        max_probability=f"max({RISK})",
        mean_probability=f"avg({RISK})",
        positives=f"count_if({PRIMARY_TARGET})",
        observed_rate=f"count_if({PRIMARY_TARGET}) / count(*)",
    )


def _auc_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per group from ``_OUTCOME_COUNTS`` by ``risk``, assuming low cardinality."""
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY risk"
    cumulative_df = with_columns(
        counts_df, good_below=f"sum(good) OVER ({window_spec}) - good / 2"
    )
    return aggregate(
        cumulative_df.groupBy(*group_cols),
        row_count="sum(bad + good)",
        positives="sum(bad)",
        roc_auc="try_divide(sum(bad * good_below), double(sum(bad)) * sum(good))",
    )


def compute_rule_score_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per week and rule score, treating a lower score as higher risk.

    Six bands of four grades limit a score to 4,096 distinct values, regardless of company count.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in SCORE_FEATURES)
    unpivoted_df = scored_df.selectExpr(
        "week_start",
        f"{PRIMARY_TARGET} AS is_bad",
        f"stack({len(SCORE_FEATURES)}, {stack_args}) AS (score_name, score)",
    )
    outcomes_df = with_columns(unpivoted_df, risk=f"-{round_score('score')}")
    group_cols = ["week_start", "score_name"]
    return _auc_from_counts(
        aggregate(outcomes_df.groupBy(*group_cols, "risk"), **_OUTCOME_COUNTS),
        group_cols,
    )


def estimate_auc(predictions_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate ROC AUC per group without a sort, to within ``AUC_TOLERANCE`` for any row order.

    Outcomes are counted in fixed-width risk bins, and pairs in the same bin count as ties. One pass
    is enough unless predictions cluster so tightly that some bins need to be refined.
    """
    outcomes_df = predictions_df.selectExpr(
        group_col,
        f"{RISK} AS risk",
        f"{PRIMARY_TARGET} AS is_bad",
        f"array(width_bucket({RISK}, 0D, 1D, {AUC_BINS})) AS bin",
    )
    window = f"OVER (PARTITION BY {group_col})"
    total_aggs = {
        f"all_{name}": f"sum({count}) {window}"
        for name, count in _OUTCOME_COUNTS.items()
    }
    unordered_pairs = (
        f"sum(if(low < high, CAST(bad AS decimal(18)) * good, 0)) {window}"
    )
    is_coarse = (
        f"{unordered_pairs} > {AUC_TOLERANCE}D * all_bad * all_good"
        f" AND low < high AND good > 0 AND bad > {AUC_TOLERANCE}D * all_bad"
    )
    final_bin_dfs = []
    while True:
        range_aggs = {"low": "min(risk)", "high": "max(risk)"}
        counts_df = aggregate(
            outcomes_df.groupBy(group_col, "bin"),
            **range_aggs,
            **_OUTCOME_COUNTS,
            **total_aggs,
        )
        bins_df = checkpoint(with_columns(counts_df, is_coarse=is_coarse))
        final_bin_dfs.append(
            bins_df.filter("NOT is_coarse").selectExpr(
                group_col, "low AS risk", *_OUTCOME_COUNTS
            )
        )
        coarse_bins_df = bins_df.filter("is_coarse").select(
            group_col, "bin", *range_aggs, *total_aggs
        )
        if coarse_bins_df.isEmpty():
            return _auc_from_counts(reduce(DataFrame.union, final_bin_dfs), [group_col])
        outcomes_df = outcomes_df.drop(*range_aggs, *total_aggs)
        coarse_rows_df = join_lookup(
            outcomes_df, coarse_bins_df, [group_col, "bin"], ["risk"], "inner"
        )
        outcomes_df = with_columns(
            coarse_rows_df,
            bin=f"bin || array(width_bucket(risk, low, high, {AUC_BINS}))",
        )
        total_aggs = {name: f"max({name})" for name in total_aggs}
