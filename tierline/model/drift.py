"""Feature drift relative to the model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns, create_local_df
from tierline.functions.numeric import double
from tierline.model.features import NUMERIC_FEATURES
from tierline.operators.summaries import unpivot_finite_values, compute_quantile_edges

VALUE_BINS = 10
MISSING_BIN = VALUE_BINS

# Lower bound on a bin's share of rows, to keep the logarithm finite.
MIN_SHARE = 0.0001


def compute_weekly_drift(features_df: DataFrame, baseline_condition: str) -> DataFrame:
    """Compute the population stability index (PSI) per feature and week against the baseline rows.

    Bins are the baseline's exact deciles, plus one for missing values. As a rule of thumb, a PSI
    below 0.1 is stable and one above 0.25 calls for retraining.
    """
    edges = compute_quantile_edges(
        features_df.filter(baseline_condition), NUMERIC_FEATURES, VALUE_BINS
    )
    edges_df = create_local_df(
        features_df.sparkSession,
        [
            (position, name, edges[name])
            for position, name in enumerate(NUMERIC_FEATURES)
        ],
        "position int, feature string, edges array<double>",
    )
    flagged_df = with_columns(features_df, is_baseline=baseline_condition)
    values_df = unpivot_finite_values(
        flagged_df, NUMERIC_FEATURES, "week_start", "is_baseline"
    )
    bin_expr = " + ".join(
        f"if(get(edges, {k}) < value, 1, 0)" for k in range(VALUE_BINS - 1)
    )
    binned_df = with_columns(
        values_df.join(F.broadcast(edges_df), "position"),
        bin=f"if(value IS NULL, {MISSING_BIN}, {bin_expr})",
    )
    bins = range(MISSING_BIN + 1)
    weekly_df = aggregate(
        binned_df.groupBy("week_start", "feature"),
        reports="count(*)",
        baseline_reports="count_if(is_baseline)",
        **{f"week_{bin}": f"count_if(bin = {bin})" for bin in bins},
        **{f"baseline_{bin}": f"count_if(bin = {bin} AND is_baseline)" for bin in bins},
    )

    def build_psi_term(bin: int) -> str:
        window = "OVER (PARTITION BY feature)"
        baseline_share = (
            f"sum(baseline_{bin}) {window} / sum(baseline_reports) {window}"
        )
        actual, expected = (
            f"greatest({share}, {double(MIN_SHARE)})"
            for share in (f"week_{bin} / reports", baseline_share)
        )
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    return weekly_df.selectExpr(
        "week_start",
        "feature",
        "reports",
        f"week_{MISSING_BIN} / reports AS missing_share",
        f"{' + '.join(map(build_psi_term, bins))} AS stability_index",
    )
