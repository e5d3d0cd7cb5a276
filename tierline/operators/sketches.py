"""Approximate distinct counts and quantiles using mergeable HyperLogLog (HLL) and KLL sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import policy
from tierline.functions.frames import aggregate, aggregate_sorted, with_columns
from tierline.functions.numeric import double, from_cents
from tierline.operators.summaries import unpivot_finite_values
from tierline.operators.weeks import COMPANY_WEEK

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Small sets use far less space.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error under 0.04% and uses about 200 KB.
QUANTILE_SKETCH_SIZE = 8192
SKETCHES_PER_TASK = 500
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _hll_sketch_sql(expr: str) -> str:
    return f"hll_sketch_agg({expr}, {HLL_LG_CONFIG_K})"


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Aggregate qualifying events into an event count and HLL user sketch per company and week."""
    # Hash the ids because HLL sketches ignore empty strings, which are valid user ids.
    user_hash = "if(user_id IS NULL, NULL, xxhash64(user_id))"
    return aggregate_sorted(
        events, COMPANY_WEEK, total_events="count(*)", users=_hll_sketch_sql(user_hash)
    )


def estimate_trailing_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users for each week and over a trailing window of four calendar weeks."""
    lookback_days = 7 * (policy.TREND_WEEKS - 1)
    trailing_window = f"PARTITION BY company_id ORDER BY unix_date(week_start) RANGE {lookback_days} PRECEDING"
    return sketches.selectExpr(
        *COMPANY_WEEK,
        "total_events",
        "hll_sketch_estimate(users) AS active_users",
        f"hll_sketch_estimate(hll_union_agg(users) OVER ({trailing_window})) AS active_users_4w",
    )


def estimate_users_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate each company's distinct users over a range of weeks, without rescanning events."""
    sketches_in_range = sketches.filter(
        F.col("week_start").between(first_week, last_week)
    )
    return aggregate(
        sketches_in_range.groupBy("company_id"),
        active_users="hll_sketch_estimate(hll_union_agg(users))",
    )


def estimate_customer_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices per company, per week and overall, in one pass."""
    weekly_sketches = aggregate_sorted(
        lines,
        COMPANY_WEEK,
        line_count="count(*)",
        gross_cents="sum(gross_cents)",
        customers=_hll_sketch_sql("customer_id"),
        invoices=_hll_sketch_sql("xxhash64(company_id, invoice_no)"),
    )
    return aggregate(
        weekly_sketches.groupingSets(
            [["company_id"], ["week_start"], []], *COMPANY_WEEK
        ),
        scope=(
            "CASE WHEN grouping(company_id) = 0 THEN 'company'"
            " WHEN grouping(week_start) = 0 THEN 'week' ELSE 'portfolio' END"
        ),
        scope_value="coalesce(company_id, string(week_start), 'all')",
        line_count="sum(line_count)",
        gross_revenue=from_cents("sum(gross_cents)"),
        customers="hll_sketch_estimate(hll_union_agg(customers))",
        invoices="hll_sketch_estimate(hll_union_agg(invoices))",
    ).drop(*COMPANY_WEEK)


def estimate_feature_quantiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature's finite values and estimate their ``QUANTILES``."""
    values = with_columns(
        unpivot_finite_values(df, features),
        bundle=f"spark_partition_id() DIV {SKETCHES_PER_TASK}",
    )
    partial_sketches = aggregate(
        values.groupBy("position", "bundle"),
        value_count="count(value)",
        sketch=f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})",
    )
    merged_sketch = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    probabilities = f"array({', '.join(map(double, QUANTILES.values()))})"
    quantiles = aggregate(
        partial_sketches.groupBy("position"),
        cuts=f"if(sum(value_count) > 0, kll_sketch_get_quantile_double({merged_sketch}, {probabilities}), NULL)",
        value_count="sum(value_count)",
    )
    feature_literals = ", ".join(f"'{name}'" for name in features)
    return quantiles.selectExpr(
        f"array({feature_literals})[position] AS feature",
        "value_count",
        *(f"cuts[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )
