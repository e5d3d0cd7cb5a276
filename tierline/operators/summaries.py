"""Exact medians, quantiles, means and variances for numeric columns of any size.

Spark's ``median`` collects all distinct values of a column in one task. This module instead builds
a histogram in the first scan, which yields the moments and the bin containing the median. Each
further scan narrows that bin by a factor of about 1,000, until one task can sort the remaining
values. Two scans are enough for tens of millions of rows, and four for any table. Only aggregates
are collected to the driver.

Overlapping row subsets, such as the training sets of several models, share all scans.
"""

from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns, create_local_df
from tierline.functions.numeric import finite_or_null
from tierline.operators.ranking import with_running_totals

VALUES_PER_TASK = 1_000_000
BINS = 1024

# Each row's subset membership is encoded as a bitmask in a single bigint.
SUBSETS_PER_SCAN = 62

# Bins are linear near 0 and logarithmic further out, so at most 8,193 cover both rates and
# monetary amounts.
_INITIAL_BIN_SQL = "int(signum(value) * least(log1p(abs(value)) * 128, 4096D))"
_RANGE_AGGREGATES = {
    "low": "min(value)",
    "high": "max(value)",
    "present": "count(value)",
}

# (subset index, column position)
_SeriesKey = tuple[int, int]


class ColumnSummary(NamedTuple):
    """Summary statistics for a column's finite values.

    ``missing`` counts null and non-finite values. The statistics are 0 if no value is finite.
    """

    present: int = 0
    missing: int = 0
    mean: float = 0.0
    variance: float = 0.0
    median: float = 0.0


class _MedianInterval(NamedTuple):
    """An interval of ``size`` values containing the median. Ranks are relative to the interval."""

    low: float
    high: float
    size: int = 0
    lower_rank: int = 0
    upper_rank: int = 0


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot columns into (``position``, ``value``) rows, setting non-finite values to null."""
    casts_sql = ", ".join(f"double({name})" for name in columns)
    values_df = df.selectExpr(
        *id_columns, f"posexplode(array({casts_sql})) AS (position, value)"
    )
    return with_columns(values_df, value=finite_or_null("value"))


def _combine_moments(bins: pd.DataFrame) -> ColumnSummary:
    nonempty = bins[bins["present"] > 0]
    counts = int(bins["present"].sum()), int(bins["missing"].sum())
    if nonempty.empty:
        return ColumnSummary(*counts)
    if nonempty["low"].min() == nonempty["high"].max():
        return ColumnSummary(*counts, mean=float(nonempty["low"].min()))
    mean = np.average(nonempty["mean"], weights=nonempty["present"])
    mean_sq_dev = nonempty["variance"] + (nonempty["mean"] - mean) ** 2
    return ColumnSummary(
        *counts,
        float(mean),
        float(np.average(mean_sq_dev, weights=nonempty["present"])),
    )


def _find_median_interval(
    bins: pd.DataFrame, lower_rank: int, upper_rank: int
) -> _MedianInterval:
    """Locate the median's interval from the two middle ranks. A bin may span several rows."""
    bins = bins[bins["present"] > 0].sort_values("low")
    indices = np.searchsorted(
        bins["present"].cumsum(), [lower_rank, upper_rank], side="right"
    )
    lower_bin, upper_bin = (
        bins[bins["bin"] == bins["bin"].iat[index]] for index in indices
    )
    low = float(lower_bin["low"].min())
    high = float(lower_bin["high"].max())
    if high < upper_bin["low"].min():
        median = high / 2 + float(upper_bin["low"].min()) / 2
        return _MedianInterval(median, median)
    offset = int(bins["present"][bins["high"] < low].sum())
    return _MedianInterval(
        low,
        high,
        int(lower_bin["present"].sum()),
        lower_rank - offset,
        upper_rank - offset,
    )


def _filter_to_intervals(
    values_df: DataFrame, intervals: Mapping[_SeriesKey, _MedianInterval]
) -> DataFrame:
    """Join values to the intervals that contain them, returning one row per match."""
    bounds_df = create_local_df(
        values_df.sparkSession,
        [(*key, *interval) for key, interval in intervals.items()],
        "subset int, position int, low double, high double, size bigint,"
        " lower_rank bigint, upper_rank bigint",
    )
    # Safe to broadcast: at most one row per subset and column.
    return values_df.join(F.broadcast(bounds_df), "position").where(
        "value >= low AND value <= high AND getbit(subsets, subset) = 1"
    )


def _compute_medians(
    values_df: DataFrame,
    intervals: dict[_SeriesKey, _MedianInterval],
    values_per_task: int,
) -> dict[_SeriesKey, float]:
    def get_unresolved(size_threshold: int) -> dict[_SeriesKey, _MedianInterval]:
        return {
            k: v
            for k, v in intervals.items()
            if v.low < v.high and v.size > size_threshold
        }

    while oversized := get_unresolved(values_per_task):
        binned_df = with_columns(
            _filter_to_intervals(values_df, oversized),
            bin=f"width_bucket(value, low, high, {BINS})",
        )
        bins = aggregate(
            binned_df.groupBy("subset", "position", "bin"), **_RANGE_AGGREGATES
        ).toArrow()
        for key, series_bins in bins.to_pandas().groupby(["subset", "position"]):
            intervals[key] = _find_median_interval(
                series_bins, oversized[key].lower_rank, oversized[key].upper_rank
            )

    medians = {key: interval.low for key, interval in intervals.items()}
    if unresolved := get_unresolved(0):
        candidates_df = aggregate(
            _filter_to_intervals(values_df, unresolved).groupBy(
                "subset", "position", "lower_rank", "upper_rank"
            ),
            ordered="sort_array(collect_list(value))",
        )
        median_sql = "ordered[lower_rank] / 2 + ordered[upper_rank] / 2"
        for *key, median in candidates_df.selectExpr(
            "subset", "position", median_sql
        ).collect():
            medians[tuple(key)] = median
    return medians


def _summarise_batch(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[str], values_per_task: int
) -> list[dict[str, ColumnSummary]]:
    bitmask_sql = " + ".join(
        f"if({subset}, {1 << index}L, 0L)" for index, subset in enumerate(subsets)
    )
    filtered_df = with_columns(
        df.where(" OR ".join(f"({subset})" for subset in subsets)), subsets=bitmask_sql
    )
    values_df = unpivot_finite_values(filtered_df, columns, "subsets")
    histograms_df = aggregate(
        with_columns(values_df, bin=_INITIAL_BIN_SQL).groupBy(
            "subsets", "position", "bin"
        ),
        **_RANGE_AGGREGATES,
        missing="count(*) - count(value)",
        mean="avg(value)",
        variance="var_pop(value)",
    )
    bins = histograms_df.toArrow().to_pandas()

    summaries = [dict.fromkeys(columns, ColumnSummary()) for _ in subsets]
    intervals = {}
    for subset_index, summary in enumerate(summaries):
        for position, series_bins in bins[
            bins["subsets"] & (1 << subset_index) > 0
        ].groupby("position"):
            summary[columns[position]] = moments = _combine_moments(series_bins)
            if moments.present:
                middle_ranks = (moments.present - 1) // 2, moments.present // 2
                intervals[subset_index, position] = _find_median_interval(
                    series_bins, *middle_ranks
                )
    for (subset_index, position), median in _compute_medians(
        values_df, intervals, values_per_task
    ).items():
        summary = summaries[subset_index]
        name = columns[position]
        summary[name] = summary[name]._replace(median=median)
    return summaries


def summarise(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Sequence[str] = ("true",),
    values_per_task: int = VALUES_PER_TASK,
) -> list[dict[str, ColumnSummary]]:
    """Compute summary statistics per column for each row subset, given as a SQL predicate.

    No task receives more than ``values_per_task`` values per column and subset.
    """
    return [
        summary
        for batch in batched(subsets, SUBSETS_PER_SCAN)
        for summary in _summarise_batch(df, columns, batch, values_per_task)
    ]


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the edges that split each column into equal-frequency bins.

    For ``n`` finite values in ascending order, edge ``k`` is the value at 1-based rank
    ``ceil(k * n / num_bins)``. A column with no finite values has no edges.
    """
    values_df = unpivot_finite_values(df, columns).where("value IS NOT NULL")
    value_counts_df = aggregate(
        values_df.groupBy("position", "value"), times="count(*)"
    )
    ranked_df = with_running_totals(
        value_counts_df, ["value"], "position", through="times"
    )
    # Safe to broadcast: one row per column.
    totals_df = F.broadcast(aggregate(ranked_df.groupBy("position"), n="sum(times)"))
    start_bin, end_bin = (
        f"{rank} * {num_bins} DIV n" for rank in ("(through - times)", "through")
    )
    edges_df = with_columns(
        ranked_df.join(totals_df, "position"),
        edges=f"least({end_bin}, {num_bins - 1}) - {start_bin}",
    )
    edges = {name: [] for name in columns}
    for row in sorted(
        edges_df.where("edges > 0").select("value", "position", "edges").collect()
    ):
        edges[columns[row.position]] += [row.value] * row.edges
    return edges
