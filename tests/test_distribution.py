"""Operations that split large groups across tasks match their single-task equivalents."""

import math
import statistics
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tierline import storage
from tierline.functions.frames import with_columns, create_local_df
from tierline.model.preprocessing import compute_feature_scales
from tierline.model.split import TRAIN, TimeSplit
from tierline.operators.lookup import fits_broadcast, join_lookup
from tierline.operators.ranking import with_row_number, with_running_totals
from tierline.operators.summaries import SUBSETS_PER_SCAN, summarise
from tierline.plans import (
    behavior,
    behavior_sql,
    dashboard,
    dashboard_sql,
    inputs,
    models,
    models_sql,
)


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_totals_accumulate_across_partitions_within_groups(wide_spark):
    rng = Random(1)
    groups = ["hot"] * 40 + [f"g{i}" for i in range(40)]
    rows = [
        (rng.choice(groups), rng.randrange(3), key, rng.randrange(9))
        for key in range(2000)
    ]
    df = create_local_df(wide_spark, rows, "team string, score int, id int, amount int")
    totals_df = with_running_totals(
        df, [F.desc("score"), "id"], "team", place="1", total="amount"
    )

    row_numbers = Counter()
    sums = Counter()
    expected = []
    for team, score, key, amount in sorted(rows, key=lambda row: (-row[1], row[2])):
        row_numbers[team] += 1
        sums[team] += amount
        expected.append((team, score, key, amount, row_numbers[team], sums[team]))
    assert_same_rows(collect_rows(totals_df), expected)


def test_row_numbering_distributes_tied_rows_across_tasks(wide_spark):
    tied_df = with_columns(wide_spark.range(4000), score="7")
    numbered_df = with_row_number(tied_df, "place", ["score", "id"])
    assert numbered_df.filter("place = id + 1").count() == 4000
    assert largest_task_share(numbered_df) < 0.5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_non_broadcast_lookup_join_splits_skewed_keys(wide_spark, how):
    key_expr = "CASE WHEN id < 3000 THEN 0 WHEN id < 5000 THEN NULL ELSE id % 500 END"
    facts_df = with_columns(wide_spark.range(6000), key=key_expr)
    lookup_df = wide_spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    assert not fits_broadcast(lookup_df)
    joined_df = join_lookup(
        facts_df, lookup_df, ["key"], ["id"], how, rows_per_shard=50
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )
    assert largest_task_share(joined_df) < 0.25


def test_lookup_join_distributes_duplicate_rows_across_tasks(wide_spark):
    duplicates_df = wide_spark.range(0, 6000, numPartitions=40).selectExpr(
        "0L AS key", "'same' AS text"
    )
    lookup_df = wide_spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(
        duplicates_df, lookup_df, ["key"], ["text"], rows_per_shard=50
    )
    assert joined_df.filter("value = 0").count() == 6000
    assert largest_task_share(joined_df) < 0.3


def test_fits_broadcast_respects_session_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_fits_broadcast_uses_uncompressed_size(spark, tmp_path):
    texts_df = spark.range(2000).selectExpr("id", "repeat('x', 1000) AS text")
    stored_df = storage.write_parquet(texts_df, str(tmp_path / "texts"))
    assert not fits_broadcast(stored_df, max_bytes=200_000)
    assert fits_broadcast(stored_df.select("id"), max_bytes=200_000)


NUMBERS = st.one_of(
    st.floats(-1e300, 1e300), st.floats(0, 1), st.sampled_from([0.0, 1.0])
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(NUMBERS, max_size=25), min_size=4, max_size=8))
def test_distributed_medians_are_exact(spark, generated_series):
    series = [
        *generated_series,
        [],
        [3.0] * 50,
        [1.0, 9.0] * 20,
        [1e-9 * n for n in range(3001)] + [1e12],
    ]
    rows = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in (*values, None)
    ]
    df = create_local_df(spark, rows, "series int, x double")
    subsets = [f"series = {series_id}" for series_id in range(len(series))]
    actual = [summary["x"].median for summary in summarise(df, ["x"], subsets, 3)]
    expected = [statistics.median(values) if values else 0.0 for values in series]
    assert actual == pytest.approx(expected, rel=1e-15, abs=1e-320)


def test_overlapping_subsets_are_summarised_independently(spark):
    rng = Random(2)
    values = [
        rng.choice([rng.gauss(-5, 9), 1e9 + rng.random(), math.inf]) for _ in range(300)
    ]
    df = create_local_df(spark, enumerate(values), "id int, x double")
    ends = range(20, 24 + SUBSETS_PER_SCAN)
    for end, summary in zip(
        ends, summarise(df, ["x"], [f"id < {end}" for end in ends])
    ):
        finite = [value for value in values[:end] if math.isfinite(value)]
        expected_stats = (
            statistics.mean(finite),
            statistics.pvariance(finite),
            statistics.median(finite),
        )
        assert summary["x"] == pytest.approx(
            (len(finite), end - len(finite), *expected_stats), rel=1e-12
        )


def test_feature_statistics_are_independent_of_values_per_task(spark, sample_dir):
    features_df = inputs.load_reports_with_features(spark, sample_dir)
    scales_df = compute_feature_scales(
        TimeSplit.of(features_df).rows(features_df, TRAIN), values_per_task=5
    )
    assert_matches_sql(scales_df, models_sql.FEATURE_STATISTICS, sample_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            behavior.weekly_champion_users, behavior_sql.WEEKLY_CHAMPION_USERS, id="use"
        ),
        pytest.param(
            behavior.ingest_mixpanel_export, behavior_sql.MIXPANEL_EVENTS, id="exports"
        ),
        pytest.param(dashboard.trend_records, dashboard_sql.TREND_RECORDS, id="trends"),
        pytest.param(
            dashboard.search_scores, dashboard_sql.SAVED_SEARCH_RESULTS, id="search"
        ),
        pytest.param(
            dashboard.application_records, dashboard_sql.APPLICATION_RECORDS, id="queue"
        ),
        pytest.param(
            models.risk_metrics_by_split, models_sql.RISK_METRICS_BY_SPLIT, id="metrics"
        ),
        pytest.param(
            models.risk_calibration, models_sql.RISK_CALIBRATION, id="calibration"
        ),
    ],
)
def test_large_data_plans_match_reference_sql(wide_spark, awkward_dir, query, sql):
    assert_matches_sql(query(wide_spark, awkward_dir), sql, awkward_dir)
