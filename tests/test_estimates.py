"""Approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from tests.brute_force import roc_auc
from tests.compare import connect_duckdb
from tests.tables import week_date
from tierline.functions.frames import create_local_df
from tierline.model import evaluation
from tierline.operators import sketches
from tierline.operators.scoring import RISK
from tierline.plans import estimates, estimates_sql, models_sql

AUC_ERROR = 0.0012


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(result_df, sql, data_dir):
    """Pair estimated rows with exact SQL rows. Key columns must come first in both."""
    with connect_duckdb(data_dir) as connection:
        exact_rows = connection.sql(sql).fetchall()
    return list(zip(sorted(result_df.collect()), sorted(exact_rows), strict=True))


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_active_user_estimates(spark, data_dir):
    result_df = estimates.approx_active_users(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        result_df, estimates_sql.EXACT_ACTIVE_USERS, data_dir
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == approx_counts(exact[3:])


def test_stored_sketches_estimate_users_for_any_week_range(spark, tmp_path):
    # Each week has 100,000 users, half of whom were also active the previous week.
    events_df = spark.range(600_000).selectExpr(
        "'a' AS company_id",
        f"date_add(DATE '{week_date(0)}', int(id DIV 100000) * 7) AS week_start",
        "string(id - id DIV 100000 * 50000) AS user_id",
    )
    sketches.build_user_sketches(events_df).write.parquet(f"{tmp_path}/sketches")
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches")
    assert sketches.estimate_users_between(
        sketches_df, week_date(1), week_date(5)
    ).first().active_users == approx_counts(300_000)
    trailing_rows = (
        sketches.estimate_trailing_users(sketches_df).orderBy("week_start").collect()
    )
    assert [row.active_users_4w / 1000 for row in trailing_rows] == approx_counts(
        [100, 150, 200, 250, 250, 250]
    )


def test_customer_reach_estimates(spark, data_dir):
    result_df = estimates.approx_customer_reach(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        result_df, estimates_sql.EXACT_CUSTOMER_REACH, data_dir
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == approx_counts(exact[4:])


def test_customer_reach_omits_portfolio_row_for_empty_input(spark, empty_dir):
    assert estimates.approx_customer_reach(spark, empty_dir).isEmpty()


def test_feature_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT feature, coalesce(list(value) FILTER (value IS NOT NULL), [])
              FROM ({models_sql.TRAINING_FEATURE_VALUES}) GROUP BY feature"""
    result_df = estimates.approx_feature_medians(spark, data_dir)
    for row, (feature, values) in pair_with_exact_rows(result_df, sql, data_dir):
        assert row[:2] == (feature, len(values))
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[2:], strict=True):
            assert estimate in values if values else estimate is None
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_segment_auc_estimates(spark, data_dir):
    result_df = estimates.approx_risk_auc(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        result_df, estimates_sql.EXACT_SEGMENT_AUC, data_dir
    ):
        assert tuple(estimate) == pytest.approx(exact, abs=AUC_ERROR)


def test_auc_estimate_handles_clustered_scores_ties_and_class_imbalance(spark):
    rng = np.random.default_rng(5)
    labels = rng.random(6000) < 0.3
    signal = rng.normal(size=len(labels)) + labels
    cases = {
        "clustered": (labels, 0.2 + signal * 1e-10),
        "tied": (labels, np.rint(signal) / 20 + 0.5),
        "lopsided": (np.arange(len(labels)) < 3, signal / 20 + 0.5),
    }
    rows = [
        (name, bool(y), float(p)) for name, case in cases.items() for y, p in zip(*case)
    ]
    rows.append(("uniform", True, 0.5))
    predictions_df = create_local_df(
        spark, rows, f"name string, bad_outcome_8w boolean, {RISK} double"
    )
    actual = {
        row.name: row.roc_auc
        for row in evaluation.estimate_auc(predictions_df, "name").collect()
    }
    expected = {name: roc_auc(*case) for name, case in cases.items()} | {
        "uniform": None
    }
    assert actual == pytest.approx(expected, abs=AUC_ERROR)


def test_auc_estimate_is_independent_of_partitioning(spark):
    predictions_df = spark.range(60_000).selectExpr(
        "string(id % 2) AS name",
        "hash(id) % 3 = 0 AS bad_outcome_8w",
        f"0.3 + (sin(id) + int(bad_outcome_8w)) * if(name = '0', 0.2, 1e-6) AS {RISK}",
    )
    baseline, *other_results = (
        sorted(
            evaluation.estimate_auc(
                predictions_df.repartition(num_partitions), "name"
            ).collect()
        )
        for num_partitions in (1, 3, 7)
    )
    assert other_results == [baseline, baseline]
