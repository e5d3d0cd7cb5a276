"""Test trained models against the exact optimum or on held-out weeks."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    ReferenceLogisticRegression,
    average_precision,
    index_by_company_week,
    roc_auc,
)
from tests.tables import make_df, read_rows, week_date, write_table
from tierline.jobs import training as training_jobs
from tierline.model import boosting, training
from tierline.model.boosted import BoostedModel
from tierline.model.features import BEHAVIORAL_FEATURES, FINANCIAL_FEATURES
from tierline.model.split import InsufficientDataError, TimeSplit
from tierline.operators.scoring import RISK
from tierline.plans import inputs, models
from tierline.sources.schemas import WEEKLY_REPORTS

TARGET = "bad_outcome_8w"


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


def predict_risks(spark, model_path, data_dir):
    model = training.load_model(spark, str(model_path))
    return index_by_company_week(
        model.predict(inputs.load_reports_with_features(spark, data_dir)).toPandas()
    )[RISK]


def make_minimal_reports(num_weeks, label_fn=lambda week_index: week_index % 2 == 0):
    return [
        {
            "company_id": "a",
            "week_start": week_date(week_index),
            "mrr": 50.0,
            TARGET: label_fn(week_index),
        }
        for week_index in range(num_weeks)
    ]


@pytest.mark.parametrize(
    ("weeks", "sizes"), [(10, [8, 1, 1]), (46, [33, 7, 6]), (90, [63, 14, 13])]
)
def test_boundary_week_belongs_to_earlier_split(spark, weeks, sizes):
    split = TimeSplit.of(make_df(spark, WEEKLY_REPORTS, make_minimal_reports(weeks)))
    assert [len(part) for part in split.parts.values()] == sizes


def test_time_split_rejects_too_few_weeks(spark):
    with pytest.raises(InsufficientDataError, match="9 trainable weeks"):
        TimeSplit.of(make_df(spark, WEEKLY_REPORTS, make_minimal_reports(9)))


@pytest.mark.parametrize("query", [models.fit_model_terms, models.boosted_risk_model])
def test_training_requires_both_classes(spark, tmp_path, query):
    write_table(
        tmp_path,
        WEEKLY_REPORTS,
        make_minimal_reports(12, lambda week_index: week_index == 11),
    )
    with pytest.raises(InsufficientDataError, match="lack an outcome"):
        query(spark, str(tmp_path))


@pytest.fixture(scope="module")
def rare_segments_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample reports with a long tail of rare segments and a few extreme outliers."""
    rows = read_rows(sample_dir, WEEKLY_REPORTS)
    for i, row in enumerate(rows[:400]):
        row["company_segment"] = f"niche {int(i**0.5)}"
    for row in rows[::900]:
        row["cancellation_amount"] = 1e12
    data_dir = tmp_path_factory.mktemp("rare-segments")
    write_table(data_dir, WEEKLY_REPORTS, rows[:2000])
    write_table(data_dir, WEEKLY_REPORTS, rows[2000:])
    return str(data_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "rare_segments_dir"])
def test_fitted_terms_match_reference_and_load_as_model(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    reports = brute_force.load_reports(data_dir)
    reference_model = ReferenceLogisticRegression(reports[reports.split == "train"])
    terms = models.fit_model_terms(spark, data_dir, str(tmp_path)).collect()
    assert {row.term: row.weight for row in terms} == close_to(reference_model.terms())
    risks = predict_risks(spark, tmp_path / "fitted_terms.parquet", data_dir)
    assert risks.to_numpy() == close_to(reference_model.predict(reports))


def test_logistic_model_scores_all_reports_and_reloads(spark, sample_dir, tmp_path):
    reports = brute_force.load_reports(sample_dir)
    result = index_by_company_week(
        models.logistic_risk_model(spark, sample_dir, str(tmp_path)).toPandas()
    )
    assert list(result.split) == list(reports.split)
    reference_model = ReferenceLogisticRegression(reports[reports.split == "train"])
    assert result[RISK].to_numpy() == close_to(reference_model.predict(reports))
    assert predict_risks(spark, tmp_path / "model", sample_dir).equals(result[RISK])


def test_walk_forward_backtest_has_no_label_leakage(spark, awkward_dir):
    reports = brute_force.load_reports(awkward_dir).query("split != 'unused'")
    result = index_by_company_week(
        models.walk_forward_backtest(spark, awkward_dir).toPandas()
    )
    assert list(result.index) == list(reports[reports.split == "test"].index)
    weeks = reports.index.get_level_values("week_start")
    for week_start, rows in result.groupby("week_start"):
        is_label_known = weeks <= week_start - timedelta(days=56)
        assert set(rows.training_rows) == {is_label_known.sum()}
        assert set(rows.trained_through) == {weeks[is_label_known].max().date()}
        expected = ReferenceLogisticRegression(reports[is_label_known]).predict(
            reports[weeks == week_start]
        )
        assert rows[RISK].to_numpy() == close_to(expected)


def test_backtest_risk_is_null_for_single_class_training_data(spark, tmp_path):
    write_table(
        tmp_path,
        WEEKLY_REPORTS,
        make_minimal_reports(14, lambda week_index: week_index >= 5),
    )
    result = (
        models.walk_forward_backtest(spark, str(tmp_path))
        .orderBy("week_start")
        .collect()
    )
    assert [row.training_rows for row in result] == [5, 6]
    assert [row[RISK] for row in result] == [None, close_to(1 / 6)]


def test_feature_sets_are_compared_on_held_out_weeks(spark, sample_dir):
    reports = brute_force.load_reports(sample_dir)
    train_pdf = reports[reports.split == "train"]
    reference_models = {
        "financial": ReferenceLogisticRegression(
            train_pdf, features=FINANCIAL_FEATURES, segment=False
        ),
        "behavioral": ReferenceLogisticRegression(
            train_pdf, features=BEHAVIORAL_FEATURES, segment=False
        ),
        "all": ReferenceLogisticRegression(train_pdf),
    }
    result = models.behavior_signal_value(spark, sample_dir).collect()
    assert {row[:2] for row in result} == {
        (n, s) for n in reference_models for s in ("validation", "test")
    }
    for feature_set, split, *metrics in result:
        rows = reports[reports.split == split]
        labels = rows[TARGET].to_numpy(float)
        risks = reference_models[feature_set].predict(rows)
        expected_metrics = (
            roc_auc(labels, risks),
            average_precision(labels, risks),
            np.mean((risks - labels) ** 2),
        )
        assert metrics == pytest.approx(
            [len(rows), labels.mean(), *expected_metrics], abs=1e-4
        )


def test_per_horizon_models_outperform_rule_score(spark, sample_dir, tmp_path):
    risks = training_jobs.multi_horizon_risk(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    scored_pdf = brute_force.load_reports(sample_dir).join(index_by_company_week(risks))
    for horizon in (4, 8, 12):
        target = f"bad_outcome_{horizon}w"
        split = scored_pdf[f"split_{horizon}w"]
        risk_col = f"risk_{horizon}w"
        reference_model = ReferenceLogisticRegression(
            scored_pdf[split == "train"], target
        )
        assert scored_pdf[risk_col].to_numpy() == close_to(
            reference_model.predict(scored_pdf)
        )
        test_pdf = scored_pdf[split == "test"]
        auc = roc_auc(test_pdf[target], test_pdf[risk_col])
        assert auc > max(
            0.70, roc_auc(test_pdf[target], -test_pdf.capital_ready_rule_score)
        )
        metrics = json.loads((tmp_path / target / "metrics.json").read_text())
        assert metrics["splits"]["test"]["roc_auc"] == close_to(auc)
        assert (
            training.load_model(spark, str(tmp_path / target / "model")).target
            == target
        )


@pytest.fixture(scope="module")
def boosted_run(spark, sample_dir, tmp_path_factory):
    """Run the training job with its default model and return the output directory and result."""
    output_dir = tmp_path_factory.mktemp("boosted")
    return (
        output_dir,
        training_jobs.train_and_score(spark, sample_dir, str(output_dir)).toPandas(),
    )


def test_boosted_model_saved_metrics_match_recomputed_metrics(
    spark, sample_dir, boosted_run
):
    output_dir, _ = boosted_run
    scored_pdf = brute_force.load_reports(sample_dir).join(
        predict_risks(spark, output_dir / "model", sample_dir)
    )
    assert scored_pdf[RISK].between(0, 1).all()
    metrics = json.loads((output_dir / "metrics.json").read_text())
    assert (metrics["kind"], metrics["target"]) == ("boosted", TARGET)
    assert metrics["feature_groups"]["behavioral"] == list(BEHAVIORAL_FEATURES)
    assert list(metrics["splits"]) == ["train", "validation", "test"]
    for split_name, split_metrics in metrics["splits"].items():
        rows = scored_pdf[scored_pdf.split == split_name].reset_index()
        assert split_metrics["row_count"] == len(rows)
        assert split_metrics["week_max"] == str(rows.week_start.max().date())
        assert split_metrics["roc_auc"] == close_to(roc_auc(rows[TARGET], rows[RISK]))
        assert split_metrics["average_precision"] == close_to(
            average_precision(rows[TARGET], rows[RISK])
        )
    assert metrics["splits"]["test"]["roc_auc"] >= 0.75


def test_published_scores_match_saved_model_and_are_sorted_descending(
    spark, sample_dir, boosted_run
):
    output_dir, latest_scores = boosted_run
    risks = predict_risks(spark, output_dir / "model", sample_dir)
    weeks = risks.index.get_level_values("week_start")
    assert index_by_company_week(latest_scores)[RISK].equals(
        risks[weeks == weeks.max()]
    )
    part_files = sorted((output_dir / "latest_scores.csv").glob("*.csv"))
    published_pdf = pd.concat(map(pd.read_csv, part_files))
    assert published_pdf.final_tier.is_monotonic_increasing
    assert published_pdf.capital_ready_score.is_monotonic_decreasing
    assert published_pdf[RISK].corr(published_pdf.capital_ready_rule_score) < 0


def test_boosting_ignores_test_labels_and_file_layout(
    spark, sample_dir, boosted_run, tmp_path
):
    first_test_week = TimeSplit.of(inputs.reports(spark, sample_dir)).parts["test"][0]
    rows = read_rows(sample_dir, WEEKLY_REPORTS)[::-1]
    for row in rows:
        if row["week_start"] >= first_test_week and row[TARGET] is not None:
            row[TARGET] = not row[TARGET]
    for file_index in range(3):
        write_table(tmp_path, WEEKLY_REPORTS, rows[file_index::3])
    partition_counts = [
        inputs.reports(spark, str(path)).rdd.getNumPartitions()
        for path in (sample_dir, tmp_path)
    ]
    assert partition_counts == [1, 3]
    flipped_pdf = index_by_company_week(
        models.boosted_risk_model(spark, str(tmp_path)).toPandas()
    )
    assert flipped_pdf[RISK].equals(
        predict_risks(spark, boosted_run[0] / "model", sample_dir)
    )


def test_boosting_outperforms_rule_score_on_large_test_set(spark, large_dir):
    features_df = inputs.load_reports_with_features(spark, large_dir)
    split = TimeSplit.of(features_df)
    test_pdf = (
        BoostedModel.fit(features_df, split)
        .predict(split.rows(features_df, "test"))
        .toPandas()
    )
    assert len(test_pdf) >= 5000
    rule_auc = roc_auc(test_pdf[TARGET], -test_pdf.capital_ready_rule_score)
    assert roc_auc(test_pdf[TARGET], test_pdf[RISK]) >= rule_auc + 0.03


def test_selects_best_tree_count_after_validation_loss_increase(spark):
    balanced_block = boosting.Block(
        np.zeros((1, 2), int), np.array([True, False]), np.ones(2)
    )
    trees = [
        boosting.Tree(values=[leaf_value]) for leaf_value in (-0.5, 1.0, -1.5, -0.1)
    ]
    assert (
        boosting.select_tree_count(
            spark.sparkContext.parallelize([balanced_block]), trees
        )
        == 3
    )


def test_high_cardinality_segments_are_learned_encoded_and_scored(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, WEEKLY_REPORTS)
    for i, row in enumerate(rows):
        row["company_segment"] = "failing" if row[TARGET] else f"niche {i}"
    write_table(tmp_path, WEEKLY_REPORTS, rows)
    features_df = inputs.load_reports_with_features(spark, str(tmp_path))
    split = TimeSplit.of(features_df)
    boosted_model = BoostedModel.fit(features_df, split, max_trees=3)
    for model in (training.train(features_df, split, "logistic"), boosted_model):
        test_pdf = model.predict(split.rows(features_df, "test")).toPandas()
        assert roc_auc(test_pdf[TARGET], test_pdf[RISK]) > 0.99
    matrix_df = models.model_matrix(spark, str(tmp_path)).where("split = 'train'")
    vector = matrix_df.first().segment_vector
    assert len(vector) > 2000 and sum(vector) == 1


def test_connected_company_training_uses_only_labeled_rows(spark, sample_dir, tmp_path):
    latest_scores = training_jobs.train_on_connected_companies(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    dataset = spark.read.parquet(f"{tmp_path}/weekly_dataset.parquet").toPandas()
    splits = json.loads((tmp_path / "metrics.json").read_text())["splits"]
    assert (
        sum(split["row_count"] for split in splits.values())
        == dataset.is_trainable_8w.sum()
    )
    in_train_period = dataset.week_start.astype(str) <= splits["train"]["week_max"]
    reference_model = ReferenceLogisticRegression(
        dataset[dataset.is_trainable_8w & in_train_period]
    )
    latest_week_pdf = index_by_company_week(
        dataset[dataset.week_start == dataset.week_start.max()]
    )
    assert index_by_company_week(latest_scores)[RISK].to_numpy() == close_to(
        reference_model.predict(latest_week_pdf)
    )
