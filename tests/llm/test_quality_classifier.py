"""Tests for the label model on votes of known accuracy and the classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.documents import make_documents_df, make_edge_case_rows, generate_prose
from tierline.llm import queries
from tierline.llm.quality_classifier import QualityClassifier, hashed_features
from tierline.llm.text_statistics import TextStatistics
from tierline.llm.texts import Texts
from tierline.llm.weak_labels import ABSTAIN, BAD, GOOD, LABELLERS, LabelModel


def test_label_model_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    shape = (100_000, len(LABELLERS))
    accuracy = np.linspace(0.6, 0.97, len(LABELLERS))
    is_good = rng.random(shape[0]) < 0.7
    votes = np.where((rng.random(shape) < accuracy) == is_good[:, None], GOOD, BAD)
    votes[rng.random(shape) < 0.4] = ABSTAIN
    patterns = votes @ 3 ** np.arange(len(LABELLERS))

    model = LabelModel.fit(*np.unique(patterns, return_counts=True))
    assert list(model.accuracies().values()) == pytest.approx(accuracy, abs=0.01)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert np.mean((model.posterior(patterns) > 0.5) == is_good) > np.mean(
        majority_vote == is_good
    )


@pytest.mark.parametrize("text", ["", "a", "a a", "a b a b", generate_prose(1)])
def test_features_are_independent_of_other_texts_in_chunk(text):
    def get_last_text_features(texts):
        offsets, buckets, values = hashed_features(
            TextStatistics(Texts.of(pa.array(texts)))
        )
        return dict(zip(buckets[offsets[-2] :], values[offsets[-2] :]))

    assert get_last_text_features([text]) == get_last_text_features(["b a", text, text])


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    train_df = queries.read_documents(spark, sample_dir).where("doc_id % 2 = 0")
    return QualityClassifier.train(train_df, training_documents=400)


def test_classifier_matches_ground_truth_on_held_out_documents(
    spark, sample_dir, classifier
):
    scores = classifier.score(
        queries.read_documents(spark, sample_dir).where("doc_id % 2 = 1")
    )
    eval_df = scores.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    keep_rates = eval_df.groupby("quality").kept.mean()
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.95


def test_edge_case_rows_get_valid_scores_and_blank_texts_score_zero(spark, classifier):
    scores = classifier.score(make_documents_df(spark, make_edge_case_rows())).collect()
    assert len(scores) == len(make_edge_case_rows()) - 1
    assert all(0 <= row.score <= 1 and 0 <= row.weak_label <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score == 0} == {1, 2, 3}
    assert len({row.score for row in scores if row.doc_id == 7}) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(
        spark, [(n, generate_prose(n, 30 + 5 * n)) for n in range(60)]
    )
    model = QualityClassifier.train(docs, training_documents=100)
    assert all(row.kept for row in model.score(docs).collect())
