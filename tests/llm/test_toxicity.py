"""Tests for the string kernel and the toxicity classifier on obfuscated and held-out insults."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.documents import make_documents_df, make_edge_case_rows, generate_prose
from tierline.functions.frames import create_local_df
from tierline.llm import queries
from tierline.llm.sentence_svm import fit_squared_hinge
from tierline.llm.string_kernel import Landmarks, Sentences, SubsequenceKernel
from tierline.llm.texts import Texts
from tierline.llm.toxicity import score_toxicity, train_toxicity

# Made-up insults for the test.
INSULTS = ["grobnitz", "wuffle", "zquorb"]

LABELS = "doc_id long, toxic int"


def reference_kernel(left, right, kernel):
    def compute_subsequence_weights(word):
        weights, word = Counter(), f" {word} "
        for indices in combinations(range(len(word)), kernel.length):
            if (
                skipped := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_skipped:
                weights["".join(word[i] for i in indices)] += kernel.decay**skipped
        return weights

    right_weights = compute_subsequence_weights(right)
    return sum(
        weight * right_weights[subsequence]
        for subsequence, weight in compute_subsequence_weights(left).items()
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(2, 3, 0.5)])
def test_kernel_values_expansions_and_nystroem_features_agree(kernel):
    words = ["banana", "bandana", "cabana", "a"]
    probe_words = ["bananas", "ba", "", "xbanxana"]
    landmarks = Landmarks(Texts.of(pa.array(words)), kernel)
    probes = Texts.of(pa.array(probe_words))
    expected = np.array(
        [[reference_kernel(a, b, kernel) for b in words] for a in probe_words]
    )
    assert landmarks.kernel_rows(probes, np.arange(5)) == pytest.approx(expected)
    assert landmarks.kernel_rows(probes, np.array([0, 4]))[0] == pytest.approx(
        expected.sum(axis=0)
    )
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    assert landmarks.expansion(probes, coefficients) == pytest.approx(
        expected @ coefficients
    )
    gram = landmarks.kernel_rows(landmarks.words, np.arange(5))
    features = gram @ landmarks.whitening()
    assert features @ features.T == pytest.approx(gram)


def test_sentence_words_are_normalized_and_deduplicated():
    sentences = Sentences.of(
        pa.array(["You, YOU f.o.o.l! S o m é fool", "", " ... ", "a", "b"])
    )
    words = (
        sentences.vocabulary.to_arrow()
        .take(sentences.word_ids)
        .cast(pa.string())
        .to_pylist()
    )
    actual = [
        words[start:stop]
        for start, stop in zip(sentences.offsets, sentences.offsets[1:])
    ]
    assert actual == [["you", "fool"], ["somé", "fool"], ["a"], ["b"]]
    assert sentences.owner.tolist() == [0, 0, 3, 4]


def test_squared_hinge_solver_converges_to_optimum():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=300) - 0.5)
    weights = fit_squared_hinge(features, labels, penalty=3.0)
    residuals = labels * np.maximum(
        1 - labels * (features @ weights[:-1] + weights[-1]), 0
    )
    assert [*(residuals @ features), residuals.sum()] == pytest.approx(
        [*(3 * weights[:-1]), 0], abs=1e-2
    )


@pytest.fixture(scope="module")
def machine(spark):
    rows = [
        (
            100 + n,
            f"{generate_prose(n, 20)} {INSULTS[n % 3]} {generate_prose(n + 500, 20)}",
        )
        for n in range(60)
    ]
    rows += [(1000 + n, generate_prose(1000 + n, 40)) for n in range(200)]
    labels = [(doc_id, int(doc_id < 1000)) for doc_id, _ in rows]
    labels += [
        (1, 1),
        (2, 0),
        (7, 0),
        (7, 0),
        (8, None),
        (None, 1),
        (100, 0),
        (2**63 - 1, 0),
    ]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows()])
    return train_toxicity(
        docs_df, create_local_df(spark, labels, LABELS), bytes_per_class=30_000
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, machine):
    obfuscated_insults = [
        "WUFFLE",
        "w u f f l e",
        "z.q.u.o.r.b",
        "grobxnitz",
        "gro-b*nitz!",
        "wuuffle",
    ]
    rows = [
        (n, f"{generate_prose(n, 30)} {word} {generate_prose(n + 9, 5)}")
        for n, word in enumerate(obfuscated_insults, 20)
    ]
    rows.append((30, f"{generate_prose(30, 50_000)} zquorb"))
    scores = score_toxicity(
        make_documents_df(spark, [*rows, *make_edge_case_rows()]), machine
    ).collect()
    assert {row.doc_id for row in scores if row.predicted} == {
        doc_id for doc_id, _ in rows
    }
    assert len(scores) == len(rows) + len(make_edge_case_rows()) - 1
    assert all(0 <= row.score <= 1 for row in scores)


@pytest.mark.parametrize("labels", [[], [(7, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, create_local_df(spark, labels, LABELS))
    )
    assert {row.predicted for row in scores_df.collect()} == {0}


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    scores_df = queries.string_kernel_toxicity(spark, large_dir).where("held_out")
    labelled_pdf = scores_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    positive_rate_by_label = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.9
