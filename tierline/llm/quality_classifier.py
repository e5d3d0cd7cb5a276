"""Weakly supervised document quality classifier.

Heuristic labeling functions vote on every document, and a label model is fitted to the corpus-wide
vote pattern counts (see ``weak_labels``). Its posteriors are the soft labels for a logistic
regression on hashed word features, which generalizes to texts where most heuristics abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierline.llm.corpus import DOCUMENT_KEY, select_keyed_texts, map_batches
from tierline.llm.text_statistics import TextStatistics, count_occurrences
from tierline.llm.texts import (
    Texts,
    mark_run_starts,
    iter_chunks,
    offsets_to_segment_ids,
)
from tierline.llm.weak_labels import LabelModel, encode_vote_patterns

FEATURE_BITS = 16
TRAINING_DOCUMENTS = 20_000

_DOCUMENTS_PER_TASK = 2_500

# Character class of each byte: "a" for lowercase and non-ASCII, "A" for uppercase, "0" for digits.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _bucket(values: np.ndarray, feature_group: int) -> np.ndarray:
    hashes = (values.astype(np.uint64) << 2 | feature_group) * 0x9E3779B97F4A7C15
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def hashed_features(stats: TextStatistics) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR form as offsets, buckets and values.

    Each word contributes four features: the word itself, its shape (the character classes of its
    first byte and last two bytes), its frequency in the text, and the count of the bigram it ends.
    Values are ``sqrt(count / n_words)``.
    """
    words = stats.vocabulary
    word_ids = stats.word_ids
    local_word_ids = stats.own_word_ids
    word_bytes = words.to_arrow().to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(words)
    )
    first = words.offsets[:-1]
    last = words.offsets[1:] - 1
    classes = [
        _BYTE_CLASSES[words.data[pos]]
        for pos in (first, np.maximum(first, last - 1), last)
    ]
    bigram_counts = np.zeros_like(local_word_ids)
    bigram_counts[1:] = count_occurrences(stats.own_pair_ids)
    feature_groups = (
        _bucket(word_hashes, 0)[word_ids],
        _bucket(classes[0] << 16 | classes[1] << 8 | classes[2], 1)[word_ids],
        _bucket(
            20
            * (count_occurrences(local_word_ids) - 1)
            // stats.n_words[stats.word_owner],
            2,
        ),
        _bucket(np.minimum(bigram_counts, 4) * ~mark_run_starts(stats.word_owner), 3),
    )
    flat_indices, counts = np.unique(
        np.concatenate(
            [stats.word_owner << FEATURE_BITS | group for group in feature_groups]
        ),
        return_counts=True,
    )
    text_ids = flat_indices >> FEATURE_BITS
    buckets = flat_indices & 2**FEATURE_BITS - 1
    offsets = np.searchsorted(text_ids, np.arange(len(stats.texts) + 1))
    return offsets, buckets, np.sqrt(counts / stats.n_words[text_ids])


def _fit_label_model(texts: DataFrame) -> tuple[LabelModel, int]:
    """Fit the label model on all texts and return it with the text count."""

    def count_patterns(batches):
        for chunk in iter_chunks(batches):
            patterns = encode_vote_patterns(TextStatistics(Texts.of(chunk["text"])))
            yield np.unique(patterns, return_counts=True)

    # Safe to collect: n labeling functions produce at most 3**n distinct vote patterns.
    partial_counts = map_batches(
        texts.select("text"), count_patterns, "pattern long, n long"
    )
    totals = partial_counts.groupBy("pattern").sum("n").toArrow().sort_by("pattern")
    patterns, counts = (column.to_numpy() for column in totals.columns)
    return LabelModel.fit(patterns, counts), int(counts.sum())


def _training_rows(texts: DataFrame, label_model: LabelModel) -> DataFrame:
    """Return each text's feature vector and posterior probability of being high quality."""

    def label_texts(batches):
        for chunk in iter_chunks(batches):
            stats = TextStatistics(Texts.of(chunk["text"]))
            offsets, buckets, values = hashed_features(stats)
            sparse_vectors = pa.StructArray.from_arrays(
                [
                    np.zeros(len(chunk), np.int8),
                    np.full(len(chunk), 2**FEATURE_BITS, np.int32),
                    pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
                    pa.ListArray.from_arrays(offsets, values),
                ],
                VectorUDT.sqlType().names,
            )
            posterior = label_model.posterior(encode_vote_patterns(stats))
            yield *chunk.select(DOCUMENT_KEY).columns, posterior, sparse_vectors

    schema = StructType.fromDDL("doc_id long, text_key int, posterior double")
    return map_batches(texts, label_texts, schema.add("features", VectorUDT()))


@dataclass(frozen=True)
class QualityClassifier:
    """A corpus's label model and the linear classifier trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        training_documents: int = TRAINING_DOCUMENTS,
        penalty: float = 1e-4,
    ) -> QualityClassifier:
        """Fit the label model on all documents and the classifier on a sample.

        About ``training_documents`` rows are sampled by a hash of id and text. If the sample is
        empty, the classifier predicts a constant 0.5.
        """
        texts = select_keyed_texts(docs)
        label_model, n_docs = _fit_label_model(texts)
        sample_df = texts.filter(
            f"pmod(xxhash64(doc_id, text_key), {max(n_docs, 1)}) < {training_documents}"
        )
        train_df = _training_rows(sample_df, label_model)
        train_df = train_df.repartition(
            -(-training_documents // _DOCUMENTS_PER_TASK)
        ).persist()
        try:
            if train_df.count() == 0:
                return cls(label_model, np.zeros(2**FEATURE_BITS), 0.0)
            # Expand each soft label into a positive and a negative row, weighted by probability.
            examples_df = train_df.selectExpr(
                "features",
                "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)",
            ).selectExpr("features", "label", "greatest(weight, 1e-3D) AS weight")
            model = LogisticRegression(
                weightCol="weight",
                regParam=penalty,
                standardization=False,
                maxIter=40,
                tol=1e-4,
            ).fit(examples_df)
        finally:
            train_df.unpersist()
        return cls(label_model, model.coefficients.toArray(), model.intercept)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score``, ``kept`` (``score >= threshold``) and ``weak_label``.

        Null texts and texts without words score 0, and identical texts get identical scores. Rows
        with a null id and all other columns are dropped. Does not shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(batches):
            model = broadcast_model.value
            for chunk in iter_chunks(batches):
                stats = TextStatistics(Texts.of(chunk["text"]))
                offsets, buckets, values = hashed_features(stats)
                terms = model.weights[buckets] * values
                log_odds = model.intercept + np.bincount(
                    offsets_to_segment_ids(offsets), terms, len(chunk)
                )
                scores = (0.5 + 0.5 * np.tanh(log_odds / 2)) * (stats.n_words > 0)
                weak_labels = model.label_model.posterior(encode_vote_patterns(stats))
                yield chunk["doc_id"], scores, scores >= threshold, weak_labels

        schema = "doc_id long, score double, kept boolean, weak_label double"
        return map_batches(
            select_keyed_texts(docs).drop("text_key"), score_texts, schema
        )
