"""Sentence-level kernel SVM trained on text-level labels (multiple-instance learning).

Every sentence of a clean text is a negative example. A toxic text has at least one toxic sentence,
so training alternates between fitting the model and using it to select those sentences. For
single-sentence texts this reduces to a standard SVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierline.llm.string_kernel import Landmarks, Sentences, SubsequenceKernel
from tierline.llm.texts import (
    Texts,
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_LOG_RATIO_HASH_BITS = 22
_PRIOR_TEXTS = 6

# Bounds the size of the fitted model, which is broadcast.
_MAX_LANDMARK_BYTES = 200


@dataclass(frozen=True)
class SvmSettings:
    """SVM training hyperparameters.

    Each round adds the ``examples_per_round`` hardest negatives. Its positives are the top-scoring
    sentence of each toxic text, plus up to ``examples_per_round`` others whose margin is closer to
    their text's maximum than to the ``clean_quantile`` of clean margins. One in ``disguise_every``
    positives is augmented with an obfuscated copy that has a byte inserted into each word.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 512
    penalty: float = 10.0
    rounds: int = 3
    examples_per_round: int = 1500
    clean_quantile: float = 0.999
    disguise_every: int = 8


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _document_frequencies(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Count the clean texts (row 0) and toxic texts (row 1) that contain each distinct word."""
    text_ids = sentences.owner[offsets_to_segment_ids(sentences.offsets)]
    pairs = np.sort(text_ids << 32 | sentences.word_ids)
    text_ids, word_ids = np.divmod(pairs[mark_run_starts(pairs)], 2**32)
    size = len(sentences.vocabulary)
    return np.bincount(
        is_toxic[text_ids] * size + word_ids, minlength=2 * size
    ).reshape(2, size)


def _toxicity_log_ratios(
    words: Texts, counts: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Return the mean toxic-to-clean log-likelihood ratio of each word's subsequences."""

    def iter_hashed_features():
        for word_ids, codes, weights in kernel.features(words):
            buckets = (
                codes.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _LOG_RATIO_HASH_BITS
            )
            yield word_ids, buckets.view(np.int64), weights

    class_priors = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
    freqs = np.full((2, 2**_LOG_RATIO_HASH_BITS), _PRIOR_TEXTS, np.float32)
    for word_ids, buckets, weights in iter_hashed_features():
        for label, prior in enumerate(class_priors):
            np.add.at(
                freqs[label],
                buckets,
                np.float32(counts[label, word_ids] * weights / prior),
            )
    log_ratios = np.log(freqs[1] / freqs[0])
    weighted_sum = np.zeros(len(words))
    total_weight = np.ones(len(words))
    for word_ids, buckets, weights in iter_hashed_features():
        weighted_sum += np.bincount(word_ids, weights * log_ratios[buckets], len(words))
        total_weight += np.bincount(word_ids, weights, len(words))
    return weighted_sum / total_weight


def _select_toxic_examples(
    margins: np.ndarray,
    text_ids: np.ndarray,
    in_toxic: np.ndarray,
    settings: SvmSettings,
) -> np.ndarray:
    is_text_start = mark_run_starts(text_ids)
    top_indices = np.lexsort([-margins, text_ids])[is_text_start]
    max_margins = margins[top_indices][np.cumsum(is_text_start) - 1]
    thresholds = (
        np.quantile(margins[~in_toxic], settings.clean_quantile) + max_margins
    ) / 2
    candidates = np.flatnonzero(in_toxic & (margins > thresholds))
    return np.union1d(
        top_indices[in_toxic[top_indices]], candidates[: settings.examples_per_round]
    )


def _with_inserted_byte(words: Texts) -> Texts:
    """Insert ``*`` in the middle of each word, where it breaks the most subsequences."""
    data = np.insert(words.data, words.offsets[:-1] + words.lengths // 2, ord("*"))
    return Texts(data, words.offsets + np.arange(len(words) + 1))


def fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize squared hinge loss plus ``penalty * ||w||^2`` and return the weights, bias last.

    Uses Newton's method: repeats least squares on the examples inside the margin until convergence.
    """
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

    def loss(weights: np.ndarray) -> float:
        return (
            np.sum(np.maximum(1 - labels * (design @ weights), 0) ** 2)
            + ridge @ weights**2
        )

    weights = np.zeros(len(ridge))
    while True:
        active = labels * (design @ weights) < 1
        support = design[active]
        target = np.linalg.solve(
            support.T @ support + np.diag(ridge), support.T @ labels[active]
        )
        best = min((weights + (target - weights) / 2**k for k in range(5)), key=loss)
        if loss(best) >= loss(weights) * (1 - 1e-4):
            return min(weights, best, key=loss)
        weights = best


def _fit_platt_scaling(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of a sigmoid that calibrates margins into probabilities."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    target = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    # Regularize weakly toward the SVM's decision boundary in case the fit is underdetermined.
    prior = np.array([1.0, 0.0])
    params = np.zeros(2)
    for _ in range(30):
        predicted = _sigmoid(design @ params)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 0.1 * np.eye(2)
        params -= np.linalg.solve(
            hessian, design.T @ (predicted - target) + 0.1 * (params - prior)
        )
    return params


@dataclass(frozen=True)
class SentenceSvm:
    """Kernel SVM whose sentence margin is a weighted sum of landmark kernel values plus a bias."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    scaling: tuple[float, float] = (1.0, 0.0)

    def margins(self, sentences: Sentences) -> np.ndarray:
        word_scores = self.landmarks.expansion(sentences.vocabulary, self.coefficients)
        return self.bias + sentences.sums(word_scores)

    def _worst_margins(self, sentences: Sentences, n_texts: int) -> np.ndarray:
        max_margins = np.full(n_texts, self.bias)
        np.maximum.at(max_margins, sentences.owner, self.margins(sentences))
        return max_margins

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability from its max sentence margin, floored at bias."""
        slope, intercept = self.scaling
        return _sigmoid(
            slope * self._worst_margins(Sentences.of(texts), len(texts)) + intercept
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, settings: SvmSettings
    ) -> SentenceSvm:
        """Fit on labeled texts. If a class has no sentences, the model always predicts clean."""
        sentences = Sentences.of(texts)
        kernel = settings.kernel
        words = sentences.vocabulary.to_arrow()
        in_toxic = is_toxic[sentences.owner]
        if in_toxic.all() or not in_toxic.any():
            return cls(Landmarks(Texts.of(words[:0]), kernel), np.zeros(0), -1.0)

        counts = _document_frequencies(sentences, is_toxic)
        log_ratios = _toxicity_log_ratios(sentences.vocabulary, counts, kernel)
        eligible = np.flatnonzero(sentences.vocabulary.lengths <= _MAX_LANDMARK_BYTES)
        toxic_ids = _top_k_indices(log_ratios, eligible, settings.n_landmarks // 2)
        confusable_ids = _top_k_indices(
            log_ratios, eligible[counts[0, eligible] > 0], settings.n_landmarks // 2
        )
        landmark_ids = np.union1d(toxic_ids, confusable_ids)
        landmarks = Landmarks(Texts.of(words.take(landmark_ids)), kernel)
        whitening = landmarks.whitening()

        def nystroem_features(
            sentence_ids: np.ndarray, obfuscate: bool = False
        ) -> np.ndarray:
            lengths = np.diff(sentences.offsets)[sentence_ids]
            word_ids = sentences.word_ids[
                concat_ranges(sentences.offsets[sentence_ids], lengths)
            ]
            sentence_words = Texts.of(words.take(word_ids))
            if obfuscate:
                sentence_words = _with_inserted_byte(sentence_words)
            return (
                landmarks.kernel_rows(sentence_words, lengths_to_offsets(lengths))
                @ whitening
            )

        margins = np.maximum.reduceat(
            log_ratios[sentences.word_ids], sentences.offsets[:-1]
        )
        unused = ~in_toxic
        negative_features = np.empty((0, whitening.shape[1]))
        for _ in range(settings.rounds):
            hard_negatives = _top_k_indices(
                margins, np.flatnonzero(unused), settings.examples_per_round
            )
            unused[hard_negatives] = False
            negative_features = np.vstack(
                [negative_features, nystroem_features(hard_negatives)]
            )
            positives = _select_toxic_examples(
                margins, sentences.owner, in_toxic, settings
            )
            augmented = nystroem_features(
                positives[:: settings.disguise_every], obfuscate=True
            )
            features = np.vstack(
                [negative_features, nystroem_features(positives), augmented]
            )
            labels = np.where(
                np.arange(len(features)) < len(negative_features), -1.0, 1.0
            )
            weights = fit_squared_hinge(features, labels, settings.penalty)
            model = cls(landmarks, whitening @ weights[:-1], weights[-1])
            margins = model.margins(sentences)
        scaling = _fit_platt_scaling(
            model._worst_margins(sentences, len(texts)), is_toxic
        )
        return cls(landmarks, model.coefficients, model.bias, tuple(scaling))
