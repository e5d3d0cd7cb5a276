"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

Each labelling function votes good or bad, or abstains. No ground truth is needed: expectation-
maximisation estimates each function's confusion matrix from their agreement (Dawid-Skene).
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tierline.llm.text_statistics import TextStatistics
from tierline.llm.texts import byte_set, mark_run_starts, count_per_segment

ABSTAIN, BAD, GOOD = range(3)

# Treat every non-ASCII byte as part of a letter so the labelling functions work for any script.
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))

# Pseudo-counts (abstain, bad, good) for bad and good texts, assuming better-than-chance accuracy.
_PRIOR_VOTES = np.array([[2.0, 4.0, 2.0], [2.0, 0.1, 6.0]])


@dataclass(frozen=True)
class LabellingFunction:
    """Threshold rule: good at or below ``good_up_to``, bad above ``bad_over``, else abstain."""

    name: str
    measure: Callable[[TextStatistics], np.ndarray]
    good_up_to: float
    bad_over: float

    def votes(self, statistics: TextStatistics) -> np.ndarray:
        """Return one vote per text. Texts with no words are always labelled bad."""
        values = np.where(statistics.n_words > 0, self.measure(statistics), math.inf)
        return np.select(
            [values <= self.good_up_to, values > self.bad_over], [GOOD, BAD], ABSTAIN
        )


def _per_word(count_fn: Callable[[TextStatistics], np.ndarray | int]) -> Callable:
    return lambda statistics: count_fn(statistics) / np.maximum(statistics.n_words, 1)


def _uppercase_ratio(statistics: TextStatistics) -> np.ndarray:
    n_uppercase = statistics.count_bytes(string.ascii_uppercase.encode())
    return n_uppercase / np.maximum(statistics.count_bytes(_LETTERS), 1)


def _count_malformed_words(statistics: TextStatistics) -> np.ndarray:
    """Count words with no letters or with more than one non-letter character."""
    n_letters = statistics.bytes_per_distinct_word(_LETTERS)
    n_non_letters = statistics.vocabulary.lengths - n_letters
    return statistics.sum_over_words((n_letters == 0) | (n_non_letters > 1))


def _count_non_letters(statistics: TextStatistics) -> np.ndarray:
    return statistics.count_bytes(bytes(set(range(256)) - set(_LETTERS)))


def _count_consecutive_repeats(statistics: TextStatistics) -> np.ndarray:
    return count_per_segment(
        ~mark_run_starts(statistics.own_word_ids), statistics.word_offsets
    )


def _repetition_score(statistics: TextStatistics) -> np.ndarray:
    """Return sqrt(word count) / distinct word count, which stays low for prose of any length."""
    is_first_occurrence = mark_run_starts(
        np.maximum.accumulate(statistics.own_word_ids)
    )
    n_distinct = count_per_segment(is_first_occurrence, statistics.word_offsets)
    return np.sqrt(statistics.n_words) / np.maximum(n_distinct, 1)


def _mean_sentence_length(statistics: TextStatistics) -> np.ndarray:
    words = statistics.vocabulary
    n_sentences = statistics.sum_over_words(
        byte_set(b".!?")[words.data[words.offsets[1:] - 1]]
    )
    return statistics.n_words / np.maximum(n_sentences, 1)


LABELLERS = (
    LabellingFunction(
        "brevity", _per_word(lambda _: 1), good_up_to=1 / 50, bad_over=1 / 4
    ),
    LabellingFunction(
        "symbols", _per_word(lambda s: s.n_symbols), good_up_to=0.02, bad_over=0.2
    ),
    LabellingFunction(
        "non_letters", _per_word(_count_non_letters), good_up_to=0.3, bad_over=0.5
    ),
    LabellingFunction(
        "odd_words", _per_word(_count_malformed_words), good_up_to=0.1, bad_over=0.3
    ),
    LabellingFunction("capitals", _uppercase_ratio, good_up_to=0.15, bad_over=0.4),
    LabellingFunction(
        "phrases", _per_word(lambda s: s.n_repeat_words), good_up_to=0.1, bad_over=0.5
    ),
    LabellingFunction(
        "lines", _per_word(lambda s: s.n_dup_lines), good_up_to=0.002, bad_over=0.05
    ),
    LabellingFunction(
        "stutters", _per_word(_count_consecutive_repeats), good_up_to=0.1, bad_over=0.3
    ),
    LabellingFunction("monotony", _repetition_score, good_up_to=0.25, bad_over=0.55),
    LabellingFunction(
        "sentence_length", _mean_sentence_length, good_up_to=40, bad_over=100
    ),
)

_PLACE_VALUES = 3 ** np.arange(len(LABELLERS))


def encode_vote_patterns(statistics: TextStatistics) -> np.ndarray:
    """Encode each text's votes as a base-3 integer with one digit per labelling function."""
    return _PLACE_VALUES @ np.stack(
        [labeller.votes(statistics) for labeller in LABELLERS]
    )


def _one_hot_votes(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] // _PLACE_VALUES % 3)[:, :, None] == np.arange(3)


@dataclass(frozen=True)
class LabelModel:
    """Class prior of good texts and ``vote_rates[labeller, true_label, vote]``; label 1 is good."""

    good_share: float
    vote_rates: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, given each vote pattern."""
        log_likelihood_ratios = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])
        log_odds = np.einsum(
            "plv,lv->p", _one_hot_votes(patterns), log_likelihood_ratios
        )
        log_odds += math.log(self.good_share / (1 - self.good_share))
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    def accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = (
            self.vote_rates * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        accuracy = (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[
            :, :, [BAD, GOOD]
        ].sum(axis=(1, 2))
        return {
            labeller.name: float(rate) for labeller, rate in zip(LABELLERS, accuracy)
        }

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation from the number of texts per vote pattern.

        Texts with at least two bad votes are initialised as bad.
        """
        votes = _one_hot_votes(patterns)
        p_good = (votes[:, :, BAD].sum(axis=1) < 2).astype(float)
        for _ in range(max_iter):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("tp,plv->ltv", class_counts, votes) + _PRIOR_VOTES
            good_share = (class_counts[1].sum() + 1) / (class_counts.sum() + 2)
            model = cls(
                good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model
