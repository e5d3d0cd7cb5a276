"""Gap-weighted subsequence kernel for words, and for sentences represented as sets of words.

Word similarity is a weighted count of shared byte subsequences, where the weight decays with each
skipped byte (Lodhi et al.). The kernel between two sentences is the sum over all their word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.texts import (
    Texts,
    byte_set,
    mark_run_starts,
    count_per_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    factorize_pairs,
    concat_ranges,
)

# Longer sentences are split so that texts without sentence punctuation get comparable scores.
MAX_SENTENCE_WORDS = 8

_PUNCTUATION = byte_set(
    bytes(value for value in range(0x80) if not chr(value).isalnum())
)
_ENDS_SENTENCE = byte_set(b".!?")

Features = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Sentences:
    """A batch of tokenized sentences. Sentence ``i`` is ``word_ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: Texts
    word_ids: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split into sentences, lowercase, strip punctuation and merge runs of one-letter words."""
        words, word_offsets = Texts.of(pc.utf8_lower(texts)).words()
        text_ids = offsets_to_segment_ids(word_offsets)
        is_start = mark_run_starts(text_ids)
        is_start[1:] |= _ENDS_SENTENCE[words.data[words.offsets[1:-1] - 1]]

        is_punct = _PUNCTUATION[words.data]
        n_bytes = words.lengths - count_per_segment(is_punct, words.offsets)
        n_chars = n_bytes - count_per_segment(words.data >> 6 == 0b10, words.offsets)
        nonempty = np.flatnonzero(n_bytes)
        is_single_char = n_chars[nonempty] == 1
        token_starts = nonempty[
            mark_run_starts(text_ids[nonempty])
            | mark_run_starts(is_single_char)
            | ~is_single_char
        ]
        byte_offsets = lengths_to_offsets(n_bytes)
        tokens = Texts(
            words.data[~is_punct],
            np.append(byte_offsets[token_starts], byte_offsets[-1]),
        )
        vocabulary, word_ids = tokens.distinct()

        positions = np.arange(len(token_starts))
        sentence_starts = np.maximum.accumulate(
            positions * mark_run_starts(np.cumsum(is_start)[token_starts])
        )
        is_start = (positions - sentence_starts) % MAX_SENTENCE_WORDS == 0
        is_new_word = mark_run_starts(
            np.maximum.accumulate(factorize_pairs(np.cumsum(is_start), word_ids))
        )
        offsets = np.append(np.flatnonzero(is_start[is_new_word]), is_new_word.sum())
        return cls(
            vocabulary, word_ids[is_new_word], offsets, text_ids[token_starts[is_start]]
        )

    def __len__(self) -> int:
        return len(self.owner)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per ``vocabulary`` entry, over each sentence."""
        return np.add.reduceat(word_values[self.word_ids], self.offsets[:-1])


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel on subsequences of ``length`` bytes (2 to 7) that skip up to ``max_skipped`` bytes."""

    length: int = 5
    max_skipped: int = 2
    decay: float = 0.8

    def features(self, words: Texts) -> Iterator[Features]:
        """Yield word indices, integer-encoded subsequences and weights for each gap pattern.

        Words are padded with a space on both sides so that features capture word boundaries.
        """
        padded = words.framed(b" ", b" ")
        byte_to_word = offsets_to_segment_ids(padded.offsets)
        remaining = padded.offsets[byte_to_word + 1] - np.arange(len(byte_to_word))
        for n_skipped in range(self.max_skipped + 1):
            span = self.length + n_skipped
            starts = np.flatnonzero(remaining >= span)
            span_bytes = [padded.data[pos:][starts] for pos in range(span)]
            word_ids = byte_to_word[starts]
            weights = np.full(len(starts), self.decay**n_skipped)
            for inner_positions in combinations(range(1, span - 1), self.length - 2):
                codes = np.zeros(len(starts), np.int64)
                for pos in (0, *inner_positions, span - 1):
                    codes <<= 8
                    codes |= span_bytes[pos]
                yield word_ids, codes, weights


class Landmarks:
    """Landmark words with an inverted subsequence index that avoids pairwise kernel evaluation."""

    def __init__(self, words: Texts, kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = words, kernel
        word_ids, codes, weights = map(np.concatenate, zip(*kernel.features(words)))
        self._codes, feature_ids = np.unique(codes, return_inverse=True)
        pairs, pair_ids = np.unique(feature_ids << 32 | word_ids, return_inverse=True)
        self._feature, self._landmark = np.divmod(pairs, 2**32)
        self._weight = np.bincount(pair_ids, weights)
        self._offsets = lengths_to_offsets(np.bincount(self._feature))

    def __len__(self) -> int:
        return len(self.words)

    def _shared(self, words: Texts) -> Iterator[Features]:
        landmark_codes = pa.array(self._codes)
        for word_ids, codes, weights in self.kernel.features(words):
            feature_ids = pc.index_in(codes, landmark_codes).fill_null(-1).to_numpy()
            matches = np.flatnonzero(feature_ids >= 0)
            yield word_ids[matches], feature_ids[matches], weights[matches]

    def kernel_rows(self, words: Texts, offsets: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the segments of ``words`` and the landmarks."""
        segment_ids = offsets_to_segment_ids(offsets)
        shape = (len(offsets) - 1, len(self))
        matrix = np.zeros(shape[0] * shape[1])
        for word_ids, feature_ids, weights in self._shared(words):
            counts = self._offsets[feature_ids + 1] - self._offsets[feature_ids]
            postings = concat_ranges(self._offsets[feature_ids], counts)
            flat_indices = (
                np.repeat(segment_ids[word_ids] * len(self), counts)
                + self._landmark[postings]
            )
            np.add.at(
                matrix,
                flat_indices,
                np.repeat(weights, counts) * self._weight[postings],
            )
        return matrix.reshape(shape)

    def expansion(self, words: Texts, coefficients: np.ndarray) -> np.ndarray:
        """Return the coefficient-weighted sum of each word's kernel values with the landmarks."""
        feature_scores = np.bincount(
            self._feature, coefficients[self._landmark] * self._weight
        )
        word_scores = np.zeros(len(words))
        for word_ids, feature_ids, weights in self._shared(words):
            word_scores += np.bincount(
                word_ids, weights * feature_scores[feature_ids], len(words)
            )
        return word_scores

    def whitening(self) -> np.ndarray:
        """Return the Gram matrix's inverse square root, mapping kernel rows to Nystroem features."""
        gram = self.kernel_rows(self.words, np.arange(len(self) + 1))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        above_tolerance = eigenvalues > 1e-8 * eigenvalues.max(initial=0)
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
