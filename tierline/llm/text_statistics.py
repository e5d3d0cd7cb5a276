"""Exact counts for text quality filtering: words, symbols, duplicate lines and repeated n-grams."""

from functools import cached_property

import numpy as np

from tierline.llm.texts import (
    Texts,
    byte_set,
    mark_run_starts,
    count_per_segment,
    is_space,
    lengths_to_offsets,
    offsets_to_segment_ids,
    factorize_pairs,
)

SYMBOLS = b"#*$%&|<>"

# Must be a power of two, since n-gram ids are computed by prefix doubling.
PHRASE_WORDS = 8


def count_occurrences(ids: np.ndarray) -> np.ndarray:
    """Return the frequency of each element in an array of small non-negative integers."""
    return np.bincount(ids)[ids]


def _double_phrase_length(ngram_ids: np.ndarray, length: int) -> np.ndarray:
    """Given first-occurrence indices of ``length``-word n-grams, return those for twice the length.

    An n-gram can only repeat if both its halves do, so few need to be compared in typical prose.
    """
    is_repeated = count_occurrences(ngram_ids) > 1
    starts = np.flatnonzero(is_repeated[:-length] & is_repeated[length:])
    pair_ids = factorize_pairs(ngram_ids[starts], ngram_ids[starts + length])
    doubled_ids = np.arange(len(ngram_ids) - length)
    doubled_ids[starts] = starts[mark_run_starts(np.maximum.accumulate(pair_ids))][
        pair_ids
    ]
    return doubled_ids


class TextStatistics:
    """Per-text counts for a batch. Words are case-sensitive and split on ASCII whitespace."""

    def __init__(self, texts: Texts) -> None:
        self.texts = texts
        words, self.word_offsets = texts.words()
        self.vocabulary, self.word_ids = words.distinct()
        self.word_owner = offsets_to_segment_ids(self.word_offsets)
        self.n_words = np.diff(self.word_offsets)

    def sum_over_words(self, vocab_counts: np.ndarray) -> np.ndarray:
        """Sum ``vocab_counts``, one value per ``vocabulary`` entry, over each text's words."""
        return np.diff(
            lengths_to_offsets(vocab_counts.take(self.word_ids))[self.word_offsets]
        )

    def bytes_per_distinct_word(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes matching ``byte_values`` in each ``vocabulary`` entry."""
        mask = byte_set(byte_values).take(self.vocabulary.data)
        return np.diff(lengths_to_offsets(mask)[self.vocabulary.offsets])

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes matching ``byte_values`` in each text's words."""
        return self.sum_over_words(self.bytes_per_distinct_word(byte_values))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words, counted as UTF-8 non-continuation bytes."""
        return self.count_bytes(bytes([*range(0x80), *range(0xC0, 0x100)]))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count_bytes(SYMBOLS)

    @cached_property
    def own_word_ids(self) -> np.ndarray:
        """Batch-wide index of each word's first occurrence within the same text."""
        sorted_keys = np.sort(
            self.word_ids.astype(np.int64) << 32 | np.arange(len(self.word_ids))
        )
        positions = sorted_keys & 2**32 - 1
        is_group_start = mark_run_starts(sorted_keys >> 32) | mark_run_starts(
            self.word_owner[positions]
        )
        ids = np.empty_like(positions)
        ids[positions] = positions[np.flatnonzero(is_group_start)][
            np.cumsum(is_group_start) - 1
        ]
        return ids

    @cached_property
    def own_pair_ids(self) -> np.ndarray:
        """The bigram equivalent of ``own_word_ids``."""
        return _double_phrase_length(self.own_word_ids, 1)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        lines, offsets = self.texts.split(self.texts.data == ord("\n"))
        distinct_lines, line_ids = lines.distinct()
        mask = np.logical_or.reduceat(
            ~is_space(distinct_lines.data), distinct_lines.offsets[:-1]
        )[line_ids]
        _, first_indices = np.unique(
            factorize_pairs(offsets_to_segment_ids(offsets), line_ids),
            return_index=True,
        )
        mask[first_indices] = False
        return count_per_segment(mask, offsets)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a ``PHRASE_WORDS``-word n-gram repeated in the same text."""
        ngram_ids, length = self.own_pair_ids, 2
        while length < PHRASE_WORDS:
            ngram_ids = _double_phrase_length(ngram_ids, length)
            length = 2 * length
        # An n-gram spanning two texts contains ids from both, so it cannot match any other.
        is_repeated = count_occurrences(ngram_ids) > 1
        is_covered = np.zeros(len(self.word_ids), bool)
        for offset in range(PHRASE_WORDS):
            is_covered[offset : offset + len(is_repeated)] |= is_repeated
        return count_per_segment(is_covered, self.word_offsets)
