"""NumPy routines for suffix deduplication: bucket assignment and radix sorting within buckets."""

from functools import cache
from typing import NamedTuple

import numpy as np

from tierline.llm.texts import Texts, mark_run_starts

# A radix digit and its group id must fit in one signed 64-bit sort key.
DIGIT_BYTES = 5
MAX_GROUPS = 2 ** (63 - 8 * DIGIT_BYTES)

# Number of windows hashed per block, small enough to fit in the CPU cache.
_BLOCK = 2**15

_BASE = 0x9E3779B97F4A7C15
_LOW_HALF = np.uint64(2**32 - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, as parallel arrays."""

    owner: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    anchor_offset: np.ndarray


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(count, pow(_BASE, -1, 2**64), np.uint64))
    return powers, inverse_powers * np.uint64(_BASE)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every ``length``-byte substring."""
    powers, inverse_powers = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(data) - length + 1
    ]


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the leftmost argmin of every ``span`` consecutive hashes, by their upper 32 bits."""
    minima = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_HALF).view(np.int64)


def find_anchored_runs(texts: Texts, window: int) -> Runs:
    """Group each text's consecutive windows into runs by anchor.

    The anchor is the window's minimizer: its quarter-length substring with the smallest hash. It
    depends only on the window's bytes, so identical windows have the same anchor at the same offset
    and can never be in the same run. ``first`` is relative to the start of text ``owner``, and
    ``anchor_offset`` to the start of the run's first window.
    """
    anchor_length = max(1, window // 4)
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    candidates = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(texts.data) - window + 1, _BLOCK):
        hashes = _rolling_hashes(
            texts.data[offset : offset + _BLOCK + window - 1], anchor_length
        )
        argmins = _sliding_argmin(hashes, window - anchor_length + 1)
        run_starts = np.flatnonzero(
            mark_run_starts(argmins) | is_text_start[offset : offset + len(argmins)]
        )
        candidates.append(
            np.stack(
                [
                    offset + run_starts,
                    offset + argmins[run_starts],
                    hashes[argmins[run_starts]].view(np.int64),
                ]
            )
        )
    candidates = np.concatenate(candidates, axis=1)
    start, anchor_pos, anchor = candidates[
        :, mark_run_starts(candidates[1]) | is_text_start[candidates[0]]
    ]

    owner = np.searchsorted(texts.offsets, start, side="right") - 1
    stop = np.minimum(
        np.append(start, len(texts.data))[1:], texts.offsets[owner + 1] - window + 1
    )
    runs = Runs(
        owner, start - texts.offsets[owner], stop - start, anchor, anchor_pos - start
    )
    return Runs(*(values[stop > start] for values in runs))


class SuffixSorter:
    """MSD radix sorter that orders a buffer's suffixes by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_bytes = np.ndarray(len(data), ">u8", padded, strides=(1,))
        self._depth = depth

    def ties(
        self, starts: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and final group ids of suffixes tied within a group at full depth.

        Each pass splits every group by the next digit. A suffix in a singleton group has its final
        rank and is excluded from later passes. The result is in sorted order.
        """
        if len(starts) >= MAX_GROUPS or groups.max(initial=0) >= MAX_GROUPS:
            raise ValueError(f"fewer than {MAX_GROUPS} suffixes can be sorted at once")
        for offset in range(0, self._depth, DIGIT_BYTES):
            unused_bits = np.uint64(64 - 8 * min(DIGIT_BYTES, self._depth - offset))
            digits = (self._eight_bytes[offset:][starts] >> unused_bits).astype(
                np.int64
            )
            keys = groups << 8 * DIGIT_BYTES | digits
            order = np.argsort(keys, kind="stable")
            is_group_start = mark_run_starts(keys[order])
            is_tied = ~is_group_start
            is_tied[:-1] |= ~is_group_start[1:]
            starts = starts[order[is_tied]]
            groups = np.cumsum(is_group_start[is_tied])
        return starts, groups
