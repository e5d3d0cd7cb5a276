"""Batches of byte strings as flat NumPy arrays, for vectorized byte and word operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, which caps the row count in chunks of very short texts.
_ROW_BYTES = 256


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of at most ``max_bytes`` of ``text``, not counting the last row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        chunk_starts = np.flatnonzero(
            mark_run_starts(row_offsets // max_bytes)
        ).tolist()
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values starting at ``starts[i]``, ``step`` apart."""
    offsets = lengths_to_offsets(counts)
    return (
        np.repeat(starts - offsets[:-1] * step, counts) + np.arange(offsets[-1]) * step
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of 32-bit ids as integer codes, assigned in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def byte_set(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def framed(self, prefix: bytes, suffix: bytes) -> Texts:
        """Add ``prefix`` and ``suffix`` to each string."""
        prefix_scalar, suffix_scalar, separator = (
            pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
        )
        return Texts.of(
            pc.binary_join_element_wise(
                prefix_scalar, self.to_arrow(), suffix_scalar, separator
            )
        )

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Dictionary-encode into distinct strings, in first-seen order, and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of runs of true values, split at string boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def split(self, separator_mask: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split on separators and return the non-empty parts and per-string offsets into them."""
        content_mask = ~separator_mask
        starts, stops = self.stretches(content_mask)
        parts = Texts(self.data[content_mask], lengths_to_offsets(stops - starts))
        return parts, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[Texts, np.ndarray]:
        """Split on ASCII whitespace (see ``split``)."""
        return self.split(is_space(self.data))

    def big_endian(self, width: int) -> np.ndarray:
        """Read a big-endian integer of ``width`` bytes (at most seven) at every byte offset."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        values = np.ndarray(len(self.data), ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        values >>= np.uint64(64 - 8 * width)
        return values.view(np.int64)
