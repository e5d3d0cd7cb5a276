"""A file format that transposes blocks of token ids into byte or bit planes for compression.

The high bytes of ids are mostly zero while the low bytes have high entropy, so each plane is
compressed separately. All integers are little-endian. A file contains, in order:

- for each block of ``block_ids`` ids (the last may be shorter), one Zstandard frame per plane,
  least significant first: 4 byte planes, or 32 bit planes;
- the chunk index: the 64-bit byte offset of every frame, plus the end offset of the last;
- the document index: all 64-bit document ids, then each document's end offset in tokens;
- a fixed-size trailer with the counts, the layout and a magic number.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

from tierline.llm.tokenizing import TOKEN_ID

_MAGIC = b"IDPLANE1"

# Frame count, document count, ids per block, bits per plane and the magic number.
_TRAILER = struct.Struct("<QQII8s")

_POSITION = np.dtype("<i8")


@dataclass(frozen=True)
class Layout:
    """The block size in token ids and the plane width in bits (1 or 8)."""

    block_ids: int = 2**17
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a block has at least one id"
            )

    @property
    def n_planes(self) -> int:
        return 8 * TOKEN_ID.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token ids into a byte array with one row per plane."""
        id_bytes = ids.astype(TOKEN_ID).view(np.uint8).reshape(-1, TOKEN_ID.itemsize)
        if self.plane_bits == 8:
            return id_bytes.T
        return np.packbits(np.unpackbits(id_bytes, axis=1, bitorder="little").T, axis=1)

    def from_planes(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=n_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(TOKEN_ID).ravel()


class PlaneWriter:
    """Streaming document writer that buffers less than one block of ids between calls."""

    def __init__(self, stream: BinaryIO, layout: Layout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, TOKEN_ID)
        self._frames = [0]
        self._doc_ids: list[int] = []
        self._doc_ends: list[int] = []
        self.n_ids = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, where document ``i`` consists of ``ids[offsets[i]:offsets[i + 1]]``."""
        self._doc_ids += doc_ids.tolist()
        self._doc_ends += (self.n_ids + offsets[1:]).tolist()
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._frames.append(self._frames[-1] + len(frame))

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the trailer."""
        if len(self._pending):
            self._write_block()
        indexes = np.array([*self._frames, *self._doc_ids, *self._doc_ends], _POSITION)
        counts = (len(self._frames) - 1, len(self._doc_ids))
        layout = self._layout
        trailer = _TRAILER.pack(*counts, layout.block_ids, layout.plane_bits, _MAGIC)
        self._stream.write(indexes.tobytes() + trailer)


class PlaneReader:
    """Random-access reader. Document ``doc_ids[i]`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        trailer = self._read(max(trailer_offset, 0), _TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("this is not a complete file of token planes")
        n_frames, n_docs, block_ids, plane_bits, _ = _TRAILER.unpack(trailer)
        index_size = (n_frames + 1 + 2 * n_docs) * _POSITION.itemsize
        indexes = np.frombuffer(
            self._read(trailer_offset - index_size, index_size), _POSITION
        )
        self._frames, self.doc_ids, ends = np.split(
            indexes, [n_frames + 1, n_frames + 1 + n_docs]
        )
        self.offsets = np.concatenate([[0], ends])
        self.layout = Layout(block_ids, plane_bits)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _block(self, block_idx: int) -> np.ndarray:
        layout = self.layout
        bounds = self._frames[block_idx * layout.n_planes :][: layout.n_planes + 1]
        frames = self._read(int(bounds[0]), int(bounds[-1] - bounds[0]))
        planes = [
            np.frombuffer(self._decompressor.decompress(frames[start:stop]), np.uint8)
            for start, stop in pairwise(bounds - bounds[0])
        ]
        n_ids = min(
            layout.block_ids, int(self.offsets[-1]) - block_idx * layout.block_ids
        )
        return layout.from_planes(np.stack(planes), n_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``start:stop``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise ValueError(f"{start}:{stop} is not within the {self.offsets[-1]} ids")
        size = self.layout.block_ids
        blocks = [
            self._block(block_idx)
            for block_idx in range(start // size, -(-stop // size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID), *blocks])[start % size :][
            : stop - start
        ]
