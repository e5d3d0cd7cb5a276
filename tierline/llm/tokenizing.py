"""Tokenization with a word-level cache, so an executor encodes each distinct word once."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tierline.llm.texts import Texts, byte_set, iter_chunks, is_space

# The dtype of token ids in binary columns and checksums.
TOKEN_ID = np.dtype("<u4")

ENCODING_CHUNK_BYTES = 6 * 2**20
CACHE_BYTES = 48 * 2**20

_LETTERS = byte_set(
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1))
)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_ENDS_WIDE_SPACE = byte_set(b"\xc2\x9a\x80\x81")

# Covers every type of split point with every type of adjacent character.
_PROBE = "It's one, two.\nThree,four.  Five.\n\n 6 78\t(nine)\r\né ñ.'s \xa0 camelCase Éß end. "

# A plain word consists of non-combining Latin letters, with an optional leading space.
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130)]))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_into_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split before whitespace runs, after a single line feed, and between a letter and "." or ",".

    All bytes are preserved. Returns the words and per-text offsets into them.
    """
    data = texts.data
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.logical_and(space_mask[1:], ~space_mask[:-1], out=is_boundary[1:-1])
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_ends + 1] = ~_ENDS_WIDE_SPACE[data[multibyte_ends - 1]]
    punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_positions] = _LETTERS[data[punctuation_positions - 1]]
    is_boundary[texts.offsets] = True
    line_starts = np.flatnonzero(is_boundary[:-2] & (data[:-1] == ord("\n"))) + 1
    is_boundary[line_starts] |= _LETTERS[data[line_starts]]
    offsets = np.flatnonzero(is_boundary)
    return Texts(data, offsets), np.searchsorted(offsets, texts.offsets)


class WordCache:
    """Encodes texts with ``encode_word``, caching up to ``max_bytes`` of words and their token ids.

    When broadcast, the cache persists across tasks in the same Python worker.
    """

    def __init__(
        self,
        encode_word: Callable[[bytes], list[int]],
        may_cut: bool = True,
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_word = encode_word
        self._may_cut = may_cut
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_each(self, words: Texts) -> pa.Array:
        data, ids, offsets = words.data.tobytes(), [], [0]
        for start, stop in pairwise(words.offsets.tolist()):
            ids += self._encode_word(data[start:stop])
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        words = pa.concat_arrays([self._words, words])
        ids = pa.concat_arrays([self._ids, ids])
        # Evict the newest entries first, since frequent words tend to appear early.
        n_retained = len(ids)
        while (
            n_retained
            and words[:n_retained].nbytes + ids[:n_retained].nbytes > self._max_bytes
        ):
            n_retained = n_retained * 3 // 4
        self._words, self._ids = words[:n_retained], ids[:n_retained]

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the input words so that it stays small as the cache grows.
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_each(Texts.of(new_words))
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets into them."""
        words, bounds = (
            split_into_words(texts) if self._may_cut else (texts, slice(None))
        )
        vocabulary, word_ids = words.distinct()
        word_tokens = self._ids_of_distinct(vocabulary.to_arrow()).take(word_ids)
        return word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[
            bounds
        ].astype(np.int64)

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (doc ids, token ids, offsets) per chunk, appending any ``end_id`` to each text."""
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = self.encode(Texts.of(chunk["text"]))
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets += np.arange(len(offsets))
            yield chunk["doc_id"].to_numpy(), ids, offsets


def ids_as_binary(
    ids: np.ndarray, offsets: np.ndarray, dtype: np.dtype = TOKEN_ID
) -> pa.Array:
    """Pack each segment of ``ids`` into one binary value."""
    return Texts(
        ids.astype(dtype, copy=False).view(np.uint8), offsets * dtype.itemsize
    ).to_arrow()


class _SerializableTokenizer:
    """Wrapper around ``tokenizers.Tokenizer`` that is pickled as its JSON definition."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __reduce__(self) -> tuple:
        return _SerializableTokenizer, (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _apply_model(self) -> Callable:
        return self._tokenizer.model.tokenize

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    @cached_property
    def _prepared_characters(self) -> dict[int, str]:
        """Translation table from plain-word characters to their normalized, pre-tokenized form."""
        table = {letter: self._prepared(letter) for letter in _LATIN_LETTERS}
        return str.maketrans(
            table | {" ": self._prepared(" a").removesuffix(table["a"])}
        )

    def encode_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def encode_word(self, word: bytes) -> list[int]:
        """Encode like ``encode_text``, but call the model directly on plain words (3x faster)."""
        text = word.decode(errors="replace")
        if not _PLAIN_WORD.fullmatch(text):
            return self.encode_text(word)
        return [
            token.id
            for token in self._apply_model(text.translate(self._prepared_characters))
        ]


def load_tokenizer(path: str) -> WordCache:
    """Load an encoder from a ``tokenizers`` file, treating special tokens in input as plain text.

    A probe text checks that the tokenizer splits words as common BPE tokenizers do. If it does
    not, the encoder falls back to encoding whole texts.
    """
    tokenizer = _SerializableTokenizer(Path(path).read_text(encoding="utf-8"))
    probe_ids, _ = WordCache(tokenizer.encode_word).encode(Texts.of(pa.array([_PROBE])))
    if probe_ids.tolist() == tokenizer.encode_text(_PROBE.encode()):
        return WordCache(tokenizer.encode_word)
    return WordCache(tokenizer.encode_text, may_cut=False)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast the tokenizer, so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(load_tokenizer(path))
