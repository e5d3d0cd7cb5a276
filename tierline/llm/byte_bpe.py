"""Byte-level BPE using dynamic programming over prefixes.

A token list is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to the
same two tokens. Each prefix of a text therefore has exactly one valid last token: the one that is
compatible with the last token of the preceding prefix. Storing these lets us recover an encoding by
backtracking, append by processing only the new bytes, and recompute only the prefixes near an edit.
"""

import base64
import math
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.corpus import select_keyed_texts, map_batches
from tierline.llm.texts import Texts
from tierline.llm.tokenizing import TOKEN_ID, WordCache, ids_as_binary

# Published pre-tokenization regex for the 50k byte-level vocabularies; tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHED_PAIRS = 2**18


class Vocabulary:
    """A ranked BPE vocabulary. The adjacent pair forming the lowest-ranked token merges first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks, self.pattern.pattern)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds all tokens ending at each byte of a Latin-1 string."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def may_follow(self) -> Callable[[int | None, int], bool]:
        """Cached check that the second token can follow the first (None means start of text)."""

        @lru_cache(_CACHED_PAIRS)
        def is_valid_pair(prev_id: int | None, token_id: int) -> bool:
            pair = [
                self.tokens[rank] for rank in (prev_id, token_id) if rank is not None
            ]
            parts = [bytes([value]) for value in b"".join(pair)]
            while merge_ranks := [
                self.ranks.get(a + b, math.inf) for a, b in pairwise(parts)
            ]:
                if (min_rank := min(merge_ranks)) == math.inf:
                    break
                pos = merge_ranks.index(min_rank)
                parts[pos : pos + 2] = [self.tokens[min_rank]]
            return parts == pair

        return is_valid_pair

    def encode(self, text: bytes) -> list[int]:
        """Encode each split-pattern match separately, as a single token id where possible."""
        ids = []
        for match in self.pattern.findall(text.decode(errors="surrogateescape")):
            piece = match.encode(errors="surrogateescape")
            ids += (
                [self.ranks[piece]]
                if piece in self.ranks
                else PrefixTable(self, piece).ids()
            )
        return ids


class PrefixTable:
    """The last token of each prefix of a byte string, updated incrementally on append and edit."""

    __slots__ = ("_last", "_text", "_vocabulary")

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self._vocabulary = vocabulary
        self._text = data.decode("latin-1")
        self._last: list[int | None] = [None]
        self._extend(len(data))

    def _extend(self, length: int) -> None:
        """Compute the last token of each remaining prefix up to ``length`` bytes."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        may_follow = vocabulary.may_follow
        n_processed = len(last_tokens) - 1
        scan_start = max(0, n_processed + 1 - vocabulary.longest)
        for end, (token_id, token_len) in vocabulary.matcher.iter(
            self._text[scan_start:length]
        ):
            if scan_start + end == n_processed and may_follow(
                last_tokens[-token_len], token_id
            ):
                last_tokens.append(token_id)
                n_processed += 1

    def append(self, data: bytes) -> None:
        """Append bytes without recomputing existing prefixes."""
        self._text += data.decode("latin-1")
        self._extend(len(self._text))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace bytes ``start:stop`` with ``data`` and return the number of prefixes recomputed.

        A prefix's last token depends only on the bytes and last tokens in a window the size of the
        longest token. Once a full window after the edit matches the old table, the rest does too.
        """
        if not 0 <= start <= stop <= len(self._text):
            raise ValueError(
                f"{start}:{stop} is not within the {len(self._text)} bytes"
            )
        old_table = self._last
        shift = len(data) - (stop - start)
        window = self._vocabulary.longest
        self._text = self._text[:start] + data.decode("latin-1") + self._text[stop:]
        self._last = old_table[: start + 1]
        length = start + len(data)
        while (length := length + window) < len(self._text):
            self._extend(length)
            old_stop = length + 1 - shift
            if self._last[-window:] == old_table[old_stop - window : old_stop]:
                self._last += old_table[old_stop:]
                return length - start
        self._extend(len(self._text))
        return len(self._text) - start

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or for the whole text by default."""
        tokens = self._vocabulary.tokens
        last_tokens = self._last
        ids = []
        pos = len(self._text) if length is None else length
        while pos:
            ids.append(last_tokens[pos])
            pos -= len(tokens[last_tokens[pos]])
        return ids[::-1]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row as ``doc_id`` and ``ids`` (little-endian 32-bit integers) without a shuffle.

    No special tokens are added. Null or empty text produces no token ids, duplicate rows are each
    encoded, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    cache = WordCache(
        vocabulary.encode, may_cut=vocabulary.pattern.pattern == SPLIT_PATTERN
    )
    encoder_bc = docs.sparkSession.sparkContext.broadcast(cache)

    def encode(batches):
        for doc_ids, ids, offsets in encoder_bc.value.encode_documents(batches):
            yield doc_ids, ids_as_binary(ids, offsets)

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return map_batches(texts, encode, "doc_id long, ids binary")


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    Null ``ids`` are treated as empty. An out-of-vocabulary id raises an error.
    """
    tokens_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode(batches):
        token_lookup = pa.array(tokens_bc.value, pa.large_binary())
        for batch in batches:
            for start in range(0, len(batch), 512):
                rows = batch.slice(start, 512)
                ids = Texts.of(rows["ids"])
                tokens = token_lookup.take(ids.data.view(TOKEN_ID))
                if tokens.null_count:
                    raise ValueError("an id has no token in the vocabulary")
                parts = Texts.of(tokens)
                decoded = Texts(
                    parts.data, parts.offsets[ids.offsets // TOKEN_ID.itemsize]
                )
                yield rows["doc_id"], rows["ids"], decoded.to_arrow()

    filled_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(filled_df, decode, "doc_id long, ids binary, decoded binary")
