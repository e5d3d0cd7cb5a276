"""Byte-level interpolated modified Kneser-Ney models, trained on a full corpus with Spark.

Byte-level models need no tokenizer for any language and are small enough to skip pruning. Multiple
models share one table: each text carries the numeric id of the model it trains or is scored by. The
table is stored as arrays sorted by a 64-bit hash of model and n-gram. Hashes are uniformly
distributed, so their leading bits locate an entry to within a few probes.

An n-gram is encoded as a leading 1 bit followed by its bytes, so its context is ``code >> 8``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.llm.corpus import make_batch_builder, map_batches, materialize
from tierline.llm.texts import (
    Texts,
    mark_run_starts,
    iter_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tierline.operators.lookup import join_lookup

MAX_ORDER = 6

# At 20 bytes per entry, this uses 160 MB in each Python worker.
MAX_BROADCAST_ENTRIES = 8_000_000

# Discounts for counts of 1, 2 and 3+, used when a model has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_CHUNK_BYTES = 2**20
_BLOCK_BYTES = 2**25
_NGRAM_MERGE_BATCH_SIZE = 2**21
_TAG_BITS = 63 - 8 * MAX_ORDER

# Popularity buckets per doubling of an entry's frequency, giving at most 253 distinct values.
_POPULARITY_STEPS = 4

# These bytes never occur in UTF-8, so they are safe to use as start and end sentinels.
_BEGIN, _END = 0xFF, 0xFE
_SYMBOL_OF_BYTE = np.minimum(np.arange(256), _END - 1).astype(np.uint8)
_SYMBOL_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")

# The five XXH64 primes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def entry_hashes(models: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Compute the NumPy equivalent of Spark's ``xxhash64(model ^ code)``."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    acc = (_P5 + 42 + 8) ^ rotate_left((models ^ codes).view(np.uint64) * _P2, 31) * _P1
    acc = rotate_left(acc, 27) * _P1 + _P4
    acc = (acc ^ acc >> 33) * _P2
    acc = (acc ^ acc >> 29) * _P3
    return (acc ^ acc >> 32).view(np.int64)


class _NGrams:
    """The distinct n-grams per model in a chunk, with the source text of each occurrence.

    Each text yields one n-gram per byte plus one for its end sentinel. Digits are normalized to 0.
    """

    def __init__(self, chunk: pa.RecordBatch, order: int) -> None:
        self.order = order
        self.model_ids, model_idx = np.unique(
            chunk["model"].to_numpy(), return_inverse=True
        )
        sort_idx = np.argsort(model_idx, kind="stable")
        raw_texts = Texts.of(chunk["text"].take(sort_idx))
        texts = Texts(_SYMBOL_OF_BYTE[raw_texts.data], raw_texts.offsets).framed(
            bytes([_BEGIN] * (order - 1)), bytes([_END])
        )
        keys = texts.big_endian(order)
        keys <<= _TAG_BITS
        keys |= offsets_to_segment_ids(texts.offsets)
        keys = keys[: len(keys) - order + 1][texts.data[order - 1 :] != _BEGIN]
        keys.sort()
        self.owner = sort_idx.astype(np.int16)[keys & 2**_TAG_BITS - 1]
        keys >>= _TAG_BITS
        run_starts = np.flatnonzero(
            mark_run_starts(keys)
            | mark_run_starts(model_idx.astype(np.int16)[self.owner])
        )
        self.counts = np.diff(run_starts, append=len(keys))
        self.models = self.model_ids[model_idx[self.owner[run_starts]]]
        self.codes = keys[run_starts] | 1 << 8 * order

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield n-gram hashes, context hashes and suffix indices for each order, highest first.

        Suffix indices point into the n-grams of the next lower order.
        """
        models, codes = self.models, self.codes
        for order in range(self.order, 0, -1):
            marker = 1 << 8 * (order - 1)
            suffixes = codes & marker - 1 | marker
            suffix_idx = (
                pa.array(models ^ suffixes).dictionary_encode().indices.to_numpy()
            )
            yield entry_hashes(models, codes), entry_hashes(
                models, codes >> 8
            ), suffix_idx
            is_first = mark_run_starts(np.maximum.accumulate(suffix_idx))
            models = models[is_first]
            codes = suffixes[is_first]


@dataclass(frozen=True)
class HashArrays:
    """A lookup table of discounted n-gram probabilities and backoff weights, sorted by hash."""

    hashes: np.ndarray
    mass: np.ndarray
    backoff: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> HashArrays:
        sort_idx = np.argsort(entries["hash"].to_numpy())
        return cls(
            *(
                entries[name].to_numpy()[sort_idx]
                for name in ("hash", "mass", "backoff")
            )
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to zero-based slots, using enough leading bits to keep collisions low."""
        bits = len(self.hashes).bit_length()
        return (hashes >> 64 - bits) + 2 ** (bits - 1)

    @cached_property
    def _first_of_slot(self) -> np.ndarray:
        sizes = np.bincount(self._slots(self.hashes))
        return lengths_to_offsets(sizes)[:-1].astype(np.int32)

    def _look_up(
        self, values: np.ndarray, hashes: np.ndarray, default: float
    ) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        positions = self._first_of_slot.take(self._slots(hashes), mode="clip").astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes[positions] < hashes)
        while len(pending := pending[positions[pending] < len(self.hashes) - 1]):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < hashes[pending]]
        return np.where(
            self.hashes[positions] == hashes, values[positions], np.float64(default)
        )

    def mass_of(self, hashes: np.ndarray) -> np.ndarray:
        return self._look_up(self.mass, hashes, 0.0)

    def backoff_of(self, hashes: np.ndarray) -> np.ndarray:
        return self._look_up(self.backoff, hashes, 1.0)

    def lacking(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ``hashes`` that are missing from this table."""
        return hashes[np.isnan(self._look_up(self.mass, hashes, np.nan))]


def _negative_log_likelihood(
    chunk: pa.RecordBatch, order: int, *shards: HashArrays
) -> np.ndarray:
    """Return the negative log-likelihood of each ``text`` under its ``model``.

    Unigrams back off to a uniform distribution. The ``shards`` must be disjoint.
    """
    ngrams = _NGrams(chunk, order)
    probs = np.full(len(ngrams.model_ids), 1 / 256)
    for hashes, contexts, suffix_idx in reversed(list(ngrams.levels())):
        backoff = math.prod(shard.backoff_of(contexts) for shard in shards)
        probs = (
            sum(shard.mass_of(hashes) for shard in shards) + backoff * probs[suffix_idx]
        )
    return np.bincount(ngrams.owner, np.repeat(-np.log(probs), ngrams.counts))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        groups = pa.concat_tables(tables).group_by(["model", "code"], use_threads=False)
        totals = groups.aggregate([("n", "sum")])
        return [totals[name].combine_chunks() for name in ("model", "code", "n_sum")]

    def count_partition_ngrams(batches):
        tables = []
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ngrams = _NGrams(chunk, order)
            tables.append(
                pa.table(
                    {"model": ngrams.models, "code": ngrams.codes, "n": ngrams.counts}
                )
            )
            if sum(map(len, tables)) >= _NGRAM_MERGE_BATCH_SIZE:
                yield merge_counts(tables)
                tables = []
        if tables:
            yield merge_counts(tables)

    partial_counts = map_batches(
        texts, count_partition_ngrams, "model long, code long, n long"
    )
    return aggregate(partial_counts.groupBy("model", "code"), n="sum(n)")


def _suffix(code: str, order: str) -> str:
    marker = f"shiftleft(1L, 8 * ({order}))"
    return f"({code} & ({marker} - 1)) | {marker}"


def _with_continuation_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with continuation counts (the number of distinct preceding bytes).

    At every order, ``uses`` holds the n-gram's raw frequency.
    """
    keys = ("model", "level", "code")
    extensions = with_columns(raw_counts, level=f"explode(sequence(1, {order - 1}))")
    extensions = with_columns(extensions, code=_suffix("code", "level + 1"))
    suffixes = with_columns(
        aggregate(extensions.groupBy(*keys), uses="sum(n)"),
        code=_suffix("code", "level"),
    )
    continuation_counts = aggregate(
        suffixes.groupBy(*keys), n="count(*)", uses="sum(uses)"
    )
    return continuation_counts.unionByName(
        with_columns(raw_counts, level=str(order), uses="n")
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate Chen and Goodman's three discounts per model and order from counts of counts."""
    counts_of_counts = aggregate(
        counts.groupBy("model", "level"),
        **{f"n{k}": f"count_if(n = {k})" for k in range(1, 5)},
    )
    estimates = [
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in range(1, 4)
    ]
    is_valid = f"least(n1, n2, n3, n4) > 0 AND least({', '.join(estimates)}) > 0"
    discounts_expr = (
        f"IF({is_valid}, array({', '.join(estimates)}), array{FALLBACK_DISCOUNTS})"
    )
    return counts_of_counts.selectExpr(
        "model", "level", f"{discounts_expr} AS discounts"
    )


@dataclass(frozen=True)
class LanguageModel:
    """A table of ``hash``, ``mass``, ``backoff`` and ``popularity``, each file sorted by hash."""

    entries: DataFrame
    order: int

    @classmethod
    def train(cls, texts: DataFrame, order: int) -> LanguageModel:
        """Train on each full binary ``text``, grouped by ``model`` (should be a 64-bit hash)."""
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 2 to {MAX_ORDER}")
        raw_counts = materialize(
            _count_ngrams(texts.select("model", "text"), order), "ngram-counts"
        )
        counts = materialize(
            _with_continuation_counts(raw_counts, order), "ngram-levels"
        )
        discounts = materialize(_estimate_discounts(counts), "ngram-discounts")
        # A context has at most 256 continuations, so the window partitions are small.
        window = "OVER (PARTITION BY model, context)"
        discounted_df = with_columns(
            join_lookup(counts, discounts, ["model", "level"], ["code"]),
            discount="discounts[int(least(n, 3)) - 1]",
            context="shiftright(code, 8)",
        )
        weighted_df = with_columns(
            discounted_df,
            mass=f"float((n - discount) / sum(n) {window})",
            backoff=f"float(sum(CAST(discount AS decimal(8, 7))) {window} / sum(n) {window})",
            context_uses=f"sum(uses) {window}",
            opens_context=f"code = min(code) {window}",
        )
        unpivoted_df = weighted_df.selectExpr(
            "model",
            "stack(2, code, mass, float(NULL), uses,"
            " IF(opens_context, context, NULL), float(0), backoff, context_uses)"
            " AS (code, mass, backoff, uses)",
        ).filter("code IS NOT NULL")
        entries = aggregate(
            unpivoted_df.groupBy(F.expr("xxhash64(model ^ code) AS hash")),
            mass="max(mass)",
            backoff="coalesce(max(backoff), float(1))",
            popularity=f"int({_POPULARITY_STEPS} * log2(max(uses)))",
        )
        return cls(
            materialize(entries.sortWithinPartitions("hash"), "ngram-model"), order
        )

    def map_surprise(
        self,
        texts: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
        schema: str,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Build output columns by calling ``func`` on each chunk and its negative log-likelihoods.

        Up to ``max_broadcast_entries`` of the most frequent entries are broadcast. The rest stay
        distributed and are joined to the blocks of texts that need them, so frequent n-grams never
        become hot join keys. The limit does not affect the result.
        """
        order = self.order
        threshold = self._popularity_cut(max_broadcast_entries)
        hot_df = self.entries.filter(f"popularity > {threshold}").drop("popularity")
        hot_bc = texts.sparkSession.sparkContext.broadcast(
            HashArrays.of(hot_df.toArrow())
        )
        if threshold >= 0:
            rare_df = self.entries.filter(f"popularity <= {threshold}").drop(
                "popularity"
            )
            return self._map_by_block(texts, hot_bc, rare_df, func, schema)

        def score(batches):
            for chunk in iter_chunks(batches, _CHUNK_BYTES):
                yield func(chunk, _negative_log_likelihood(chunk, order, hot_bc.value))

        return map_batches(texts, score, schema)

    def _popularity_cut(self, max_entries: int) -> int:
        """Return the lowest popularity with at most ``max_entries`` above it, or -1 if all fit."""
        histogram = self.entries.groupBy("popularity").count().collect()
        for popularity, n_entries in sorted(histogram, reverse=True):
            max_entries -= n_entries
            if max_entries < 0:
                return popularity
        return -1

    def _map_by_block(
        self,
        texts: DataFrame,
        hot_bc: Broadcast,
        rare_df: DataFrame,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        order = self.order
        to_batch = make_batch_builder(schema)

        def find_missing_hashes(rows: pa.Table) -> pa.Table:
            missing = np.empty(0, np.int64)
            for chunk in iter_chunks(rows.to_batches(), _CHUNK_BYTES):
                hashes = [
                    part
                    for level in _NGrams(chunk, order).levels()
                    for part in level[:2]
                ]
                missing = np.sort(
                    np.concatenate([missing, *map(hot_bc.value.lacking, hashes)])
                )
                missing = missing[mark_run_starts(missing)]
            return pa.table(
                {"asker": pa.repeat(rows["block"][0], len(missing)), "hash": missing}
            )

        def score(rows: pa.Table, entries: pa.Table) -> pa.Table:
            rare_lookup = HashArrays.of(entries)
            return pa.Table.from_batches(
                to_batch(
                    func(
                        chunk,
                        _negative_log_likelihood(
                            chunk, order, hot_bc.value, rare_lookup
                        ),
                    )
                )
                for chunk in iter_chunks(rows.to_batches(), _CHUNK_BYTES)
            )

        (n_bytes,) = texts.selectExpr("sum(length(text) + 64)").first()
        n_blocks = math.ceil((n_bytes or 1) / _BLOCK_BYTES)
        blocks = with_columns(texts, block=f"pmod(xxhash64(*), {n_blocks})").groupBy(
            "block"
        )
        lookup_keys = blocks.applyInArrow(find_missing_hashes, "asker long, hash long")
        entries_by_block = lookup_keys.join(rare_df, "hash").groupBy("asker")
        return blocks.cogroup(entries_by_block).applyInArrow(score, schema)
