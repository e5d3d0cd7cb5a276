"""Pack documents into full training sequences with balanced compute cost.

Attention is quadratic in document length, so sequences of equal length can vary widely in cost.
Documents are assigned longest first, each to the lowest-cost sequence with enough free capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.functions.frames import with_columns
from tierline.llm.corpus import select_keyed_texts, map_batches
from tierline.llm.texts import concat_ranges
from tierline.llm.tokenizing import TOKEN_ID, broadcast_tokenizer, ids_as_binary

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)

# Each pool is packed independently by one task, with less than one sequence of total padding.
CHUNKS_PER_POOL = 2048


@dataclass(frozen=True)
class AttentionCost:
    """The training cost of a piece, in units of one token's pass through the dense layers.

    A layer of width ``d`` takes about ``24 * d**2`` FLOPs per token plus ``4 * d`` per token pair.
    """

    model_width: int = 1024

    def __call__(self, length: int) -> float:
        return length + length * length / (6 * self.model_width)


class Piece(NamedTuple):
    """A span of ``length`` tokens from an item, beginning at token offset ``start``."""

    item: int
    start: int
    length: int


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Piece]]:
    """Pack items into the fewest sequences, assigning the longest to the lowest-cost one first.

    An item that fits in no sequence is split to fill the one with the most free capacity, and the
    remainder is requeued by length. Ties are broken by lowest item index and sequence index.
    """
    sequences: list[list[Piece]] = [[] for _ in range(-(-sum(lengths) // capacity))]
    item_heap = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(item_heap)
    # Item lengths never increase, so a sequence that fits the current item fits any later one.
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(len(sequences))]
    capacity_heap: list[tuple[int, float, int]] = []

    def pop_max_remaining() -> tuple[float, int, int]:
        negated_remaining, seq_cost, seq_idx = heapq.heappop(capacity_heap)
        return seq_cost, seq_idx, -negated_remaining

    while item_heap:
        negated_length, item, start = heapq.heappop(item_heap)
        length = -negated_length
        while capacity_heap and -capacity_heap[0][0] >= length:
            heapq.heappush(cost_heap, pop_max_remaining())
        seq_cost, seq_idx, remaining = (
            heapq.heappop(cost_heap) if cost_heap else pop_max_remaining()
        )
        n_packed = min(length, remaining)
        sequences[seq_idx].append(Piece(item, start, n_packed))
        if n_packed < remaining:
            heapq.heappush(
                capacity_heap,
                (n_packed - remaining, seq_cost + cost(n_packed), seq_idx),
            )
        if n_packed < length:
            heapq.heappush(item_heap, (n_packed - length, item, start + n_packed))
    return sequences


def _pack_pool(
    pool: pa.Table, capacity: int, cost: AttentionCost, pad_id: int
) -> Iterator[dict]:
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    chunks = pool.sort_by(sort_keys).to_pylist()
    chunk_tokens = [
        np.frombuffer(chunk["ids"], f"<u{chunk['id_bytes']}") for chunk in chunks
    ]
    for seq_idx, sequence in enumerate(
        pack_balanced(list(map(len, chunk_tokens)), capacity, cost)
    ):
        ids = np.full(capacity, pad_id, TOKEN_ID)
        pieces = []
        n_tokens = 0
        for item, start, length in sequence:
            chunk = chunks[item]
            pieces.append(
                (
                    chunk["doc_id"],
                    chunk["start"] + start,
                    length,
                    chunk["doc_tokens"],
                    n_tokens,
                )
            )
            ids[n_tokens : n_tokens + length] = chunk_tokens[item][
                start : start + length
            ]
            n_tokens += length
        if n_tokens.bit_count() == 1:
            ids = ids[:n_tokens]
        yield {
            "sequence_id": chunks[0]["pool"] << 32 | seq_idx,
            "n_tokens": n_tokens,
            "cost": sum(cost(piece.length) for piece in sequence),
            "ids": ids.tobytes(),
            "pieces": pieces,
        }


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    cost: AttentionCost = AttentionCost(),
    chunks_per_pool: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids into ``SEQUENCES_SCHEMA`` rows.

    Documents are split into chunks of ``capacity`` tokens and hash-partitioned into pools, so a
    very long document is spread across tasks. Every token belongs to exactly one piece. Null or
    empty text yields only ``end_id``, and duplicate rows are each packed. Rows with a null
    ``doc_id`` are dropped, and other columns are ignored.

    ``ids`` holds little-endian 32-bit integers, padded to ``capacity`` unless ``n_tokens`` is a
    power of two. ``sequence_id`` has the pool id in its upper 32 bits and the index within the pool
    in its lower 32 bits. The result is independent of the input's physical layout.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_keyed_texts(docs).select("doc_id", "text")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def encode_chunks(batches):
        for doc_ids, ids, offsets in tokenizer_bc.value.encode_documents(
            batches, end_id
        ):
            doc_tokens = np.diff(offsets)
            chunk_counts = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(doc_ids)), chunk_counts)
            starts = concat_ranges(offsets[:-1], chunk_counts, capacity)
            # Most vocabularies fit in two bytes per id, which reduces the shuffle size.
            width = 2 if ids.max() < 2**16 else 4
            payload = ids_as_binary(
                ids, np.append(starts, len(ids)), np.dtype(f"<u{width}")
            )
            widths = np.full(len(doc_idx), width)
            yield doc_ids[doc_idx], starts - offsets[doc_idx], doc_tokens[
                doc_idx
            ], widths, payload

    def pack(pool: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_pack_pool(pool, capacity, cost, pad_id)), schema
        )

    # Assume one token per byte to get an upper bound on the chunk count without tokenizing twice.
    (max_chunks,) = texts.selectExpr(f"sum(length(text) div {capacity} + 1)").first()
    n_pools = math.ceil((max_chunks or 1) / chunks_per_pool)
    chunks = map_batches(
        texts,
        encode_chunks,
        "doc_id long, start long, doc_tokens long, id_bytes int, ids binary",
    )
    pooled_df = chunks.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools))
    )
    # Assign pools round-robin; hash partitioning would give some tasks twice as many as others.
    n_tasks = min(
        n_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = with_columns(
        pooled_df, task=f"int(pool % {n_tasks})"
    ).repartitionById(n_tasks, "task")
    return partitioned_df.groupBy("task", "pool").applyInArrow(pack, SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``ids``."""
    width = TOKEN_ID.itemsize
    return sequences.selectExpr("inline(pieces)", "sequence_id", "ids").withColumn(
        "ids", F.expr(f"substring(ids, offset * {width} + 1, length * {width})")
    )
