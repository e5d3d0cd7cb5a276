"""Deterministic shuffling into shards, with an invertible mapping from row to shard and slot.

Rows are numbered in id order. A keyed Feistel network permutes the range up to the next power of
four, and cycle walking restricts that permutation to valid row numbers.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.corpus import select_with_key
from tierline.operators.ranking import with_running_totals
from tierline.session import distribute_package

ROUNDS = 6


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class Shuffle:
    """Seeded permutation of ``n_rows`` rows across ``n_shards`` shards, with no lookup table."""

    n_rows: int
    n_shards: int
    seed: int

    def place(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row."""
        slots, shards = np.divmod(
            self._permute(row_numbers, self._keys()), self.n_shards
        )
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number at each shard and slot; the inverse of ``place``."""
        return self._permute(
            np.asarray(slots) * self.n_shards + shards, self._keys()[::-1]
        )

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * ROUNDS), "<u8"
        )

    def _permute(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.n_rows).any():
            raise ValueError(f"the shuffle has only {self.n_rows} rows")
        half_bits = max(1, ((self.n_rows - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (_mix(right + key) & mask)
            # Undo the last swap so that the same network with reversed keys is the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.n_rows]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign ``row_number``, ``shard`` and ``slot``, nesting each input row in ``document``.

    Shard sizes differ by at most one row and slots are contiguous. Assignments depend only on the
    ids, shard count and seed, not on the table's physical layout, and duplicate texts are
    distributed like any other rows. Rows with the same id are ordered by text checksum, and rows
    with a null id are dropped. All input columns pass through unchanged, including nulls.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    distribute_package(docs.sparkSession)
    keyed_df = select_with_key(docs, document=F.struct("*"))
    shuffle = Shuffle(keyed_df.count(), n_shards, seed)

    @F.arrow_udf("shard int, slot long")
    def assign_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        shards, slots = shuffle.place(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    id_counts_df = keyed_df.groupBy("doc_id").agg(F.count("*").alias("copies"))
    offsets_df = with_running_totals(
        id_counts_df, ["doc_id"], through="copies"
    ).selectExpr("doc_id", "through - copies AS before")
    index_within_id = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text_key")) - 1
    )
    numbered_df = keyed_df.join(offsets_df.hint("shuffle_hash"), "doc_id").withColumn(
        "row_number", F.col("before") + index_within_id
    )
    sharded_df = numbered_df.withColumn("place", assign_shard_and_slot("row_number"))
    return sharded_df.select("doc_id", "row_number", "place.*", "document")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write rows in slot order to ``shard=S/part=P``, where ``P = slot // rows_per_file``.

    Writes are distributed by part, so no task has to hold a whole shard.
    """
    parts_df = sharded_df.withColumn("part", F.expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
