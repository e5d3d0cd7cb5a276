"""Skew-aware joins between a fact table and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import with_columns
from tierline.storage import checkpoint

ROWS_PER_SHARD = 500_000

# Caps the broadcast list of hot keys. Any key past the cap holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_BYTES = 256 * 2**20

# Skip measuring a lookup if its estimated size times this factor is still within the limit.
DECOMPRESSION_FACTOR = 100


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Spark's size estimate must be within the session's broadcast threshold, and the data within
    ``max_bytes``. The estimate is based on compressed file sizes, so the rows are also measured
    unless it is very small.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return False
    if estimated_bytes * DECOMPRESSION_FACTOR <= max_bytes:
        return True
    (measured_bytes,) = df.selectExpr(
        "coalesce(sum(octet_length(string(struct(*)))), 0)"
    ).first()
    return measured_bytes <= max_bytes


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``lookup`` to ``facts`` without sending all rows of a hot key to a single task.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted: their fact rows
    are sharded by a hash of ``spread_by``, and their lookup rows are replicated once per shard.
    AQE skew join handling is not enough here: it does not apply when the lookup is itself
    aggregated by the join key, or when a downstream aggregate would reuse the join's partitioning.

    Hot keys are detected by counting rows in ``facts``. Pass ``sized_like`` to count a cheaper
    source instead, such as the same rows before cleaning. The counts only affect performance.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)

    def with_key_hash(df: DataFrame) -> DataFrame:
        # Hashing also covers the null key, which is often the most skewed.
        return with_columns(df, _key=f"xxhash64({', '.join(join_keys)})")

    key_counts = (
        with_key_hash(sized_like or facts)
        .groupBy("_key")
        .count()
        .filter(f"count > {rows_per_shard}")
    )
    hot_keys = key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    shard_counts = F.broadcast(
        checkpoint(
            hot_keys.selectExpr("_key", f"ceil(count / {rows_per_shard}) AS _shards")
        )
    )

    def with_shard(df: DataFrame, shard_expr: str) -> DataFrame:
        joined = with_columns(
            with_key_hash(df).join(shard_counts, "_key", "left"),
            _shards="coalesce(_shards, 1)",
        )
        return with_columns(joined, _shard=shard_expr).drop("_key", "_shards")

    # Including the partition id also spreads exact duplicates, and is stable across task retries.
    salt = f"xxhash64(spark_partition_id(), {', '.join(spread_by)})"
    salted_facts = with_shard(facts, f"pmod({salt}, _shards)")
    replicated_lookup = with_shard(lookup, "explode(sequence(0L, _shards - 1))")
    # A shuffle hash join built on the evenly distributed lookup avoids sorting the fact table.
    return salted_facts.join(
        replicated_lookup.hint("shuffle_hash"), [*join_keys, "_shard"], how
    ).drop("_shard")
