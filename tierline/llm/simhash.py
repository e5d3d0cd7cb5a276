"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

Pagh's covering family assigns each bit a non-zero vector of ``radius + 1`` bits. Each such vector
defines a hash table, whose mask selects the bits that have an odd dot product with it. Any
``radius`` vectors have an even dot product with some non-zero vector, so any two fingerprints
within the Hamming radius collide under at least one mask. There are no false negatives, and
oversized buckets can be split recursively in the same way.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns, create_local_df
from tierline.llm.components import connected_components, build_star_forest
from tierline.llm.corpus import select_keyed_texts, map_batches, materialize
from tierline.llm.texts import (
    Texts,
    iter_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tierline.operators.lookup import join_lookup

BITS = 64
SEED = 42

# Maximum bucket size for pairwise comparison; larger buckets are split.
MAX_BUCKET = 256

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash as an int64: the strict bitwise majority of its shingles' XXH64.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle,
    and a text without words has fingerprint 0.
    """
    lowercased = texts.data | (texts.data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    words, word_offsets = Texts(lowercased, texts.offsets).words()
    padded = words.framed(b"", b" ")
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    first_words = concat_ranges(word_offsets[:-1], counts)
    end_offsets = (
        padded.offsets[first_words + np.minimum(n_words, shingle_words)[text_ids]] - 1
    )
    slices = map(
        slice, memoryview(padded.offsets[first_words]), memoryview(end_offsets)
    )
    shingles = map(padded.data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )

    majority_bits = []
    for hash_bytes in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(text_ids * 256 + hash_bytes, minlength=256 * len(texts))
        majority_bits.append(
            2 * (histogram.reshape(-1, 256) @ _BITS_OF_BYTE) > counts[:, None]
        )
    return np.packbits(np.hstack(majority_bits), axis=1).view("<i8").ravel()


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that any ``radius`` bits are all unset in at least one."""
    # Unit vectors come first so that no mask is empty when more than ``radius`` bits are set.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    positions = [pos for pos in range(BITS) if bits >> pos & 1]
    return [
        sum(
            ((vectors[i % len(vectors)] & table_vector).bit_count() & 1) << pos
            for i, pos in enumerate(positions)
        )
        for table_vector in vectors
    ]


def _to_signed(bits: int) -> int:
    return (bits + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)


def _split_into_buckets(
    entries_df: DataFrame, free_masks: Iterable[int], radius: int
) -> DataFrame:
    """Assign each entry to one bucket per covering mask of its ``free`` (not yet matched) bits."""
    mask_pairs = {
        (free, _to_signed(free & ~mask))
        for free in free_masks
        for mask in covering_masks(free, radius)
    }
    masks_df = create_local_df(
        entries_df.sparkSession, sorted(mask_pairs), "free long, still_free long"
    )
    return entries_df.join(F.broadcast(masks_df), "free").selectExpr(
        "fingerprint", "still_free AS free", "fingerprint & ~still_free AS bucket"
    )


def _buckets(
    distinct_df: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield the candidate buckets at each split level, with 2 to ``max_bucket`` fingerprints each.

    Every pair within ``radius`` shares at least one bucket.
    """
    free_masks = [
        F.lit(_to_signed(~mask)).cast("long") for mask in covering_masks(-1, radius)
    ]
    entries_df = with_columns(
        distinct_df.select(
            "fingerprint", F.explode(F.array(*free_masks)).alias("free")
        ),
        bucket="fingerprint & ~free",
    )
    while True:
        sizes_df = entries_df.groupBy("free", "bucket").count().filter("count > 1")
        sizes_df = materialize(sizes_df, "bucket-sizes")
        joined_df = join_lookup(
            entries_df, sizes_df, ["free", "bucket"], ["fingerprint"], "inner"
        )
        small_buckets = joined_df.filter(f"count <= {max_bucket}").groupBy(
            "free", "bucket"
        )
        yield aggregate(small_buckets, members="collect_list(fingerprint)").select(
            "members"
        )
        # Safe to collect: the number of masks is bounded by the radius and level, not data size.
        masks_to_split = (
            sizes_df.filter(f"count > {max_bucket}").select("free").distinct().collect()
        )
        if not masks_to_split:
            return
        oversized_df = materialize(
            joined_df.filter(f"count > {max_bucket}"), "crowded-buckets"
        )
        entries_df = _split_into_buckets(
            oversized_df, [row.free for row in masks_to_split], radius
        )


def _find_similarity_edges(
    distinct_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return enough edges to connect every fingerprint pair within Hamming distance ``radius``."""

    def find_bucket_edges(batches):
        for batch in batches:
            for start in range(0, len(batch), 128):
                members = batch["members"][start : start + 128]
                fingerprints = members.flatten().to_numpy()
                sizes = members.value_lengths().to_numpy()
                n_following = (
                    np.repeat(np.cumsum(sizes), sizes)
                    - np.arange(len(fingerprints))
                    - 1
                )
                edges = []
                for offset in range(1, sizes.max()):
                    left = np.flatnonzero(n_following >= offset)
                    pairs = np.stack([fingerprints[left], fingerprints[left + offset]])
                    distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    edges.append(pairs[:, distance <= radius])
                yield build_star_forest(*np.concatenate(edges, axis=1))

    buckets_df, *deeper_levels = _buckets(distinct_df, radius, max_bucket)
    for level_df in deeper_levels:
        buckets_df = buckets_df.union(level_df)
    return map_batches(buckets_df, find_bucket_edges, "node long, root long")


def group_fingerprints(
    df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each fingerprint's connected component.

    Fingerprints are deduplicated first, so exact duplicates do not add to the search cost.
    """
    if not 0 <= radius < BITS or max_bucket < 2**radius:
        raise ValueError(
            "the radius cannot be negative, and a bucket must hold 2**radius"
        )
    distinct_df = aggregate(df.groupBy("fingerprint"), first_id="min(doc_id)")
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    roots_df = connected_components(
        _find_similarity_edges(distinct_df, radius, max_bucket)
    )
    nodes_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_df = materialize(
        with_columns(nodes_df, root="coalesce(root, fingerprint)"), "fingerprint-roots"
    )
    components_df = aggregate(nodes_df.groupBy("root"), component_id="min(first_id)")
    labeled_df = join_lookup(nodes_df, components_df, ["root"], ["fingerprint"])
    return join_lookup(
        df,
        labeled_df.select("fingerprint", "component_id"),
        ["fingerprint"],
        ["doc_id"],
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's smallest id), ``kept``
    (true for that id) and ``text_key``. Null texts and texts without words have fingerprint 0 and
    share a cluster. Duplicate rows get the same result; rows with a null id and all other columns
    are dropped. ``max_bucket`` bounds the work per task and does not affect the result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_texts(batches):
        for chunk in iter_chunks(batches):
            fingerprints = compute_fingerprints(Texts.of(chunk["text"]), shingle_words)
            yield chunk["doc_id"], chunk["text_key"], fingerprints

    schema = "doc_id long, text_key int, fingerprint long"
    fingerprints_df = materialize(
        map_batches(select_keyed_texts(docs), fingerprint_texts, schema), "fingerprints"
    )
    return group_fingerprints(fingerprints_df, radius, max_bucket).selectExpr(
        "doc_id",
        "fingerprint",
        "component_id",
        "doc_id = component_id AS kept",
        "text_key",
    )
