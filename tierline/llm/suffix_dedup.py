"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A window is the first ``window`` bytes of a suffix. Suffixes are sorted only to that depth, most
significant digit first, so the remaining ties are exactly the duplicate windows.

1. The leading digit is a window's anchor (see ``find_anchored_runs``). Unlike a byte prefix, it is
   evenly distributed, and dozens of consecutive windows share it, so they are grouped into one run.
   Spark counts anchors without shuffling any text. A run in a singleton bucket is unique.
2. The remaining runs are deduplicated map-side and shuffled to their buckets with their bytes.
   Tasks sort each bucket's suffixes by anchor offset and then by content.
3. A bucket too large for one task is salted and sorted in parts. Each part emits its distinct
   windows, which are then aggregated by SHA-256 digest.

Only unique windows are joined back to their documents. A unique window belongs to one document,
so even a passage shared by a third of the corpus never becomes a skewed join key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.corpus import (
    DOCUMENT_KEY,
    column,
    select_keyed_texts,
    map_batches,
    materialize,
)
from tierline.llm.suffix_sort import SuffixSorter, find_anchored_runs
from tierline.llm.texts import Texts, mark_run_starts, iter_chunks, concat_ranges
from tierline.operators.lookup import MAX_HOT_KEYS

WINDOW_BYTES = 200

# Maximum number of runs from one bucket that a task holds in memory (about 20 MB).
MAX_BUCKET_RUNS = 2**16

_RUNS_PER_BLOCK = 2**11
_RUN_MERGE_BATCH_SIZE = 2**16
_SUFFIXES_PER_SORT = 2**18

_RUNS_SCHEMA = (
    "bytes binary, doc_id long, text_key int, first long, repeated boolean, "
    "anchor long, anchor_offset int"
)
_OUTCOMES_SCHEMA = "doc_id long, text_key int, first long, n_windows long, repeated boolean, bytes binary"

# Status of a window after sorting. Each group of duplicates has one representative.
_COPY, _UNIQUE, _STANDS_FOR_COPIES = range(3)

# A stretch is a range of consecutive unique windows, packed as first << 32 | n_windows.
_STRETCH_LENGTH_MASK = 2**32 - 1


def _count_anchors(texts: DataFrame, window: int, max_bucket_runs: int) -> DataFrame:
    """Return singleton buckets, with their document key and ``stretch``, and oversized buckets."""

    def extract_anchors(batches):
        for chunk in iter_chunks(batches):
            runs = find_anchored_runs(Texts.of(chunk["text"]), window)
            order = np.argsort(runs.anchor, kind="stable")
            group_starts = np.flatnonzero(
                mark_run_starts(runs.anchor[order]) | mark_run_starts(runs.owner[order])
            )
            first_runs = order[group_starts]
            is_singleton = np.diff(group_starts, append=len(order)) == 1
            stretch = np.where(
                is_singleton, (runs.first << 32 | runs.n_windows)[first_runs], 0
            )
            keys = chunk.select(DOCUMENT_KEY).take(runs.owner[first_runs])
            yield runs.anchor[first_runs], *keys.columns, stretch

    anchors = map_batches(
        texts, extract_anchors, "anchor long, doc_id long, text_key int, stretch long"
    )
    buckets = anchors.groupBy("anchor").agg(
        F.count("*").alias("n_docs"),
        *(F.max(name).alias(name) for name in (*DOCUMENT_KEY, "stretch")),
    )
    singleton_or_oversized = buckets.filter(
        f"n_docs = 1 AND stretch > 0 OR n_docs > {max_bucket_runs}"
    )
    return materialize(
        singleton_or_oversized.withColumn(
            "anchor", F.expr("IF(n_docs > 1, anchor, NULL)")
        ),
        "anchors",
    )


def _find_shared_runs(with_singletons: DataFrame, window: int) -> DataFrame:
    """Return the runs in non-singleton buckets, merging duplicates within each task."""

    def extract_runs(batches):
        merged: dict[bytes, tuple] = {}
        for chunk in iter_chunks(batches):
            runs = find_anchored_runs(Texts.of(chunk["text"]), window)
            singletons = chunk["lone"]
            singleton_owner = np.repeat(
                np.arange(len(chunk)), singletons.value_lengths().to_numpy()
            )
            singleton_first = singletons.flatten().to_numpy() >> 32
            is_shared = ~np.isin(
                runs.owner << 32 | runs.first, singleton_owner << 32 | singleton_first
            )
            doc_ids, text_keys, texts = (
                chunk[name].to_pylist() for name in (*DOCUMENT_KEY, "text")
            )
            for owner, first, n_windows, *anchor_fields in map(
                np.ndarray.tolist, np.stack(runs, axis=1)[is_shared]
            ):
                run = texts[owner][first : first + n_windows + window - 1]
                merged[run] = (
                    run,
                    doc_ids[owner],
                    text_keys[owner],
                    first,
                    run in merged,
                    *anchor_fields,
                )
                if len(merged) == _RUN_MERGE_BATCH_SIZE:
                    yield list(zip(*merged.values()))
                    merged.clear()
        if merged:
            yield list(zip(*merged.values()))

    return map_batches(with_singletons, extract_runs, _RUNS_SCHEMA)


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], max_bucket_runs: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch anchor-sorted runs into blocks, each with a mask of its runs in partial buckets."""
    pending, split_anchor = None, None

    def make_block(size: int) -> tuple[pa.RecordBatch, np.ndarray]:
        runs = pending.slice(0, size)
        is_salted = runs["salt"].is_valid().to_numpy(zero_copy_only=False)
        return runs, is_salted | (runs["anchor"].to_numpy() == split_anchor)

    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > (target_size := min(_RUNS_PER_BLOCK, max_bucket_runs)):
            anchors = pending["anchor"].to_numpy()
            size = np.searchsorted(anchors, anchors[target_size]) or np.sum(
                anchors == anchors[0]
            )
            if size > max_bucket_runs:
                size, split_anchor = max_bucket_runs, anchors[0]
            elif size == len(pending):
                break
            yield make_block(size)
            pending = pending.slice(size)
    if pending:
        yield make_block(len(pending))


def _sort_block(block: pa.RecordBatch, partial_mask: np.ndarray, window: int) -> tuple:
    """Return unique windows (distinct ones for partial buckets) as ``_OUTCOMES_SCHEMA`` columns."""
    runs, run_ids = Texts.of(block["bytes"]).distinct()
    _, first_rows, run_counts = np.unique(
        run_ids, return_index=True, return_counts=True
    )
    block, partial_mask = (
        block.drop_columns("bytes").take(first_rows),
        partial_mask[first_rows],
    )
    is_repeated = block["repeated"].to_numpy(zero_copy_only=False) | (run_counts > 1)
    bucket_ids = np.cumsum(mark_run_starts(block["anchor"].to_numpy()))
    skip_sort = is_repeated & ~partial_mask & (np.bincount(bucket_ids)[bucket_ids] == 1)
    n_windows = np.where(skip_sort, 0, runs.lengths - window + 1)
    anchor_offset = block["anchor_offset"].to_numpy()

    statuses = np.full(len(runs.data) + 1, _COPY, np.uint8)
    sorter = SuffixSorter(runs.data, window)
    # Windows with different anchor offsets cannot match, so sort large buckets a few offsets at a time.
    step = int(n_windows.sum()) // _SUFFIXES_PER_SORT + 1
    for remainder in range(step):
        first_offset = (anchor_offset - remainder) % step
        counts = (n_windows - first_offset + step - 1) // step
        starts = concat_ranges(runs.offsets[:-1] + first_offset, counts, step)
        statuses[starts] = np.repeat(
            np.where(is_repeated, _STANDS_FOR_COPIES, _UNIQUE), counts
        )
        tied_starts, groups = sorter.ties(starts, np.repeat(bucket_ids, counts))
        statuses[tied_starts] = np.where(
            mark_run_starts(groups), _STANDS_FOR_COPIES, _COPY
        )

    bounds = np.flatnonzero(mark_run_starts(statuses))
    start, count, status = bounds[:-1], np.diff(bounds), statuses[bounds[:-1]]
    run_idx = np.searchsorted(runs.offsets, start, side="right") - 1
    emit_mask = (status == _UNIQUE) | (status == _STANDS_FOR_COPIES) & partial_mask[
        run_idx
    ]
    start, count, status, run_idx = (
        values[emit_mask] for values in (start, count, status, run_idx)
    )
    unresolved_bytes = [
        runs.data[offset : offset + n + window - 1].tobytes() if is_partial else None
        for offset, n, is_partial in zip(
            start.tolist(), count.tolist(), partial_mask[run_idx].tolist()
        )
    ]
    first = block["first"].to_numpy()[run_idx] + start - runs.offsets[run_idx]
    keys = block.select(DOCUMENT_KEY).take(run_idx)
    return *keys.columns, first, count, status != _UNIQUE, unresolved_bytes


def _find_unique_stretches(
    runs: DataFrame, oversized_buckets: DataFrame, window: int, max_bucket_runs: int
) -> DataFrame:
    """Return the document key and ``stretch`` of all windows that occur only once in ``runs``."""

    def sort_buckets(batches):
        for block, partial_mask in _rebatch_by_bucket(batches, max_bucket_runs):
            yield _sort_block(block, partial_mask, window)

    # An oversized bucket beyond this limit is still sorted in parts, but by a single task.
    hot_keys = oversized_buckets.orderBy(F.desc("n_docs"), "anchor").limit(MAX_HOT_KEYS)
    salt = F.expr(f"pmod(xxhash64(doc_id, first), ceil(n_docs / {max_bucket_runs}))")
    salted = runs.join(F.broadcast(hot_keys), "anchor", "left").withColumn("salt", salt)
    buckets = (
        salted.drop("n_docs")
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor")
    )
    outcomes = map_batches(buckets, sort_buckets, _OUTCOMES_SCHEMA)

    # Each resolved stretch passes through as its own group, so the sort has a single consumer.
    windows = outcomes.selectExpr(
        "*", "explode(sequence(0, IF(bytes IS NULL, 0, n_windows - 1))) AS skipped"
    ).selectExpr(
        *DOCUMENT_KEY,
        "shiftleft(first + skipped, 32) + IF(bytes IS NULL, n_windows, 1) AS stretch",
        "IF(repeated, 2, 1) AS occurrences",
        f"unhex(sha2(substring(bytes, skipped + 1, {window}), 256)) AS digest",
        "IF(bytes IS NULL, struct(doc_id, text_key, first), NULL) AS decided",
    )
    window_counts = windows.groupBy("digest", "decided").agg(
        F.sum("occurrences").alias("occurrences"),
        *(F.max(name).alias(name) for name in (*DOCUMENT_KEY, "stretch")),
    )
    return window_counts.filter("occurrences = 1")


def _with_stretches(
    texts: DataFrame, stretches: DataFrame, output_col: str
) -> DataFrame:
    by_document = stretches.select(*DOCUMENT_KEY, "stretch").repartition(*DOCUMENT_KEY)
    stretch_lists = by_document.groupBy(DOCUMENT_KEY).agg(
        F.collect_list("stretch").alias(output_col)
    )
    joined = texts.join(stretch_lists.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.array().cast("array<long>"))
    )


def _covered_spans(window: int) -> Column:
    """Return the merged byte ranges covered by windows outside the ``unique`` stretches."""

    @F.arrow_udf("array<struct<start long, stop long>>")
    def covered_spans(n_bytes: pa.Array, unique_stretches: pa.Array) -> pa.Array:
        spans = []
        for length, stretches in zip(n_bytes.to_pylist(), unique_stretches):
            sorted_stretches = np.sort(stretches.values.to_numpy())
            stretch_starts = sorted_stretches >> 32
            starts = np.append(
                0, stretch_starts + (sorted_stretches & _STRETCH_LENGTH_MASK)
            )
            ends = np.append(stretch_starts, length - window + 1)
            starts, stops = starts[starts < ends], ends[starts < ends] + window - 1
            overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
            starts = np.delete(starts, overlaps + 1)
            stops = np.delete(stops, overlaps)
            spans.append(list(zip(starts.tolist(), stops.tolist())))
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        )

    return covered_spans(F.length("text"), "unique")


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return a struct of the removed ``spans`` and the remaining text bytes as ``kept``."""

    @F.arrow_udf("spans array<struct<start long, stop long>>, kept binary")
    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for text, text_spans in zip(texts.to_pylist(), removed.to_pylist()):
            bounds = [
                0,
                *(offset for span in text_spans for offset in span.values()),
                len(text),
            ]
            parts = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
            if whole_characters and text_spans:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            kept.append(b"".join(parts))
        return pa.StructArray.from_arrays(
            [removed, pa.array(kept, pa.binary())], ["spans", "kept"]
        )

    return remove_spans("text", spans)


def _cut_repeated_spans(
    texts: DataFrame, window: int, max_bucket_runs: int, whole_characters: bool
) -> DataFrame:
    if window < 2 or max_bucket_runs < 1:
        raise ValueError(
            "a window has at least two bytes, and a bucket at least one run"
        )
    anchor_counts = _count_anchors(
        texts.select(*DOCUMENT_KEY, "text"), window, max_bucket_runs
    )
    # Both uses of ``with_singletons`` read the same columns, so Spark shuffles the texts only once.
    with_singletons = _with_stretches(texts, anchor_counts.filter("n_docs = 1"), "lone")
    oversized_buckets = anchor_counts.filter("n_docs > 1").select("anchor", "n_docs")
    unique_stretches = _find_unique_stretches(
        _find_shared_runs(with_singletons, window),
        oversized_buckets,
        window,
        max_bucket_runs,
    )
    annotated = _with_stretches(with_singletons, unique_stretches, "sorted_out")
    annotated = annotated.withColumn("unique", F.concat("lone", "sorted_out"))
    return annotated.withColumn(
        "cut", _remove_spans(_covered_spans(window), whole_characters)
    )


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Find all UTF-8 bytes covered by a ``window``-byte substring that occurs more than once.

    All occurrences count, including the first and overlapping ones, but none spans two documents.
    Null texts and texts shorter than the window are unaffected. Duplicate rows count as repeats of
    each other. Rows with a null id are dropped, and other columns are ignored.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``stop``) in order, and the
    remaining bytes as ``kept``. ``max_bucket_runs`` bounds memory and does not change the result.
    """
    deduplicated = _cut_repeated_spans(
        select_keyed_texts(docs), window, max_bucket_runs, whole_characters=False
    )
    return deduplicated.select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), "cut.*"
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving other columns unchanged.

    Partially removed characters are dropped entirely, so texts stay valid UTF-8. A fully
    duplicated document is retained with an empty text.
    """
    passthrough_cols = {
        f"other_{i}": name for i, name in enumerate(docs.columns) if name != "text"
    }
    texts = select_keyed_texts(
        docs, **{alias: column(name) for alias, name in passthrough_cols.items()}
    )
    output_cols = {name: F.col(alias) for alias, name in passthrough_cols.items()}
    output_cols["text"] = F.col("cut.kept").cast("string")
    deduplicated = _cut_repeated_spans(
        texts, window, max_bucket_runs, whole_characters=True
    )
    return deduplicated.select(
        *(output_cols[name].alias(name) for name in docs.columns)
    )
