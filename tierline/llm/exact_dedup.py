"""Incremental exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to one row per
digest and checked with a sort-merge anti-join, so the index is never shuffled regardless of its
size. New digests are then appended. Only built-in Spark functions are used.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline import storage
from tierline.llm.corpus import select_with_key, materialize, text_or_empty
from tierline.operators.lookup import join_lookup


def text_digest() -> Column:
    """Return the SHA-256 digest of the text with ASCII whitespace removed."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", ""), 256)
    )


class DigestIndex:
    """A persistent mapping from each ingested text's digest to the id of the retained document.

    The index is stored under ``path`` and can be reopened from any session, but supports only one
    writer at a time. ``buckets`` applies only on creation and defaults to the session's shuffle
    partition count; use ``compacted`` to change it later.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        layout_path = f"{path}/layout.json"
        if not storage.exists(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            storage.write_bytes(spark, f"{path}/digests/_CREATED", b"")
            storage.write_json(spark, layout_path, {"buckets": buckets})
        (location,) = storage.glob_paths(spark, f"{path}/digests")
        self._spark = spark
        self._buckets = int(storage.read_json(spark, layout_path)["buckets"])
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            "LOCATION {location}",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Return ``digest`` and ``keep_id`` for every distinct text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._merged(df, "left_anti")

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy of the index to ``path``, with one sorted file per bucket.

        Each batch adds a file to every bucket, so compact a long-lived index periodically and
        increase ``buckets`` as it grows. The source index is unchanged, and an interrupted
        compaction can be resumed by calling this method again.
        """
        new_index = DigestIndex(self._spark, path, buckets or self._buckets)
        new_index._append_unseen(self.entries())
        return new_index

    def _append_unseen(self, entries: DataFrame) -> None:
        self.unseen(entries).write.insertInto(self._table)

    def _merged(self, df: DataFrame, how: str) -> DataFrame:
        partitioned_df = df.repartition(self._buckets, "digest")
        return partitioned_df.join(self.entries().hint("merge"), "digest", how)

    def ingest(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new digests to the index and return a deduplication result per document.

        Comparison ignores whitespace, so null, empty and blank texts are all duplicates. A text
        that is already indexed retains its original document. Otherwise the longest text in code
        points is kept, with ties broken by smallest id, and only one of any identical rows is kept.
        Ingestion is idempotent: retrying a batch adds nothing and returns the same results.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (within the batch), ``kept``, ``digest``
        and ``text_key``. Rows with a null ``doc_id`` are dropped, and other columns are ignored.
        """
        digests = materialize(
            select_with_key(
                docs, digest=text_digest(), brevity=-F.length(text_or_empty())
            ),
            "digests",
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.min(F.struct("brevity", "doc_id"))["doc_id"].alias("best_id"),
                F.count("*").alias("group_size"),
            ),
            "digest-groups",
        )
        self._append_unseen(groups.select("digest", "best_id"))

        resolved_df = self._merged(groups.drop("best_id"), "inner")
        window = Window.partitionBy("doc_id", "digest").orderBy("brevity", "text_key")
        is_kept = (F.col("doc_id") == F.col("keep_id")) & (
            F.row_number().over(window) == 1
        )
        return join_lookup(digests, resolved_df, ["digest"], ["doc_id"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "text_key",
        )
