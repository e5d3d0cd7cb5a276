"""Tests for exact deduplication with the digest index, within and across batches."""

import hashlib

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.llm.documents import make_documents_df, make_edge_case_rows
from tierline.llm import queries, queries_sql
from tierline.llm.exact_dedup import DigestIndex


def collect_dedup_results(index, spark, rows):
    result = index.ingest(make_documents_df(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    return sorted(map(tuple, result.collect()))


def test_exact_dedup_matches_reference_sql(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATE_GROUPS, sample_dir)


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, tmp_path):
    rows = [(1, "é b"), (3, "é\r\nb"), (2, " é\x0bb"), (4, "é\xa0b"), (5, "É b")]
    index = DigestIndex(spark, str(tmp_path))
    assert collect_dedup_results(index, spark, rows) == [
        *((1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)),
        *((4, 4, 1, True), (5, 5, 1, True)),
    ]
    digest = index.entries().filter("keep_id = 2").first().digest
    assert digest == hashlib.sha256("éb".encode()).digest()


def test_deduplicates_blank_texts_and_identical_rows(wide_spark, tmp_path):
    actual = collect_dedup_results(
        DigestIndex(wide_spark, str(tmp_path)), wide_spark, make_edge_case_rows()
    )
    assert len(actual) == len(make_edge_case_rows()) - 1
    assert [row for row in actual if row[2] > 1] == [
        *((1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)),
        *((7, 7, 2, False), (7, 7, 2, True)),
    ]


def test_incremental_ingest_keeps_existing_entries_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "an index")
    index = DigestIndex(spark, path, buckets=3)
    assert collect_dedup_results(index, spark, []) == []
    collect_dedup_results(index, spark, [(5, "old")])
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened = DigestIndex(spark, path, buckets=7)
    batch = [(1, " o l d "), (2, "new")]
    for _ in range(2):
        assert collect_dedup_results(reopened, spark, batch) == [
            (1, 5, 1, False),
            (2, 2, 1, True),
        ]
    assert reopened.entries().count() == 2


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket(spark, tmp_path, buckets):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start in (0, 40):
        index.ingest(
            make_documents_df(spark, [(n, str(n)) for n in range(start, start + 40)])
        )
    for _ in range(2):
        compacted = index.compacted(str(tmp_path / "new"), buckets)

    files = [pq.read_table(file) for file in tmp_path.glob("new/digests/*.parquet")]
    assert len(files) == (buckets or 2)
    assert all(file == file.sort_by("digest") for file in files)
    assert sorted(compacted.entries().collect()) == sorted(index.entries().collect())
    batch = [(90, " 4 1"), (91, "new")]
    assert collect_dedup_results(compacted, spark, batch) == [
        (90, 41, 1, False),
        (91, 91, 1, True),
    ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
