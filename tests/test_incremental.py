"""Incremental table updates are idempotent and recover from interrupted writes."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import stopping_after
from tests.tables import make_df, make_invoice_line, week_date, write_table
from tierline import storage
from tierline.functions.frames import create_local_df
from tierline.jobs import refresh
from tierline.jobs.results_sql import REFRESHED_FINANCIALS
from tierline.sources.incremental import SubtotalLog, UpsertTable
from tierline.sources.schemas import INVOICE_LINES

COLUMNS = "id int, value string"
FULL_REBUILD = f"SELECT * EXCLUDE (last_delivery) FROM ({REFRESHED_FINANCIALS})"


@pytest.fixture
def table(spark, tmp_path):
    """Create an upsert table partitioned by ``id DIV 10``, with rows in two partitions."""
    upsert_table = UpsertTable(
        str(tmp_path), StructType.fromDDL(COLUMNS), ["id"], "int(id DIV 10)"
    )
    upsert_table.upsert(
        create_local_df(spark, [(1, "old"), (2, "old"), (11, "old")], COLUMNS)
    )
    return upsert_table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_partition = tmp_path / "current" / "part=1"
    original_files = set(unaffected_partition.iterdir())
    table.upsert(create_local_df(spark, [(2, "new"), (3, "new")], COLUMNS))
    assert sorted(collect_rows(table.read(spark))) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (11, "old"),
    ]
    assert set(unaffected_partition.iterdir()) == original_files


def test_next_upsert_recovers_partition_lost_during_replacement(spark, table, tmp_path):
    def delete_partition_and_fail(*_):
        for file in (tmp_path / "current" / "part=0").iterdir():
            file.unlink()
        raise RuntimeError("stopped on purpose")

    with patch.object(storage, "replace_partitions", delete_partition_and_fail):
        with pytest.raises(RuntimeError, match="on purpose"):
            table.upsert(create_local_df(spark, [(2, "new")], COLUMNS))
    table.upsert(create_local_df(spark, [(12, "new")], COLUMNS))
    assert sorted(collect_rows(table.read(spark))) == [
        (1, "old"),
        (2, "new"),
        (11, "old"),
        (12, "new"),
    ]


def test_subtotal_log_bounds_file_count_and_recovers_from_failed_compaction(
    spark, tmp_path
):
    def add_batch(batch_id):
        rows = [(week_date(0), 1), (week_date(batch_id + 1), 1)]
        return dict(
            log.add(
                batch_id, create_local_df(spark, rows, "week date, n bigint")
            ).collect()
        )

    def delete_partition_and_fail(*_):
        for file in hot_partition.rglob("*.parquet"):
            file.unlink()
        raise RuntimeError("stopped on purpose")

    log = SubtotalLog(str(tmp_path), ["week"], max_batches=2)
    hot_partition = (
        tmp_path / "current" / f"part={(week_date(0) - date(1970, 1, 1)).days}"
    )
    add_batch(0)
    add_batch(1)
    with patch.object(storage, "replace_partitions", delete_partition_and_fail):
        with pytest.raises(RuntimeError, match="on purpose"):
            add_batch(2)
    for batch_id in (2, 2, 3, 3, 4, 4, 5):
        assert add_batch(batch_id) == {
            week_date(0): batch_id + 1,
            week_date(batch_id + 1): 1,
        }
        assert len(list(hot_partition.rglob("*.parquet"))) <= 3


def test_late_invoice_line_updates_later_trends_and_earlier_labels_exactly_once(
    spark, tmp_path
):
    store_dir = str(tmp_path)
    initial_df = make_df(
        spark, INVOICE_LINES, [make_invoice_line(week, 100) for week in range(10)]
    )
    late_df = make_df(
        spark,
        INVOICE_LINES,
        [
            make_invoice_line(4, 100, invoice_no="C4"),
            make_invoice_line(9, 5, company_id="b"),
        ],
    )
    assert refresh.apply_delivery(initial_df, 1, store_dir)
    with stopping_after(storage, "replace_partitions"):
        refresh.apply_delivery(late_df, 2, store_dir)
    with stopping_after(storage, "write_json"):
        refresh.apply_delivery(late_df, 2, store_dir)
    assert refresh.apply_delivery(late_df, 2, store_dir)

    stored_rows = refresh.weekly_table(store_dir).read(spark).collect()
    rows_by_key = {(row.company_id, row.week_start): row for row in stored_rows}
    updated_row = rows_by_key["a", week_date(4)]
    assert (updated_row.gross_revenue, updated_row.active_customers) == (200, 1)
    assert updated_row.last_delivery == 2
    assert (
        rows_by_key["a", week_date(7)].rolling_4w_revenue,
        rows_by_key["a", week_date(7)].last_delivery,
    ) == (125, 1)
    assert rows_by_key["a", week_date(0)].bad_outcome_4w == 1
    assert (
        rows_by_key["b", week_date(0)].gross_revenue,
        rows_by_key["b", week_date(0)].last_delivery,
    ) == (0, None)
    assert len(stored_rows) == 20

    assert not refresh.apply_delivery(late_df, 2, store_dir)
    assert_same_rows(
        collect_rows(refresh.weekly_table(store_dir).read(spark)), stored_rows
    )


def test_recent_delivery_rewrites_old_partitions_only_to_backfill_new_company(
    spark, tmp_path
):
    def apply_and_verify_delivery(delivery_id, rows):
        write_table(tmp_path, INVOICE_LINES, rows)
        refresh.apply_delivery(
            make_df(spark, INVOICE_LINES, rows), delivery_id, str(store_dir)
        )
        stored_df = (
            refresh.weekly_table(str(store_dir)).read(spark).drop("last_delivery")
        )
        assert_matches_sql(stored_df, FULL_REBUILD, str(tmp_path))
        return set(
            (store_dir / "weekly_financials" / "current" / "part=202501").iterdir()
        )

    store_dir = tmp_path / "store"
    january_files = apply_and_verify_delivery(
        1, [make_invoice_line(week, 100 + 37 * week % 90) for week in range(40)]
    )
    assert (
        apply_and_verify_delivery(
            2, [make_invoice_line(35, 400, invoice_no="C35"), make_invoice_line(44, 10)]
        )
        == january_files
    )
    assert (
        apply_and_verify_delivery(3, [make_invoice_line(70, 10, company_id="b")])
        != january_files
    )


def test_cutoff_dates_affect_only_last_delivery_column(spark, awkward_dir):
    cutoff_dates = [date(2020, 1, 1), date(2025, 11, 1)]
    financials_df = refresh.refresh_weekly_financials(
        spark, awkward_dir, cuts=cutoff_dates
    ).drop("last_delivery")
    assert_matches_sql(financials_df, FULL_REBUILD, awkward_dir)
