"""Test that streams match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random
from unittest.mock import PropertyMock, patch

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.faults import stopping_after
from tests.tables import (
    make_event,
    make_invoice_line,
    read_rows,
    week_date,
    write_table,
)
from tierline import storage
from tierline.jobs.results_sql import EXPORTED_EVENTS
from tierline.plans.behavior_sql import VALID_EVENTS
from tierline.sources import schemas
from tierline.sources.incremental import BatchLog
from tierline.sources.tables import table_source
from tierline.streaming import decisions, landing, results_sql, weekly
from tierline.streaming.runner import TriggerConfig, run_stream

ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)

LINES = schemas.INVOICE_LINES
EVENTS = schemas.PRODUCT_EVENTS
REPORTS = schemas.WEEKLY_REPORTS


def run_interrupted_stream(spark, stream, tables, source_dir, work_dir):
    """Stream each table as three shuffled files, inject a failure in the second batch, and restart.

    The third batch compacts all logs.
    """
    for static_table in (schemas.CONNECTOR_CONFIGS, schemas.MODEL_TERMS):
        write_table(work_dir, static_table, read_rows(source_dir, static_table))
    shuffled_rows = [read_rows(source_dir, table) for table in tables]
    for rows in shuffled_rows:
        Random(11).shuffle(rows)

    def write_batch(batch_index):
        for table, rows in zip(tables, shuffled_rows):
            write_table(work_dir, table, rows[batch_index::3])

    def run():
        return stream(spark, str(work_dir), str(work_dir / "out"), ONE_FILE_AT_A_TIME)

    write_batch(0)
    run()
    write_batch(1)
    write_batch(2)
    writes_before_failure = 1 if tables == [REPORTS] else 2
    with stopping_after(storage, "replace_partitions", writes_before_failure):
        run()
    with patch.object(BatchLog, "max_batches", PropertyMock(return_value=2)):
        return run()


@pytest.mark.parametrize(
    ("stream", "tables", "sql"),
    [
        (weekly.stream_weekly_revenue, [LINES], results_sql.WEEKLY_REVENUE),
        (weekly.stream_weekly_signals, [EVENTS], results_sql.WEEKLY_SIGNALS),
        (
            weekly.stream_revenue_with_usage,
            [LINES, EVENTS],
            results_sql.REVENUE_WITH_USAGE,
        ),
        (decisions.stream_current_scores, [REPORTS], results_sql.CURRENT_SCORES),
        (decisions.stream_tier_downgrades, [REPORTS], results_sql.TIER_DOWNGRADES),
    ],
    ids=["revenue", "signals", "revenue_with_usage", "current_scores", "downgrades"],
)
def test_out_of_order_stream_matches_sql_after_restart(
    spark, awkward_dir, tmp_path, stream, tables, sql
):
    result_df = run_interrupted_stream(spark, stream, tables, awkward_dir, tmp_path)
    assert_matches_sql(result_df, sql, awkward_dir)
    third_batch_dirs = (tmp_path / "out").rglob("batch_id=2")
    assert any(
        list(batch_dir.parent.glob("*.parquet")) for batch_dir in third_batch_dirs
    )


def test_landing_writes_events_exactly_once_by_week_and_quarantines_invalid(
    spark, awkward_dir, tmp_path
):
    landed_df = run_interrupted_stream(
        spark, landing.stream_event_landing, [EVENTS], awkward_dir, tmp_path
    )
    assert_matches_sql(landed_df, results_sql.LANDED_EVENTS, awkward_dir)
    partition_df = spark.read.parquet(f"{tmp_path}/out/events/week_start=2025-11-03")
    assert (
        partition_df.count()
        == landed_df.filter("week_start = '2025-11-03'").count()
        > 0
    )

    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    invalid_events_sql = f"SELECT event_id FROM product_events ANTI JOIN ({VALID_EVENTS}) USING (event_id)"
    assert_matches_sql(
        quarantine_df.select("event_id"), invalid_events_sql, awkward_dir
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"missing_company", "missing_time", "bad_time"}


def test_export_lines_are_mapped_and_counted_exactly_once(spark, awkward_dir, tmp_path):
    daily_counts_df = run_interrupted_stream(
        spark,
        landing.stream_export_ingest,
        [schemas.VENDOR_EXPORTS],
        awkward_dir,
        tmp_path,
    )
    assert_matches_sql(daily_counts_df, results_sql.DAILY_EXPORT_COUNTS, awkward_dir)
    columns = ["line_id", "user_id", "event_name", "event_time", "duration_seconds"]
    with connect_duckdb(awkward_dir) as connection:
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{tmp_path}/out/events").select(columns)),
            connection.sql(EXPORTED_EVENTS).select(*columns).fetchall(),
        )


def test_late_report_retracts_alert_and_emits_replacement(spark, tmp_path):
    healthy_metrics = {
        "acceptance_rate": 0.9,
        "session_duration_change_pct": 0.1,
        "frustration_score": 1.0,
        "top_customer_concentration": 0.1,
    }

    def ingest_and_get_alerts(*reports):
        rows = [
            {"company_id": "a", "week_start": week_date(n)} | metrics
            for n, metrics in reports
        ]
        write_table(tmp_path, REPORTS, rows)
        alerts_df = decisions.stream_tier_downgrades(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [(row.previous_week, row.week_start) for row in alerts_df.collect()]

    write_table(tmp_path, schemas.MODEL_TERMS, [])
    assert ingest_and_get_alerts((0, healthy_metrics), (9, {})) == [
        (week_date(0), week_date(9))
    ]
    assert ingest_and_get_alerts((4, {})) == [(week_date(0), week_date(4))]


def test_batch_writes_only_changed_decisions(spark, tmp_path):
    def ingest_and_count_stored_rows(reports):
        write_table(tmp_path, REPORTS, reports)
        assert (
            decisions.stream_current_scores(
                spark, str(tmp_path), str(output_dir)
            ).count()
            == 50
        )
        return spark.read.parquet(f"{output_dir}/current_scores/current").count()

    output_dir = tmp_path / "out"
    write_table(tmp_path, schemas.MODEL_TERMS, [])
    assert (
        ingest_and_count_stored_rows(
            [{"company_id": f"c{n}", "week_start": week_date(0)} for n in range(50)]
        )
        == 50
    )
    assert (
        ingest_and_count_stored_rows([{"company_id": "c7", "week_start": week_date(1)}])
        == 51
    )


def test_batch_reads_only_affected_weeks(spark, tmp_path):
    def ingest_events(events):
        write_table(tmp_path, EVENTS, events)
        return weekly.stream_weekly_signals(spark, str(tmp_path), str(tmp_path / "out"))

    config = {
        "config_id": 1,
        "company_id": "a",
        "mixpanel": {"session_end_event": "close"},
    }
    write_table(tmp_path, schemas.CONNECTOR_CONFIGS, [config])
    ingest_events(
        [make_event(2 * n, "open", duration_seconds=10.0 + n) for n in range(12)]
    )
    oldest_file = min(
        (tmp_path / "out" / "weekly_signals" / "current").rglob("*.parquet")
    )
    original_bytes = oldest_file.read_bytes()
    oldest_file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    ingest_events([make_event(13, "open", duration_seconds=99.0)])
    oldest_file.write_bytes(original_bytes)
    assert_matches_sql(ingest_events([]), results_sql.WEEKLY_SIGNALS, str(tmp_path))

    # The company's first session-end event changes the duration source for all of its weeks.
    signals_df = ingest_events([make_event(22, "close", duration_seconds=5.0)])
    assert_matches_sql(signals_df, results_sql.WEEKLY_SIGNALS, str(tmp_path))


def test_running_stream_fails_on_file_missing_required_column(spark, tmp_path):
    def write_invalid_file(_batch_df, batch_id):
        processed_batch_ids.append(batch_id)
        write_table(
            tmp_path,
            schemas.Table(LINES.name, {"invoice_no": "string"}),
            [make_invoice_line(0, 1)],
        )

    processed_batch_ids = []
    source = table_source(spark, str(tmp_path), LINES)
    for week_index in range(2):
        write_table(tmp_path, LINES, [make_invoice_line(week_index, 1)])
    with pytest.raises(
        Exception, match="part-2.parquet lacks required columns: company_id"
    ):
        run_stream(
            source.stream(1),
            [source],
            write_invalid_file,
            str(tmp_path / "out"),
            TriggerConfig(),
        )
    assert processed_batch_ids == [0]


def test_stream_handles_lagging_source_and_batch_without_valid_rows(spark, tmp_path):
    def run_and_get_coverage():
        result_df = weekly.stream_revenue_with_usage(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [
            (row.coverage, row.gross_revenue, row.active_users)
            for row in result_df.collect()
        ]

    write_table(tmp_path, schemas.CONNECTOR_CONFIGS, [])
    (tmp_path / "invoice_lines.parquet").mkdir()
    write_table(tmp_path, EVENTS, [make_event(0, "open")])
    assert run_and_get_coverage() == [("usage_only", None, 1)]
    write_table(tmp_path, EVENTS, [make_event(0, "open", company_id=None)])
    assert run_and_get_coverage() == [("usage_only", None, 1)]


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    def run_and_get_revenue():
        revenue_df = weekly.stream_weekly_revenue(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return revenue_df.first().gross_revenue

    write_table(tmp_path, LINES, [make_invoice_line(0, 1)])
    assert run_and_get_revenue() == 1
    table_dir = write_table(tmp_path, LINES, [make_invoice_line(0, 2)])
    os.utime(f"{table_dir}/part-1.parquet", (1e9, 1e9))
    assert run_and_get_revenue() == 3


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    write_table(tmp_path, LINES, [make_invoice_line(0, 1)])
    staging_dir = write_table(tmp_path / "elsewhere", LINES, [make_invoice_line(0, 2)])
    stream_args = (
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        TriggerConfig(interval="1 second"),
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(weekly.stream_weekly_revenue, *stream_args)
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            os.link(
                f"{staging_dir}/part-0.parquet",
                tmp_path / "invoice_lines.parquet" / "new.parquet",
            )
            # Wait twice: the first call may return after a file listing that began before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert stream_future.result().first().gross_revenue == 3
