"""Test the reader for each input format and the errors raised for incomplete input."""

import csv
import gzip
import json
import os
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_df, make_invoice_line, write_table
from tierline import storage
from tierline.functions.frames import create_local_df
from tierline.operators import configs, exports
from tierline.plans import behavior, billing, inputs
from tierline.sources import headings, schemas
from tierline.sources.connectors import read_configs, read_exports
from tierline.sources.csv_files import read_written_csv, write_csv
from tierline.sources.feeds import read_feed_csv
from tierline.sources.reports import read_reports
from tierline.sources.schemas import MissingColumnsError
from tierline.sources.tables import read_path

NOON = "2025-01-06 12:00:00"

# Synthetic strings that a misconfigured CSV reader or writer would corrupt.
CSV_EDGE_CASE_TEXTS = [
    *(
        " padded ",
        " ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"start',
        "back\\slash\\",
        '\\"',
        "#note",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "one\rreturn",
        "\n",
        "\t",
        "null",
        "é😀",
        "\ufeffmark",
        "a\0b",
    ),
    "x" * 50_000,
]


def write_rows(path, rows, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        csv.writer(file, **options).writerows(rows)
    return str(path)


@pytest.fixture
def settings(spark):
    duration_properties = {"a": "timing.total", "b": 'Time, "Spent"'}
    rows = [
        {
            "config_id": config_id,
            "company_id": company_id,
            "mixpanel": {"duration_property": name},
        }
        for config_id, (company_id, name) in enumerate(duration_properties.items())
    ]
    return configs.resolve_settings(make_df(spark, schemas.CONNECTOR_CONFIGS, rows))


def test_error_lists_all_missing_required_columns(spark, tmp_path):
    lines_df = make_df(spark, schemas.INVOICE_LINES, [make_invoice_line(0, 1)])
    incomplete_df = lines_df.drop("quantity", "unit_price", "country")
    incomplete_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with pytest.raises(MissingColumnsError, match="quantity, unit_price$"):
        billing.clean_invoice_lines(spark, str(tmp_path))


def test_error_identifies_later_part_file_missing_required_column(spark, tmp_path):
    columns_without_price = {
        name: dtype
        for name, dtype in schemas.LEDGER.columns.items()
        if name != "unit_price"
    }
    for table in (
        schemas.LEDGER,
        schemas.Table(schemas.LEDGER.name, columns_without_price),
        schemas.LEDGER,
    ):
        write_table(tmp_path, table, [make_invoice_line(0, 1)])
    expected_error = "part-1.parquet lacks required columns: unit_price"
    with pytest.raises(MissingColumnsError, match=expected_error):
        billing.clean_invoice_lines(spark, str(tmp_path))
    force_spark_fallback = patch.object(headings, "_read_directly", side_effect=OSError)
    with force_spark_fallback, pytest.raises(MissingColumnsError, match=expected_error):
        billing.clean_invoice_lines(spark, str(tmp_path))


@pytest.mark.parametrize("price", ["0.004", "0.015", "1e11"])
def test_price_exceeding_decimal_precision_or_scale_raises(spark, tmp_path, price):
    header = [
        "country",
        "customer_id",
        "invoice_no",
        "quantity",
        "invoice_date",
        "unit_price",
    ]
    path = write_rows(
        tmp_path / "ledger.csv", [header, ["FR", 1, 1, 1_000_000, NOON, price]]
    )
    with pytest.raises(Exception, match=f"ledger.csv: unit_price {price} does not fit"):
        read_path(spark, path, schemas.LEDGER).collect()


def test_export_parsing_allows_duplicate_json_keys_in_any_session(wide_spark):
    payloads = {
        "mixpanel": '{"event":"x","properties":{"time":60,"distinct_id":"u","os":"a","os":"b"}}',
        "amplitude": f'{{"event_type":"y","event_time":"{NOON}","os":1,"os":2}}',
    }
    lines_df = create_local_df(
        wide_spark, payloads.items(), "vendor string, payload string"
    )
    events_df = exports.parse_lines(lines_df).filter(exports.IS_MAPPED)
    assert sorted(
        row.event_name for row in events_df.select("event_name").collect()
    ) == ["x", "y"]


def test_reads_ledger_exported_from_spreadsheet(spark, tmp_path):
    rows = [
        [
            "Country",
            "CustomerID",
            "Item.No",
            "InvoiceNo",
            "Quantity",
            "InvoiceDate",
            "Unit Price",
        ],
        ["FR", "17850.0", "x", "C12", "-2", NOON, "2.55"],
        ["FR", "", "x", "13", "many", NOON, "free"],
    ]
    ledger_df = read_path(
        spark, write_rows(tmp_path / "ledger.csv", rows), schemas.LEDGER
    )
    actual = ledger_df.select(
        "customer_id", "invoice_no", "quantity", "unit_price"
    ).collect()
    assert actual == [(17850, "C12", -2, Decimal("2.55")), (None, "13", None, None)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [0.1 + 0.2, float("inf"), -1e-320, None]
    rows = [
        (text, number)
        for text in (*CSV_EDGE_CASE_TEXTS, "", None)
        for number in numbers
    ]
    expected_df = create_local_df(
        spark, [(1, *row) for row in rows], "id int, text string, number double"
    )
    write_csv(expected_df, str(tmp_path / "out"))
    actual_df = read_written_csv(spark, str(tmp_path / "out"), expected_df.schema)
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_weekly_reports_round_trip_through_csv(spark, tiny_dir, tmp_path):
    reports_df = inputs.reports(spark, tiny_dir)
    write_csv(reports_df, f"{tmp_path}/reports.csv")
    assert_same_rows(
        collect_rows(read_reports(spark, f"{tmp_path}/reports.csv")),
        collect_rows(reports_df),
    )


def test_reads_event_files_with_mixed_schemas(spark, settings, tmp_path):
    required_columns = ["company_id", "user_id", "event_name", "timestamp"]
    write_rows(
        tmp_path / "one file.csv",
        [
            [*required_columns, "timing.total"],
            ["a", "1", "close", NOON, " 61.5"],
            ["a", "2", "close", NOON, "NaN"],
            ["a", "3", "close", "soon", "1"],
            ["b", "4", "", NOON, "9"],
        ],
        encoding="utf-8-sig",
    )
    write_rows(
        tmp_path / "nested" / "two.csv",
        [
            ['Time, "Spent"', *reversed(required_columns), "duration_seconds"],
            ["7", NOON, "close", "5", "b", "8"],
            ["7", NOON, "close", "6", "no config", "8"],
        ],
        lineterminator="\n",
    )
    write_rows(tmp_path / "three.csv", [required_columns, [], ["a", "7", "open", NOON]])
    events = behavior.ingest_event_files(spark, str(tmp_path), settings).collect()
    durations = {row.user_id: row.duration_seconds for row in events}
    assert durations == {"1": 61.5, "2": None, "4": None, "5": 7, "6": 8, "7": None}
    assert {row.event_time for row in events} == {datetime.fromisoformat(NOON)}
    assert {row.event_name for row in events} == {"open", "close", None}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_event_file_ingestion_preserves_text(spark, settings, tmp_path, line_end):
    rows = [["event_name", "company_id", "timestamp", "user_id"]]
    rows += [[text, "a", NOON, text] for text in CSV_EDGE_CASE_TEXTS]
    path = write_rows(tmp_path / "e.csv", rows, lineterminator=line_end)
    events_df = behavior.ingest_event_files(spark, path, settings).select(
        "user_id", "event_name"
    )
    assert_same_rows(
        collect_rows(events_df), [(text, text) for text in CSV_EDGE_CASE_TEXTS]
    )


def test_error_identifies_event_file_missing_required_column(spark, settings, tmp_path):
    write_rows(
        tmp_path / "good.csv", [["company_id", "user_id", "event_name", "timestamp"]]
    )
    write_rows(
        tmp_path / "bad.csv", [["company_id", "user", "event_name", "timestamp"]]
    )
    with pytest.raises(
        MissingColumnsError, match="bad.csv lacks required columns: user_id"
    ):
        behavior.ingest_event_files(spark, str(tmp_path), settings)


def test_error_identifies_event_file_missing_header(spark, settings, tmp_path):
    write_rows(tmp_path / "bare.csv", [["a", "1", "open", NOON]])
    with pytest.raises(
        MissingColumnsError, match="bare.csv lacks required columns: company_id"
    ):
        behavior.ingest_event_files(spark, str(tmp_path), settings)


def test_latest_config_file_takes_precedence(spark, tmp_path):
    for age, name in enumerate(["new", "old"]):
        path = tmp_path / f"{name}.json"
        config = {"company_id": "a", "amplitude": {"session_event": name}, "comment": 1}
        path.write_text(json.dumps(config, indent=2))
        os.utime(path, (1000 - age, 1000 - age))
    (tmp_path / "blank.json").write_text("{}")
    (tmp_path / "notes.txt").write_text("not a config")
    resolved = configs.resolve_settings(read_configs(spark, str(tmp_path))).collect()
    session_start_events = {row.company_id: row.session_start_event for row in resolved}
    assert session_start_events == {"a": "new", "unknown_company": "session_start"}


def test_reads_plain_and_gzipped_export_files(spark, settings, tmp_path):
    mixpanel_event = {
        "event": "x",
        "properties": {"time": 60, "distinct_id": 7, "timing.total": 1.5},
    }
    amplitude_event = {"event_type": "y", "amplitude_id": 9, "event_time": f"{NOON}.25"}
    mixpanel_dir = tmp_path / "vendor=mixpanel" / "company_id=a"
    amplitude_dir = tmp_path / "vendor=amplitude" / "company_id=007"
    for partition_dir in (mixpanel_dir, amplitude_dir):
        partition_dir.mkdir(parents=True)
    # The second line simulates a truncated record.
    (mixpanel_dir / "day.json").write_text(
        json.dumps(mixpanel_event) + '\n{"event": "x", "prop\n'
    )
    (amplitude_dir / "day.json.gz").write_bytes(
        gzip.compress(json.dumps(amplitude_event).encode())
    )
    parsed_df = exports.parse_lines_with_duration(
        read_exports(spark, str(tmp_path)), settings
    )
    assert_same_rows(
        collect_rows(
            parsed_df.select("company_id", "user_id", "event_time", "duration_seconds")
        ),
        [
            ("a", "7", datetime(1970, 1, 1, 0, 1), 1.5),
            ("a", None, None, None),
            ("007", "9", datetime(2025, 1, 6, 12, 0, 0, 250000), None),
        ],
    )


def test_feed_reader_preserves_order_and_distinguishes_empty_from_missing(
    spark, tmp_path
):
    (tmp_path / "b.csv").write_text("company_name, company_id\nLast,a\n")
    (tmp_path / "a.csv").write_text(
        'company_name, company_id\n "First, Inc" ,a\n\n,b\n'
    )
    feed_df = read_feed_csv(spark, str(tmp_path), schemas.COMPANY_NAMES).orderBy(
        "row_no"
    )
    assert feed_df.select(
        "row_no", "company_id", "company_name", "company_category"
    ).collect() == [
        (1, "a", "First, Inc", None),
        (2, "b", "", None),
        (3, "a", "Last", None),
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert storage.make_unique_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
