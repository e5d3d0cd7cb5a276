"""End-to-end tests of the output written by jobs run through the CLI."""

import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import (
    make_event,
    make_invoice_line,
    read_rows,
    week_date,
    write_table,
)
from tierline import cli, storage
from tierline.jobs import results_sql
from tierline.plans import (
    behavior_sql,
    billing,
    billing_sql,
    dashboard_sql,
    scores,
    scores_sql,
)
from tierline.sources import schemas
from tierline.sources.csv_files import read_written_csv

CONNECTED_TABLES = (
    schemas.PRODUCT_EVENTS,
    schemas.CONNECTOR_CONFIGS,
    schemas.SUPPORT_TICKETS,
    schemas.COMPANY_NAMES,
    schemas.MODEL_TERMS,
)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, out):
    def run_command(command, source, *options, output=out, status=0):
        arguments = [*command.split(), "--input", source, "--output", output, *options]
        assert cli.main([str(argument) for argument in arguments], spark) == status

    return run_command


def read_csv(directory: Path) -> pd.DataFrame:
    part_files = sorted(directory.glob("*.csv"))
    return pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files
    )


def fetch_rows(sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_dataset_job_overwrites_only_its_own_outputs(spark, run, out, tiny_dir):
    out.mkdir()
    (out / "notes.txt").write_text("kept")
    spark.range(3).write.parquet(f"{out}/weekly_dataset.parquet")
    run("build-dataset", tiny_dir)
    assert (out / "notes.txt").read_text() == "kept"

    written_df = spark.read.parquet(f"{out}/weekly_dataset.parquet")
    extra_columns = {"mrr_change_next_12w", "financial_feature_source", "score_version"}
    assert extra_columns < set(written_df.columns)
    metadata = json.loads((out / "metadata.json").read_text())
    row_count, company_count, week_min, week_max, trainable_count, positive_rate = (
        fetch_rows(billing_sql.DATASET_METADATA, tiny_dir)[0]
    )
    assert written_df.count() == metadata["row_count"] == row_count
    assert (metadata["week_min"], metadata["week_max"]) == (
        str(week_min),
        str(week_max),
    )
    assert (metadata["companies"], metadata["trainable_rows_8w"]) == (
        company_count,
        trainable_count,
    )
    assert metadata["positive_rate_8w"] == pytest.approx(positive_rate)


@pytest.mark.parametrize("command", ["build-dataset", "score"])
def test_missing_column_fails_job_before_writing(
    spark, run, out, tmp_path, capsys, command
):
    write_table(tmp_path, schemas.INVOICE_LINES, [make_invoice_line(0, 1)])
    for table in CONNECTED_TABLES:
        columns = {
            name: data_type
            for name, data_type in table.columns.items()
            if name != "frustration"
        }
        write_table(tmp_path, schemas.Table(table.name, columns), [])
    run(command, tmp_path, status=1)
    assert "lacks required columns: frustration" in capsys.readouterr().err
    assert not out.exists()


def test_builds_proxy_dataset_from_csv_ledger(run, out, tmp_path):
    ledger_path = tmp_path / "ledger.csv"
    sales = [f"{n},2,{week_date(n % 3)} 09:30:00,{n}.25,{n}.0,FR" for n in range(1, 10)]
    header = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    ledger_path.write_text("\n".join([header, *sales]))
    run("build-proxy-dataset", ledger_path, "--companies", 1, status=1)
    run("build-proxy-dataset", ledger_path, "--companies", 4, "--method", "dealt")
    dataset_df = read_csv(out / "proxy_dataset.csv")
    assert (
        len(dataset_df)
        == 4 * 3
        == json.loads((out / "metadata.json").read_text())["row_count"]
    )
    assert dataset_df.net_revenue.astype(float).sum() == 94.5


def test_trains_model_on_proxy_dataset(run, out, sample_dir):
    run("build-proxy-dataset", f"{sample_dir}/invoice_lines.parquet")
    run(
        "train",
        out / "proxy_dataset.csv",
        "--kind",
        "logistic",
        output=out / "training",
    )
    splits = json.loads((out / "training" / "metrics.json").read_text())["splits"]
    trainable_count = json.loads((out / "metadata.json").read_text())[
        "trainable_rows_8w"
    ]
    assert sum(split["row_count"] for split in splits.values()) == trainable_count
    assert splits["test"]["roc_auc"] > 0.6
    assert len(read_csv(out / "training" / "latest_scores.csv")) == 80


def test_event_connector_reads_json_config_and_csv_events(run, out, tmp_path):
    configs = [
        {"company_id": "a", "analytics_sources": ["mixpanel", "amplitude"]},
        {"company_id": "b", "output_contract": ["active_users", "seat_count"]},
    ]
    (tmp_path / "config.json").write_text(json.dumps(configs))
    (tmp_path / "events.csv").write_text(
        "company_id,user_id,event_name,timestamp\n"
        "a,u,session_start,2025-01-08 10:00:00\nb,u,session_start,2025-01-08 10:00:00\n"
    )
    options = ["--config", tmp_path / "config.json", "--identity-note", "pilot"]
    run("connect-events", tmp_path / "events.csv", *options)
    run("connect-events", tmp_path / "events.csv", *options)
    (signals_row,) = read_csv(out / "behavioral_signals.csv").to_numpy().tolist()
    assert "|".join(signals_row) == (
        "a|pilot|2025-01-06|0.0|1|0.0|1|1.0|0.0|mixpanel,amplitude|behavioral_connector_v1"
    )
    rejected_df = read_csv(out / "refused_companies.csv")
    assert rejected_df[["company_id", "missing_field"]].to_numpy().tolist() == [
        ["b", "seat_count"]
    ]


def test_shared_config_applies_to_all_companies(run, out, tmp_path):
    mapping = {"session_start_event": "open", "duration_property": "length"}
    (tmp_path / "config.json").write_text(
        json.dumps({"company_id": "demo", "mixpanel": mapping})
    )
    rows = [
        f"{company},u,open,{week_date(n)} 10:00:00,{n + 4}"
        for company in "ab"
        for n in range(5)
    ]
    header = "company_id,user_id,event_name,timestamp,length"
    (tmp_path / "events.csv").write_text("\n".join([header, *rows]))
    options = ["--config", tmp_path / "config.json", "--shared-config"]
    run("connect-events", tmp_path / "events.csv", *options)
    signals_df = read_csv(out / "behavioral_signals.csv").sort_values(
        ["company_id", "week_start"]
    )
    assert list(signals_df.session_count) == ["1"] * 10
    assert (
        list(signals_df.session_duration_change_pct)
        == ["0.0", "0.0", "0.0", "0.0", "1.0"] * 2
    )


def test_shared_output_contract_violation_fails_job(
    run, out, tmp_path, tiny_dir, capsys
):
    (tmp_path / "config.json").write_text(
        json.dumps({"output_contract": ["seat_count"]})
    )
    options = ["--config", tmp_path / "config.json", "--shared-config"]
    run("connect-events", f"{tiny_dir}/product_events.parquet", *options, status=1)
    assert "seat_count" in capsys.readouterr().err
    assert not out.exists()


def test_event_connector_accepts_time_format_and_counts_skipped_lines(
    run, out, tmp_path
):
    def run_and_read_report(*options):
        run(
            "connect-events",
            tmp_path / "events.csv",
            "--config",
            tmp_path / "c.json",
            *options,
        )
        return list(json.loads((out / "line_report.json").read_text()).values())

    (tmp_path / "c.json").write_text("{}")
    rows = ["a,u,x,2025-01-13T01:00:00+02:00", "a,u,x,soon", ",u,x,2025-01-08 10:00:00"]
    header = "company_id,user_id,event_name,timestamp"
    (tmp_path / "events.csv").write_text("\n".join([header, *rows]))
    assert run_and_read_report() == [3, 3, 1, 2]
    assert run_and_read_report("--time-format", "yyyy-MM-dd'T'HH:mm:ssXXX") == [
        3,
        2,
        1,
        1,
    ]
    assert list(read_csv(out / "behavioral_signals.csv").week_start) == ["2025-01-06"]


def test_landed_deliveries_are_readable_by_weekly_jobs(
    spark, run, out, tmp_path, capsys
):
    billing_dir = tmp_path / "billing"
    billing_dir.mkdir()
    header = "invoice_no,company_id,customer_id,quantity,unit_price,invoice_date"
    (billing_dir / "1.csv").write_text(
        f"{header}\n1,a,1,2,2.50,3/9/2025 2:30\n2,a,1,1,1,13/13/2025\n"
    )
    delivery_spec = f"invoice_lines,7,{billing_dir},M/d/yyyy H:mm"
    for _ in range(2):
        run("land", delivery_spec)
    (billing_dir / "2.csv").write_text(header.replace("quantity", "pieces"))
    run("land", delivery_spec, status=1)
    assert "2.csv lacks required columns: quantity" in capsys.readouterr().err

    (landed_row,) = billing.clean_invoice_lines(spark, str(out)).collect()
    assert (str(landed_row.invoice_date), landed_row.line_revenue) == (
        "2025-03-09 02:30:00",
        5,
    )
    (quarantined_row,) = spark.read.parquet(f"{out}/quarantine/invoice_lines").collect()
    assert (
        quarantined_row.invoice_date,
        quarantined_row.delivery,
        quarantined_row.reason,
    ) == ("13/13/2025", 7, "bad_time")
    assert quarantined_row.file.endswith("billing/1.csv")


def test_landing_stages_only_unparsed_raw_timestamps_and_uses_zstd(
    spark, run, out, tmp_path
):
    # Synthetic events with a valid, a malformed and a missing timestamp.
    rows = [
        f"a,u,opened,{timestamp}" for timestamp in ("3/9/2025 2:30", "13/13/2025", "")
    ]
    header = "company_id,user_id,event_name,event_time"
    (tmp_path / "events.csv").write_text("\n".join([header, *rows]))
    shared_dir = Path(storage.get_shared_dir(spark))
    existing_dirs = set(shared_dir.glob("delivered-*"))
    run("land", f"product_events,1,{tmp_path}/events.csv,M/d/yyyy H:mm")

    (staging_dir,) = set(shared_dir.glob("delivered-*")) - existing_dirs
    assert pq.read_table(staging_dir)["event_time"].to_pylist() == [
        None,
        "13/13/2025",
        None,
    ]
    file_metadata = [
        pq.read_metadata(path)
        for directory in (staging_dir, out)
        for path in directory.rglob("part-*")
    ]
    assert [
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    ] == ["ZSTD"] * 3
    (landed_row,) = read_rows(str(out), schemas.PRODUCT_EVENTS)
    assert landed_row["event_time"] == "2025-03-09 02:30:00"
    quarantined_df = spark.read.parquet(f"{out}/quarantine/product_events").select(
        "reason", "event_time"
    )
    assert sorted(quarantined_df.collect()) == [
        ("bad_time", "13/13/2025"),
        ("missing_time", None),
    ]


def test_policy_options_change_tiers_and_labels(spark, run, out, tmp_path):
    for table in CONNECTED_TABLES:
        write_table(tmp_path, table, [])
    write_table(
        tmp_path,
        schemas.INVOICE_LINES,
        [make_invoice_line(0, 10), make_invoice_line(1, 1)],
    )
    low_risk_intercept = {
        "term": "intercept",
        "fill_value": 0.0,
        "center": 0.0,
        "spread": 1.0,
        "weight": -30.0,
    }
    write_table(tmp_path, schemas.MODEL_TERMS, [low_risk_intercept])
    for options, expected_tier in (([], 4), (["--rule-weight", 10], 1)):
        run("score", tmp_path, *options)
        assert (
            spark.read.parquet(f"{out}/score_history/current").first().final_tier
            == expected_tier
        )
    run("build-dataset", tmp_path, "--horizons", 1, "--min-mrr", 40)
    dataset_df = spark.read.parquet(f"{out}/weekly_dataset.parquet").orderBy(
        "week_start"
    )
    assert [row.bad_outcome_1w for row in dataset_df.collect()] == [1, 0]
    run("backtest", tmp_path, "--rule-weights", 10, "--horizons", 1, "--min-mrrs", 40)
    tier_rows = (
        spark.read.parquet(f"{out}/policy_comparison.parquet")
        .orderBy("final_tier")
        .collect()
    )
    assert [row[3:] for row in tier_rows[:2]] == [
        (1, 1, 1, 0, 1, 1.0),
        (2, 0, 0, 0, 0, None),
    ]


def test_export_connector_reports_skipped_lines_and_rejected_companies(
    run, out, awkward_dir
):
    config_path = f"{awkward_dir}/connector_configs.parquet"
    run(
        "connect-exports",
        f"{awkward_dir}/vendor_exports.parquet",
        "--config",
        config_path,
    )
    line_count = len(read_rows(awkward_dir, schemas.VENDOR_EXPORTS))
    skipped_count = line_count - len(
        fetch_rows(results_sql.EXPORTED_EVENTS, awkward_dir)
    )
    report = json.loads((out / "line_report.json").read_text())
    assert report == {
        "lines": line_count,
        "skipped_lines": skipped_count,
        "without_company": 0,
        "unreadable_time": skipped_count,
    }
    violations = fetch_rows(behavior_sql.OUTPUT_CONTRACT_VIOLATIONS, awkward_dir)
    assert len(read_csv(out / "refused_companies.csv")) == len(violations) > 0
    assert "data_sources" in read_csv(out / "behavioral_signals.csv")


def test_weekly_scoring_upserts_decisions_by_company_and_week(
    spark, run, out, tmp_path
):
    def read_score_history():
        rows = spark.read.parquet(f"{out}/score_history/current").collect()
        return sorted((row.week_start, row.company_id, row.mrr / 4.345) for row in rows)

    for table in CONNECTED_TABLES:
        write_table(tmp_path, table, [])
    for delivery in (
        [make_invoice_line(0, 8)],
        [make_invoice_line(1, 4, company_id="b")],
        [make_invoice_line(1, 8), make_invoice_line(0, 16)],
    ):
        write_table(tmp_path, schemas.INVOICE_LINES, delivery)
        run("score", tmp_path, "--model", tmp_path / "model_terms.parquet")
    assert read_score_history() == [
        (week_date(0), "a", 8),
        (week_date(1), "a", 16),
        (week_date(1), "b", 2),
    ]


def test_published_files_match_marts_and_load_into_dashboard(
    spark, run, out, sample_dir, tmp_path
):
    run("publish", sample_dir)
    for name, query, sql in (
        ("score_trend.csv", scores.top_companies_trend, scores_sql.TOP_COMPANIES_TREND),
        (
            "financial_metrics.csv",
            scores.financial_metrics_mart,
            scores_sql.FINANCIAL_METRICS_MART,
        ),
    ):
        written_df = read_written_csv(
            spark, f"{out}/{name}", query(spark, sample_dir).schema
        )
        assert_matches_sql(written_df, sql, sample_dir)
    latest_df = read_csv(out / "latest_scores.csv")
    trend_df = read_csv(out / "score_trend.csv")
    signals_df = read_csv(out / "behavioral_signals.csv")
    company_weeks = sorted(trend_df.company_id + trend_df.week_start)
    assert sorted(signals_df.company_id + signals_df.week_start) == company_weeks

    company_id = latest_df.company_id.iloc[0]
    (out / "company_names.csv").write_text(
        f"company_id,company_name\n{company_id},Some Labs\n"
    )
    # The EIN and email address are synthetic test data.
    (out / "applications.csv").write_text(
        f"company_id,ein,email\n{company_id},00-0,a@example.com\n"
    )
    marts_dir = tmp_path / "marts"
    run("load-dashboard", out, output=marts_dir)
    summary = json.loads((marts_dir / "summary.json").read_text())
    assert (summary["company_count"], summary["named_count"]) == (len(latest_df), 1)
    assert summary["trend_rows"] == summary["behavioral_rows"] == len(trend_df)
    assert summary["tier_counts"] == latest_df.final_tier.value_counts().to_dict()
    assert (
        summary["action_counts"]
        == latest_df.final_credit_action.value_counts().to_dict()
    )
    application = spark.read.parquet(f"{marts_dir}/application_records.parquet").first()
    assert (application.company_name, application.has_score) == ("Some Labs", True)
    assert not {"ein", "email"} & set(application.asDict())


def test_load_dashboard_overwrites_previous_marts(
    spark, run, out, tiny_dir, awkward_dir
):
    run("load-dashboard", tiny_dir)
    run("load-dashboard", awkward_dir)
    for name, sql in {
        "score_records": dashboard_sql.SCORE_RECORDS,
        "trend_records": dashboard_sql.TREND_RECORDS,
        "application_records": dashboard_sql.APPLICATION_RECORDS,
        "behavioral_records": dashboard_sql.BEHAVIORAL_RECORDS,
        "financial_records": dashboard_sql.FINANCIAL_RECORDS,
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{out}/{name}.parquet"), sql, awkward_dir
        )


def test_runs_queries_and_streams_by_name(spark, run, out, tiny_dir):
    run("query dataset_metadata", tiny_dir)
    result_df = spark.read.parquet(f"{out}/dataset_metadata.parquet")
    assert_matches_sql(result_df, billing_sql.DATASET_METADATA, tiny_dir)
    assert (
        json.loads((out / "metadata.json").read_text())["row_count"]
        == result_df.first().row_count
    )
    run("stream stream_current_scores", tiny_dir, "--files-per-batch", 5)
    assert not spark.read.parquet(f"{out}/current_scores/current").isEmpty()


def test_lookup_commands_print_matching_rows(spark, tmp_path, capsys):
    def run_and_capture_stdout(*arguments):
        assert cli.main([*arguments, "--input", str(tmp_path)], spark) == 0
        return capsys.readouterr().out

    companies = [
        {"company_id": "low lab", "arr": "1"},
        {"company_id": "top lab", "arr": "2"},
    ]
    feed_rows = [
        {"row_no": row_no, "feed": "latest"} | row
        for row_no, row in enumerate(companies)
    ]
    write_table(tmp_path, schemas.SCORE_FEED, feed_rows)
    write_table(tmp_path, schemas.COMPANY_NAMES, [])
    write_table(
        tmp_path,
        schemas.PRODUCT_EVENTS,
        [make_event(0, "early"), make_event(1, "later")],
    )

    search_output = run_and_capture_stdout(
        "search", "--text", "LAB", "--sort-by", "arr", "--descending"
    )
    assert search_output.index("top lab") < search_output.index("low lab")
    scorecard_output = run_and_capture_stdout("scorecard", "--company", "low lab")
    assert "low lab" in scorecard_output and "top lab" not in scorecard_output
    events_output = run_and_capture_stdout(
        "events",
        "--company",
        "a",
        "--start",
        str(week_date(1)),
        "--end",
        str(week_date(2)),
    )
    assert "later" in events_output and "early" not in events_output


def test_lookup_commands_write_all_matching_rows(spark, run, out, tmp_path):
    feed_rows = [
        {"row_no": n, "feed": "latest", "company_id": f"lab {n}"} for n in range(25)
    ]
    write_table(tmp_path, schemas.SCORE_FEED, feed_rows)
    write_table(tmp_path, schemas.COMPANY_NAMES, [])
    write_table(tmp_path, schemas.PRODUCT_EVENTS, [make_event(0, "open")] * 30)
    run("search", tmp_path, "--text", "lab")
    run("scorecard", tmp_path, "--company", "lab 3")
    run(
        "events",
        tmp_path,
        "--company",
        "a",
        "--start",
        week_date(0),
        "--end",
        week_date(1),
    )
    for name, expected_count in {"search": 25, "scorecard": 1, "events": 30}.items():
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == expected_count
