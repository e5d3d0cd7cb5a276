"""Test that backfilled decisions match point-in-time scoring on the data available at each cutoff."""

from datetime import datetime, time, timedelta

import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import make_event, make_invoice_line, week_date, write_table
from tierline.jobs import replays
from tierline.jobs.results_sql import CONNECTED_DECISIONS
from tierline.plans.behavior_sql import COMPANY_WEEK_FEATURES
from tierline.plans.scores_sql import with_decisions
from tierline.sources import schemas


def compute_point_in_time_scores(data_dir, week_start, cut_off_days, columns):
    with connect_duckdb(data_dir) as connection:
        for table, event_time_col, arrival_time_col in (
            ("invoice_lines", "invoice_date", "loaded_at"),
            ("product_events", "event_time", "received_at"),
        ):
            connection.execute(f"""
                ALTER VIEW {table} RENAME TO all_{table};
                CREATE TABLE {table} AS FROM all_{table}
                WHERE {event_time_col} < '{week_start + timedelta(7)}'
                  AND {arrival_time_col} < '{week_start + timedelta(cut_off_days)}'""")
        decisions = connection.sql(CONNECTED_DECISIONS).filter(
            f"week_start = '{week_start}'"
        )
        return decisions.select(*columns).fetchall()


@pytest.mark.parametrize(
    ("tables", "cut_off_days"), [("awkward_dir", 8), ("tiny_dir", 5)]
)
def test_backfill_matches_point_in_time_scores(spark, request, tables, cut_off_days):
    data_dir = request.getfixturevalue(tables)
    history_df = replays.backfill_score_history(
        spark, data_dir, cut_off_days=cut_off_days
    )
    rows = history_df.collect()
    weeks = sorted({row.week_start for row in rows})
    for week_start in [*weeks[:22], *weeks[22::9]]:
        assert_same_rows(
            [row[:-2] for row in rows if row.week_start == week_start],
            compute_point_in_time_scores(
                data_dir, week_start, cut_off_days, history_df.columns[:-2]
            ),
        )
    with connect_duckdb(data_dir) as connection:
        full_data_decisions = connection.sql(with_decisions(COMPANY_WEEK_FEATURES))
        restated = full_data_decisions.select(
            "company_id, week_start, capital_ready_score, final_tier"
        )
        assert {(*row[:2], *row[-2:]) for row in rows} <= set(restated.fetchall())


def test_record_arriving_exactly_at_cut_off_is_excluded(spark, tmp_path):
    def get_cut_off(week_index):
        return datetime.combine(week_date(week_index) + timedelta(8), time())

    one_second = timedelta(seconds=1)
    lines = [
        make_invoice_line(0, 100, loaded_at=get_cut_off(0)),
        make_invoice_line(1, 300, loaded_at=get_cut_off(1) - one_second),
    ]
    write_table(
        tmp_path,
        schemas.INVOICE_LINES,
        [*lines, make_invoice_line(1, 9, loaded_at=get_cut_off(1))],
    )
    write_table(
        tmp_path,
        schemas.PRODUCT_EVENTS,
        [make_event(1, "open", received_at=get_cut_off(1))],
    )
    for table in (
        schemas.CONNECTOR_CONFIGS,
        schemas.SUPPORT_TICKETS,
        schemas.COMPANY_NAMES,
    ):
        write_table(tmp_path, table, [])
    write_table(tmp_path, schemas.MODEL_TERMS, [])
    (row,) = replays.backfill_score_history(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert (row.week_start, row.mrr, row.acceptance_rate) == (
        week_date(1),
        4.345 * 200,
        None,
    )
    assert row.restated_score > row.capital_ready_score
    assert (
        tmp_path / "out" / replays.BACKFILLED_SCORES / f"week_start={week_date(1)}"
    ).is_dir()
