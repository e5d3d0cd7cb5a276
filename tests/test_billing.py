"""Tests for revenue, labels and proxy companies, using inputs small enough to verify by hand."""

from collections import Counter
from random import Random

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_df, make_invoice_line, week_date, write_table
from tierline.jobs import datasets
from tierline.operators import invoices, labels, proxies, revenue
from tierline.plans import billing
from tierline.sources.schemas import INVOICE_LINES


def make_clean_lines(spark, lines):
    return invoices.clean_lines(make_df(spark, INVOICE_LINES, lines))


def collect_labelled_weeks(spark, lines):
    """Return all labelled weekly rows, keyed by (company_id, week_start)."""
    totals_df = revenue.compute_weekly_totals(
        revenue.compute_subtotals(make_clean_lines(spark, lines))
    )
    labelled_df = labels.with_labels(revenue.compute_financial_features(totals_df))
    return {(row.company_id, row.week_start): row for row in labelled_df.collect()}


def test_computes_totals_for_single_week(spark):
    row = collect_labelled_weeks(
        spark,
        [
            make_invoice_line(0, "0.10", 3),
            make_invoice_line(0, "0.10", 3),
            make_invoice_line(0, "0.20", 2, customer_id=2, invoice_no="C7"),
            make_invoice_line(0, "0.05", -1, customer_id=3, invoice_no=None),
            make_invoice_line(0, "9.00", 0, invoice_no="c8"),
            make_invoice_line(0, "0.00"),
            make_invoice_line(0, "5.00", customer_id=None),
        ],
    )["a", week_date(0)]
    assert (row.gross_revenue, row.net_revenue, row.cancellation_amount) == (
        1.0,
        0.95,
        0.45,
    )
    assert (row.invoice_count, row.cancellation_count, row.active_customers) == (
        4,
        2,
        3,
    )
    assert (row.units_sold, row.top_customer_concentration) == (7, 0.6)
    assert row.cancellation_rate == 2 / 6


def test_net_revenue_keeps_cent_precision_with_large_amounts(spark):
    max_price = "9999999999.99"
    lines = [
        make_invoice_line(0, max_price, 100_000),
        make_invoice_line(0, "0.01"),
        make_invoice_line(0, max_price, -100_000),
    ]
    assert collect_labelled_weeks(spark, lines)["a", week_date(0)].net_revenue == 0.01


def test_latest_features_match_last_week_of_full_history(spark):
    lines = [
        make_invoice_line(week, 10 + week**2, customer_id=week) for week in range(20)
    ]
    lines += [
        make_invoice_line(week, 5, company_id=f"left after {week}")
        for week in (0, 11, 12, 16)
    ]
    latest_df, weeks = revenue.compute_latest_features(
        make_df(spark, INVOICE_LINES, lines)
    )
    expected = [
        row
        for row in collect_labelled_weeks(spark, lines).values()
        if row.week_start == week_date(19)
    ]
    assert weeks == [week_date(19)]
    assert_same_rows(
        collect_rows(latest_df),
        [[row[name] for name in latest_df.columns] for row in expected],
    )


def test_inactive_weeks_are_zero_filled_on_shared_calendar(spark):
    weekly_rows = collect_labelled_weeks(
        spark, [make_invoice_line(0, 100), make_invoice_line(5, 40, company_id="b")]
    )
    assert len(weekly_rows) == 12
    means = [weekly_rows["a", week_date(week)].rolling_4w_revenue for week in range(6)]
    assert means == pytest.approx([100, 50, 100 / 3, 25, 0, 0])
    assert [weekly_rows["a", week_date(week)].mrr_change_pct for week in range(6)] == [
        0
    ] * 4 + [-1] * 2
    new_company = weekly_rows["b", week_date(5)]
    assert (
        new_company.mrr,
        new_company.arr,
        new_company.mrr_change_pct,
    ) == pytest.approx((43.45, 521.4, 0))


def test_mrr_change_is_exactly_zero_for_equal_totals_from_different_lines(spark):
    weekly_prices = [["0.30"], ["0.10", "0.20"], ["0.07", "0.23"]] * 3
    weekly_rows = collect_labelled_weeks(
        spark,
        [
            make_invoice_line(n, price)
            for n, prices in enumerate(weekly_prices)
            for price in prices
        ],
    )
    assert {row.mrr_change_pct for row in weekly_rows.values()} == {0}


def test_labels_at_threshold_boundaries(spark):
    def make_company_lines(name, first_week, later_weeks):
        weeks = [first_week, *[later_weeks] * 4]
        return [
            make_invoice_line(
                week, price, quantity, company_id=name, customer_id=customer
            )
            for week, sales in enumerate(weeks)
            for customer, price, quantity in sales
        ]

    five_customers = [(customer, 60, 1) for customer in range(5)]
    cases = {
        "fell 15%": ([(1, 100, 1)], [(1, 85, 1)], 1),
        "fell less": ([(1, 100, 1)], [(1, "85.01", 1)], 0),
        "went silent": ([(1, 100, 1)], [], 0),
        "too small": ([(1, 11, 1)], [(1, 1, 1)], 0),
        "lost a fifth": (
            five_customers,
            [(customer, 75, 1) for customer in range(4)],
            0,
        ),
        "lost more": (five_customers, [(customer, 100, 1) for customer in range(3)], 1),
        "cancelled 12%": ([(1, 100, 1)], [(1, 100, 1), (1, 12, -1)], 1),
        "cancelled less": ([(1, 100, 1)], [(1, 100, 1), (1, "11.99", -1)], 0),
    }
    lines = [
        row
        for name, case in cases.items()
        for row in make_company_lines(name, *case[:2])
    ]
    weekly_rows = collect_labelled_weeks(spark, lines)
    outcomes = {name: weekly_rows[name, week_date(0)].bad_outcome_4w for name in cases}
    assert outcomes == {name: case[2] for name, case in cases.items()}
    assert not any(
        row.bad_outcome_8w or row.is_trainable_8w for row in weekly_rows.values()
    )


def test_rejected_lines_are_quarantined_unchanged(spark, tmp_path):
    rejected_lines = {
        "missing_customer": make_invoice_line(0, 0, customer_id=None),
        "missing_date": make_invoice_line(0, 1, invoice_date=None),
        "missing_price": make_invoice_line(0, 1, unit_price=None),
        "missing_quantity": make_invoice_line(0, 1, None),
        "price_not_positive": make_invoice_line(0, -1, invoice_date="soon"),
        "bad_date": make_invoice_line(
            0, 1, invoice_date="", description=' "two"\nlines '
        ),
    }
    write_table(
        tmp_path, INVOICE_LINES, [make_invoice_line(0, 1), *rejected_lines.values()]
    )
    report_df = billing.invoice_reject_report(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert {row.outcome for row in report_df.collect()} == {"kept", *rejected_lines}
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "out" / "quarantine"))),
        [
            (*map(row.get, INVOICE_LINES.columns), reason)
            for reason, row in rejected_lines.items()
        ],
    )


@pytest.fixture(scope="module")
def spending():
    """Return integer spend per customer, with ties, cancellation-only customers and one outlier."""
    rng = Random(3)
    amounts = {
        customer: rng.choice((0, 5, 5, rng.randrange(900))) for customer in range(120)
    }
    return amounts | {-1: 4000}


def make_ledger(spark, spending):
    lines = [
        make_invoice_line(0, 1, amount or -1, customer_id=customer)
        for customer, amount in spending.items()
    ]
    return make_clean_lines(spark, lines)


def assert_matches_sequential_assignment(spark, spending, customers_per_block):
    loads, expected = [0] * 7, {}
    for customer in sorted(
        spending, key=lambda customer: (-spending[customer], customer)
    ):
        least_loaded = loads.index(min(loads))
        loads[least_loaded] += spending[customer]
        expected[customer] = f"company_{least_loaded:03d}"
    assignments_df = proxies.place_customers(
        make_ledger(spark, spending), 7, customers_per_block
    )
    assert {
        row.customer_id: row.proxy_company_id for row in assignments_df.collect()
    } == expected


@pytest.mark.parametrize("customers_per_block", [1000, 31])
def test_greedy_assignment_matches_sequential_reference(
    spark, spending, customers_per_block
):
    assert_matches_sequential_assignment(spark, spending, customers_per_block)


def test_greedy_assignment_handles_long_runs_of_tied_customers(wide_spark):
    rng = Random(4)
    run_lengths = {
        rng.randrange(1, 400): rng.choice((1, 7, 8, 40, 300)) for _ in range(40)
    }
    amounts = [90_000, 30_000, *Counter(run_lengths).elements()]
    assert_matches_sequential_assignment(wide_spark, dict(enumerate(amounts)), 250)


def test_bucket_imbalance_is_bounded_by_largest_customer_revenue(spark, sample_dir):
    rows = billing.balance_customer_buckets(spark, sample_dir).collect()
    customers_df = (
        billing.clean_invoice_lines(spark, sample_dir).select("customer_id").distinct()
    )
    assert len(rows) == len({row.customer_id for row in rows}) == customers_df.count()
    loads = Counter()
    for row in rows:
        loads[row.proxy_company_id] += row.gross_revenue
    assert all(
        row.company_load == pytest.approx(loads[row.proxy_company_id]) for row in rows
    )
    top_customers = sorted(rows, key=lambda row: (-row.gross_revenue, row.customer_id))[
        :80
    ]
    assert {row.proxy_company_id for row in top_customers} == {
        f"company_{n:03d}" for n in range(80)
    }
    assert max(loads.values()) - min(loads.values()) <= top_customers[0].gross_revenue


def test_proxy_dataset_preserves_total_weekly_net_revenue(spark, tiny_dir):
    def sum_revenue_by_week(weekly_df):
        return collect_rows(weekly_df.groupBy("week_start").sum("net_revenue"))

    proxy_df = datasets.build_dealt_proxy_dataset(spark, tiny_dir)
    assert_same_rows(
        sum_revenue_by_week(proxy_df),
        sum_revenue_by_week(billing.weekly_revenue(spark, tiny_dir)),
    )


def test_assignment_is_independent_of_row_order_and_partitioning(
    spark, wide_spark, spending
):
    reversed_df = make_ledger(wide_spark, dict(reversed(spending.items())))
    assert_same_rows(
        collect_rows(proxies.deal_customers(reversed_df, 7)),
        collect_rows(proxies.deal_customers(make_ledger(spark, spending), 7)),
    )


@pytest.mark.parametrize("assign", [proxies.place_customers, proxies.deal_customers])
def test_rejects_single_proxy_company(spark, assign):
    with pytest.raises(ValueError, match="at least 2"):
        assign(make_clean_lines(spark, [make_invoice_line(0, 1)]), 1)
