"""Proxy companies: groups of end customers that represent borrowers in a plain sales ledger."""

import heapq
import json
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import from_cents
from tierline.operators.lookup import join_lookup
from tierline.operators.ranking import with_row_number

DEFAULT_COMPANY_COUNT = 80
CUSTOMERS_PER_BLOCK = 100_000


def validate_company_count(company_count: int) -> None:
    """Raise ``ValueError`` if there are fewer than two proxy companies to balance."""
    if company_count < 2:
        raise ValueError(f"at least 2 proxy companies are needed, not {company_count}")


def _rank_customers(lines: DataFrame) -> DataFrame:
    revenue = aggregate(lines.groupBy("customer_id"), cents="sum(gross_cents)")
    return with_row_number(revenue, "place", [F.desc("cents"), "customer_id"])


def _format_assignment(assignment: DataFrame) -> DataFrame:
    return assignment.selectExpr(
        "customer_id",
        "cents",
        f"{from_cents('cents')} AS gross_revenue",
        "format_string('company_%03d', company) AS proxy_company_id",
    )


def deal_customers(
    lines: DataFrame, company_count: int = DEFAULT_COMPANY_COUNT
) -> DataFrame:
    """Assign customers to companies by serpentine round-robin, in descending revenue order.

    This is fully parallel. Each round assigns one customer per company, so no two companies'
    totals differ by more than the largest customer's revenue.
    """
    validate_company_count(company_count)
    cycle_offset = f"pmod(place - 1, {2 * company_count})"
    company_expr = f"least({cycle_offset}, {2 * company_count - 1} - {cycle_offset})"
    return _format_assignment(
        with_columns(_rank_customers(lines), company=company_expr)
    )


def _compute_block_start_loads(ranked: DataFrame, company_count: int) -> DataFrame:
    """Compute the min-heap of (load, company) pairs at the start of each block, as JSON.

    This is the sequential step. It reads only the customer count per revenue amount, and assigns
    long runs of equal amounts in bulk by water-filling: raising the least-loaded companies to a
    common level.
    """

    def add_run(heap: list[list[int]], cents: int, customer_count: int) -> None:
        if customer_count > len(heap):
            prefix_sums = accumulate(sorted(load // cents for load, _ in heap))
            level = min(
                (customer_count + total) // count
                for count, total in enumerate(prefix_sums, start=1)
            )
            for entry in heap:
                assigned_count = max(0, level - entry[0] // cents)
                entry[0] += assigned_count * cents
                customer_count -= assigned_count
            heapq.heapify(heap)
        for _ in range(customer_count):
            heapq.heapreplace(heap, [heap[0][0] + cents, heap[0][1]])

    def emit_start_loads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heap = [[0, company] for company in range(company_count)]
        current_block = None
        for batch in batches:
            for block, cents, customer_count in batch.itertuples(index=False):
                if block != current_block:
                    current_block = block
                    yield pd.DataFrame({"block": [block], "heap": [json.dumps(heap)]})
                if cents:
                    add_run(heap, int(cents), customer_count)

    runs = ranked.groupBy("block", "cents").count()
    sorted_runs = runs.repartition(1).sortWithinPartitions("block", F.desc("cents"))
    return sorted_runs.mapInPandas(emit_start_loads, "block bigint, heap string")


def place_customers(
    lines: DataFrame,
    company_count: int = DEFAULT_COMPANY_COUNT,
    customers_per_block: int = CUSTOMERS_PER_BLOCK,
) -> DataFrame:
    """Greedily assign each customer, in descending revenue order, to the least-loaded company.

    Ties go to the lowest company number. Each assignment depends on earlier ones only through the
    company loads, so a single task computes each block's starting loads from the distinct revenue
    amounts, and the blocks of ranked customers are then assigned in parallel. That task uses
    constant memory, but its runtime grows with the number of distinct amounts; above roughly ten
    million, use ``deal_customers``.
    """

    def assign_block(
        customers: pd.DataFrame, initial_state: pd.DataFrame
    ) -> pd.DataFrame:
        customers = customers.sort_values("place")
        heap = json.loads(initial_state["heap"][0])
        companies = []
        for cents in customers["cents"]:
            load, company = heap[0]
            heapq.heapreplace(heap, [load + int(cents), company])
            companies.append(company)
        return customers[["customer_id", "cents"]].assign(company=companies)

    validate_company_count(company_count)
    ranked = with_columns(
        _rank_customers(lines), block=f"(place - 1) DIV {customers_per_block}"
    )
    start_loads = _compute_block_start_loads(ranked, company_count)
    blocks = ranked.groupBy("block").cogroup(start_loads.groupBy("block"))
    output_schema = "customer_id long, cents decimal(38, 0), company int"
    return _format_assignment(blocks.applyInPandas(assign_block, output_schema))


def with_company_load(assignment: DataFrame) -> DataFrame:
    """Add the proxy company's total revenue to each customer row."""
    loads = aggregate(
        assignment.groupBy("proxy_company_id"), company_load=from_cents("sum(cents)")
    )
    # Safe to broadcast: one row per proxy company, regardless of the number of customers.
    return assignment.join(F.broadcast(loads), "proxy_company_id")


def assign_lines_to_proxies(lines: DataFrame, assignment: DataFrame) -> DataFrame:
    """Set each cleaned line's ``company_id`` to its customer's proxy company."""
    proxy_lookup = assignment.selectExpr(
        "customer_id", "proxy_company_id AS company_id"
    )
    return join_lookup(
        lines.drop("company_id"),
        proxy_lookup,
        ["customer_id"],
        ["invoice_no", "week_start"],
        "inner",
    )
