"""DuckDB SQL equivalents of the billing queries, over views named after the source tables."""


def parse_timestamp_sql(column: str, fraction_pattern: str = "") -> str:
    """Build SQL that parses a timestamp string, yielding null unless it round-trips unchanged."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}" + fraction_pattern
    parsed = f"try_cast({column} AS TIMESTAMP)"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
                     AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = left({column}, 19)
                    THEN {parsed} END"""


def clipped_change_sql(value: str, base: str) -> str:
    """Build SQL for a relative change clipped to [-1, 3], defaulting to 0 when undefined."""
    change = f"({value} - {base})::DOUBLE / nullif({base}, 0)::DOUBLE"
    return f"least(3, greatest(-1, coalesce({change}, 0)))"


# Amounts are integer cents so that threshold comparisons are exact.
VALID_LINES = f"""
SELECT *, date_trunc('week', invoiced_at)::DATE AS week_start,
       quantity < 0 OR invoice_no LIKE 'C%' AS cancelled
FROM (SELECT company_id, coalesce(invoice_no, 'nan') AS invoice_no, customer_id, quantity,
             unit_price, loaded_at, {parse_timestamp_sql("invoice_date")} AS invoiced_at,
             quantity * (unit_price * 100)::HUGEINT AS cents
      FROM invoice_lines)
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND unit_price > 0
  AND invoiced_at IS NOT NULL
"""

CLEAN_INVOICE_LINES = f"""
SELECT company_id, invoice_no, customer_id::VARCHAR AS customer_id, invoiced_at AS invoice_date,
       week_start, quantity, unit_price::DOUBLE AS unit_price, cents / 100 AS line_revenue,
       cancelled AS is_cancellation, greatest(cents, 0) / 100 AS gross_line_revenue,
       if(cancelled, abs(cents), 0) / 100 AS cancellation_line_amount
FROM ({VALID_LINES})
"""

INVOICE_REJECT_REPORT = f"""
WITH judged AS (
    SELECT company_id, abs(quantity * (unit_price * 100)::HUGEINT) AS cents,
           count(*) OVER (PARTITION BY company_id) AS company_lines,
           CASE WHEN customer_id IS NULL THEN 'missing_customer'
                WHEN invoice_date IS NULL THEN 'missing_date'
                WHEN unit_price IS NULL THEN 'missing_price'
                WHEN quantity IS NULL THEN 'missing_quantity'
                WHEN unit_price <= 0 THEN 'price_not_positive'
                WHEN {parse_timestamp_sql("invoice_date")} IS NULL THEN 'bad_date'
                ELSE 'kept' END AS outcome
    FROM invoice_lines)
SELECT company_id, outcome, count(*) AS line_count, count(*) / max(company_lines) AS line_share,
       coalesce(sum(cents), 0) / 100 AS absolute_amount
FROM judged GROUP BY company_id, outcome
"""


def totals_in_cents_sql(lines_sql: str) -> str:
    """Build SQL that aggregates valid invoice lines into sums and counts per company and week."""
    return f"""
SELECT company_id, week_start, sum(greatest(cents, 0)) AS gross, sum(cents) AS net,
       sum(if(cancelled, abs(cents), 0)) AS refunded, count(DISTINCT invoice_no) AS invoices,
       count(*) FILTER (cancelled) AS cancellations, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS units, max(customer_gross) AS top
FROM (SELECT *, sum(greatest(cents, 0)) OVER (PARTITION BY company_id, week_start, customer_id)
                AS customer_gross
      FROM ({lines_sql}))
GROUP BY company_id, week_start
"""


_MEASURES = """
gross / 100 AS gross_revenue, net / 100 AS net_revenue, refunded / 100 AS cancellation_amount,
invoices AS invoice_count, cancellations AS cancellation_count, customers AS active_customers,
units AS units_sold, top / 100 AS top_customer_revenue,
if(gross = 0, 0, top / gross) AS top_customer_concentration,
if(invoices = 0, 0, cancellations / (invoices + cancellations)) AS cancellation_rate
"""

SALES_COLUMNS = """gross_revenue, net_revenue, cancellation_amount, invoice_count,
cancellation_count, active_customers, units_sold"""
DENSE_COLUMNS = f"""{SALES_COLUMNS}, top_customer_revenue, top_customer_concentration,
cancellation_rate"""
TREND_COLUMNS = (
    "rolling_4w_revenue, mrr, arr, mrr_change_pct, active_customer_change_pct"
)
LABEL_COLUMNS = "bad_outcome_4w, bad_outcome_8w, bad_outcome_12w, is_trainable_8w"


def financial_ctes(lines_sql: str = VALID_LINES, horizons: str = "4, 8, 12") -> str:
    """Build the ``financials``, ``outlook`` and ``labelled`` CTEs for use after ``WITH``."""
    return f"""
totals AS ({totals_in_cents_sql(lines_sql)}),
calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM totals),
grid AS (
    SELECT company_id, unnest((SELECT list(week_start) FROM calendar)) AS week_start
    FROM (SELECT DISTINCT company_id FROM totals)),
dense AS (
    SELECT company_id, week_start, coalesce(gross, 0) AS gross, coalesce(net, 0) AS net,
           coalesce(refunded, 0) AS refunded, coalesce(invoices, 0) AS invoices,
           coalesce(cancellations, 0) AS cancellations, coalesce(customers, 0) AS customers,
           coalesce(units, 0) AS units, coalesce(top, 0) AS top
    FROM grid LEFT JOIN totals USING (company_id, week_start)),
rolling AS (
    SELECT *, sum(gross) OVER recent AS rolled, count(*) OVER recent AS weeks
    FROM dense
    WINDOW recent AS (PARTITION BY company_id ORDER BY week_start ROWS 3 PRECEDING)),
financials AS (
    SELECT *, {_MEASURES}, rolled / weeks / 100 AS rolling_4w_revenue,
           4.345 * rolling_4w_revenue AS mrr, 12 * mrr AS arr,
           {clipped_change_sql("rolled * lag(weeks, 4) OVER w", "lag(rolled, 4) OVER w * weeks")}
           AS mrr_change_pct,
           {clipped_change_sql("customers", "lag(customers, 4) OVER w")} AS active_customer_change_pct
    FROM rolling WINDOW w AS (PARTITION BY company_id ORDER BY week_start)),
horizons AS (SELECT *, unnest([{horizons}]) AS horizon_weeks FROM financials),
coming AS (
    SELECT h.company_id, h.week_start, h.horizon_weeks,
           coalesce(sum(d.refunded), 0) AS refunds, coalesce(sum(d.gross), 0) AS sales
    FROM (SELECT company_id, week_start, horizon_weeks,
                 unnest(range(1, horizon_weeks + 1))::INTEGER AS step FROM horizons) h
    LEFT JOIN dense d ON d.company_id = h.company_id AND d.week_start = h.week_start + 7 * h.step
    GROUP BY ALL),
outlook AS (
    SELECT a.company_id, a.week_start, a.horizon_weeks, a.mrr, b.mrr AS later_mrr,
           b.week_start IS NOT NULL AS label_available,
           nullif(b.mrr, 0) / nullif(a.mrr, 0) - 1 AS mrr_change_next,
           nullif(b.customers, 0) / nullif(a.customers, 0) - 1 AS active_customer_change_next,
           c.refunds / nullif(c.sales, 0) AS future_cancel_ratio,
           coalesce(b.rolled > 0 AND 100 * b.rolled * a.weeks <= 85 * a.rolled * b.weeks, false)
           AS revenue_fell,
           coalesce(b.customers > 0 AND 5 * b.customers < 4 * a.customers, false) AS customers_fell,
           c.sales > 0 AND 100 * c.refunds >= 12 * c.sales AS cancelled_heavily,
           revenue_fell OR customers_fell OR cancelled_heavily AS deteriorated,
           label_available AND a.mrr >= 50 AS is_eligible
    FROM horizons a
    JOIN coming c USING (company_id, week_start, horizon_weeks)
    LEFT JOIN financials b
      ON b.company_id = a.company_id AND b.week_start = a.week_start + 7 * a.horizon_weeks),
labelled AS (
    SELECT * FROM financials JOIN (
        SELECT company_id, week_start,
               bool_or(is_eligible AND deteriorated AND horizon_weeks = 4)::INT AS bad_outcome_4w,
               bool_or(is_eligible AND deteriorated AND horizon_weeks = 8)::INT AS bad_outcome_8w,
               bool_or(is_eligible AND deteriorated AND horizon_weeks = 12)::INT AS bad_outcome_12w,
               bool_or(is_eligible AND horizon_weeks = 8) AS is_trainable_8w
        FROM outlook GROUP BY ALL) USING (company_id, week_start))
"""


WEEKLY_REVENUE_WITH_RATIOS = f"""
SELECT company_id, week_start, {_MEASURES} FROM ({totals_in_cents_sql(VALID_LINES)})
"""

WEEKLY_REVENUE = f"""
SELECT company_id, week_start, {SALES_COLUMNS} FROM ({WEEKLY_REVENUE_WITH_RATIOS})
"""

WEEKLY_TOP_CUSTOMER = f"""
WITH customers AS (
    SELECT company_id, week_start, customer_id, sum(greatest(cents, 0)) AS own
    FROM ({VALID_LINES}) GROUP BY ALL)
SELECT company_id, week_start, sum(own) OVER w / 100 AS gross_revenue,
       CASE WHEN own > 0 THEN customer_id END AS top_customer_id, own / 100 AS top_customer_revenue,
       if(own = 0, 0, own / sum(own) OVER w) AS top_customer_concentration
FROM customers WINDOW w AS (PARTITION BY company_id, week_start)
QUALIFY row_number() OVER (PARTITION BY company_id, week_start ORDER BY own DESC, customer_id) = 1
"""

DENSE_WEEKLY_REVENUE = f"""
WITH {financial_ctes()} SELECT company_id, week_start, {DENSE_COLUMNS} FROM financials
"""

RECURRING_REVENUE_TREND = f"""
WITH {financial_ctes()}
SELECT company_id, week_start, gross_revenue, active_customers, {TREND_COLUMNS} FROM financials
"""

PRESSURE_INDEX = f"""
WITH {financial_ctes()}
SELECT company_id, week_start,
       least(1, 0.45 * cancellation_rate + 0.35 * top_customer_concentration
                + 0.20 * greatest(-mrr_change_pct, 0)) AS current_pressure,
       least(1, greatest(0, (-coalesce(mrr_change_next, 0) - 0.08) / 0.35)) AS future_pressure
FROM financials JOIN outlook USING (company_id, week_start) WHERE horizon_weeks = 8
"""

FORWARD_CHANGES = f"""
WITH {financial_ctes()}
SELECT company_id, week_start, horizon_weeks, mrr_change_next, active_customer_change_next,
       future_cancel_ratio, label_available
FROM outlook
"""

DETERIORATION_LABELS = f"""
WITH {financial_ctes()} SELECT company_id, week_start, mrr, {LABEL_COLUMNS} FROM labelled
"""

LABEL_HORIZON_COMPARISON = f"""
WITH {financial_ctes()}
SELECT week_start, horizon_weeks, count(*) AS eligible,
       count(*) FILTER (revenue_fell) AS revenue_falls,
       count(*) FILTER (customers_fell) AS customer_falls,
       count(*) FILTER (cancelled_heavily) AS heavy_cancellations,
       count(*) FILTER (deteriorated) AS bad_outcomes, avg(deteriorated::INT) AS positive_rate,
       count(*) FILTER (later_mrr = 0 AND NOT deteriorated) AS silent_not_bad
FROM outlook WHERE is_eligible GROUP BY ALL
"""

DATASET_METADATA = f"""
SELECT count(*) AS row_count, count(DISTINCT company_id) AS companies,
       min(week_start) AS week_min, max(week_start) AS week_max,
       count(*) FILTER (is_trainable_8w) AS trainable_rows_8w,
       avg(bad_outcome_8w) FILTER (is_trainable_8w) AS positive_rate_8w
FROM ({DETERIORATION_LABELS})
"""

CUSTOMER_REVENUE_IN_CENTS = f"""
SELECT customer_id, sum(greatest(cents, 0)) AS cents FROM ({VALID_LINES}) GROUP BY customer_id
"""

SNAKE_CUSTOMER_ASSIGNMENT = f"""
SELECT customer_id, printf('company_%03d', if(step < 80, step, 159 - step)) AS proxy_company_id
FROM (SELECT *, (row_number() OVER (ORDER BY cents DESC, customer_id) - 1) % 160 AS step
      FROM ({CUSTOMER_REVENUE_IN_CENTS}))
"""

GREEDY_CUSTOMER_ASSIGNMENT = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cents DESC, customer_id) AS place
    FROM ({CUSTOMER_REVENUE_IN_CENTS})),
steps(place, company, loads) AS (
    SELECT 0::BIGINT, 0, list_resize([]::HUGEINT[], 80, 0)
    UNION ALL
    SELECT q.place, s.lightest - 1,
           loads[:lightest - 1] || [loads[lightest] + q.cents] || loads[lightest + 1:]
    FROM (SELECT *, list_position(loads, list_min(loads)) AS lightest FROM steps) s
    JOIN queue q ON q.place = s.place + 1)
SELECT customer_id, cents / 100 AS gross_revenue,
       printf('company_%03d', company) AS proxy_company_id
FROM queue JOIN steps USING (place)
"""
