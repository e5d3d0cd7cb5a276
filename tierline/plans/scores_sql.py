"""DuckDB SQL for the scoring queries, run over views named after the tables."""

FEATURES = """mrr arr mrr_change_pct gross_revenue net_revenue cancellation_amount
cancellation_rate top_customer_concentration active_customers active_customer_change_pct
invoice_count acceptance_rate regeneration_rate session_count active_users events_per_session
session_duration_change_pct champion_user_rate frustration_score support_ticket_count
output_acceptance_score engagement_score retention_score sentiment_score concentration_score
capital_ready_rule_score""".split()

RULE_COLUMNS = """output_acceptance_score, engagement_score, sentiment_score, champion_user_score,
mrr_trend_score, retention_score, concentration_score, capital_ready_rule_score, rule_tier,
credit_action, advance_rate_applied"""
DECISION_COLUMNS = (
    "capital_ready_score, final_tier, final_credit_action, final_advance_rate"
)
BLEND_COLUMNS = f"""capital_ready_rule_score, ml_bad_outcome_probability_8w, ml_health_score,
{DECISION_COLUMNS}"""

_ACTIONS = "['Advance eligible', 'Monitor', 'Review', 'Declined']"
_ADVANCE_RATES = "([0.875, 0.75, 0.575, 0]::DOUBLE[])"


def nan_to_null(*names: str) -> str:
    """Build a select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in names
    )


def build_points_expr(
    measure: str, operator: str, first: float, second: float, third: float
) -> str:
    """Build a CASE expression that scores a measure by the first of three thresholds it meets."""
    return f"""CASE WHEN isnan({measure}) THEN 18 WHEN {measure} {operator} {first} THEN 92
                    WHEN {measure} {operator} {second} THEN 75 WHEN {measure} {operator} {third} THEN 45
                    ELSE 18 END::DOUBLE"""


def _build_tier_expr(score: str) -> str:
    return f"4 - ({score} >= 55)::INT - ({score} >= 70)::INT - ({score} >= 85)::INT"


MRR_TREND_POINTS = build_points_expr("mrr_change_pct", ">=", 0, -0.05, -0.20)
CONCENTRATION_POINTS = build_points_expr(
    "top_customer_concentration", "<=", 0.20, 0.35, 0.50
)

REPORTS = """
SELECT * REPLACE (coalesce(company_segment, 'unknown') AS company_segment),
       12 * mrr AS arr, 1 - acceptance_rate AS regeneration_rate
FROM weekly_reports
"""


def with_rule_scores(reports_sql: str = REPORTS) -> str:
    """Build a query that adds all rule scores to the given reports."""
    return f"""
SELECT *, {build_points_expr("acceptance_rate", ">=", 0.70, 0.60, 0.45)} AS output_acceptance_score,
       {build_points_expr("session_duration_change_pct", ">=", 0, -0.05, -0.20)} AS engagement_score,
       {build_points_expr("frustration_score", "<=", 5, 10, 20)} AS sentiment_score,
       {build_points_expr("champion_user_rate", ">=", 0.40, 0.25, 0.10)} AS champion_user_score,
       {MRR_TREND_POINTS} AS mrr_trend_score, {CONCENTRATION_POINTS} AS concentration_score,
       0.65 * champion_user_score + 0.35 * mrr_trend_score AS retention_score,
       (25 * output_acceptance_score + 20 * engagement_score + 20 * sentiment_score
        + 13 * champion_user_score + 7 * mrr_trend_score + 15 * concentration_score) / 100
       AS capital_ready_rule_score,
       {_build_tier_expr("capital_ready_rule_score")} AS rule_tier,
       {_ACTIONS}[rule_tier] AS credit_action, {_ADVANCE_RATES}[rule_tier] AS advance_rate_applied
FROM ({reports_sql})
"""


def unpivot_features(scored_table: str) -> str:
    """Build a query that unpivots to one row per report and feature, nulling non-finite values."""
    values = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"""
SELECT company_id, week_start, feature, CASE WHEN isfinite(raw) THEN raw END AS value
FROM (SELECT company_id, week_start, unnest({FEATURES}) AS feature, unnest([{values}]) AS raw
      FROM {scored_table})
"""


_VALID_TERMS = """
SELECT * FROM model_terms
WHERE isfinite(fill_value) AND isfinite(center) AND isfinite(spread) AND isfinite(weight)
"""
_TERM_CONTRIBUTION = (
    "(weight / if(spread = 0, 1, spread)) * (coalesce(value, fill_value) - center)"
)


def with_decisions(reports_sql: str = REPORTS) -> str:
    """Build a query that adds rule scores, stored model risk and blended decisions to reports."""
    return f"""
WITH scored AS ({with_rule_scores(reports_sql)}),
terms AS ({_VALID_TERMS}),
sums AS (
    SELECT company_id, week_start, (count(*) - count(value))::INT AS missing_features,
           sum({_TERM_CONTRIBUTION} ORDER BY feature) AS numeric_part
    FROM ({unpivot_features("scored")}) LEFT JOIN terms ON term = feature GROUP BY ALL),
logits AS (
    SELECT scored.*, missing_features,
           coalesce((SELECT weight FROM terms WHERE term = 'intercept'), 0)
           + coalesce(numeric_part, 0) + coalesce(weight, 0) AS z
    FROM scored JOIN sums USING (company_id, week_start)
    LEFT JOIN terms ON term = 'segment=' || company_segment)
SELECT *, 1 / (1 + exp(-least(35, greatest(-35, z)))) AS ml_bad_outcome_probability_8w,
       100 * (1 - ml_bad_outcome_probability_8w) AS ml_health_score,
       round_even((0.65 * capital_ready_rule_score + 0.35 * ml_health_score) * 100, 0) / 100
       AS capital_ready_score,
       {_build_tier_expr("capital_ready_score")} AS final_tier,
       {_ACTIONS}[final_tier] AS final_credit_action, {_ADVANCE_RATES}[final_tier] AS final_advance_rate
FROM logits
"""


DECISIONS = with_decisions()

RULE_SCORES = (
    f"SELECT company_id, week_start, {RULE_COLUMNS} FROM ({with_rule_scores()})"
)

STORED_MODEL_RISK = f"""
SELECT company_id, week_start, ml_bad_outcome_probability_8w, missing_features FROM ({DECISIONS})
"""

BLENDED_SCORES = f"SELECT company_id, week_start, {BLEND_COLUMNS} FROM ({DECISIONS})"

LATEST_COLUMNS = f"""company_id, week_start, {nan_to_null("mrr", "arr")}, {BLEND_COLUMNS},
{nan_to_null("acceptance_rate", "session_duration_change_pct", "champion_user_rate")},
{nan_to_null("frustration_score", "top_customer_concentration", "mrr_change_pct")}"""

SCORECARD_COLUMNS = f"""{DECISION_COLUMNS},
100 - capital_ready_score AS composite_risk_score_legacy, ml_bad_outcome_probability_8w,
output_acceptance_score, engagement_score, retention_score, concentration_score, sentiment_score,
{nan_to_null("arr", "mrr")}, advance_rate_applied"""

LATEST_DECISIONS = f"""
SELECT *, row_number() OVER (ORDER BY capital_ready_score DESC, company_id) AS score_rank
FROM ({DECISIONS}) WHERE week_start = (SELECT max(week_start) FROM weekly_reports)
"""

LATEST_SCORES = f"SELECT score_rank, {LATEST_COLUMNS} FROM ({LATEST_DECISIONS})"

RISK_REASONS = f"""
SELECT company_id, week_start,
       (row_number() OVER (PARTITION BY company_id ORDER BY -{_TERM_CONTRIBUTION}, feature))::INT
       AS reason_no,
       feature, {_TERM_CONTRIBUTION} AS added_log_odds
FROM ({unpivot_features(f"({with_rule_scores()})")}) JOIN ({_VALID_TERMS}) ON term = feature
WHERE week_start = (SELECT max(week_start) FROM weekly_reports) AND added_log_odds > 0
QUALIFY reason_no <= 3
"""

_TOP_COMPANIES_HISTORY = f"""
SELECT * FROM ({DECISIONS})
JOIN (SELECT company_id, score_rank FROM ({LATEST_DECISIONS})) USING (company_id)
WHERE score_rank <= 10
  AND week_start IN (SELECT DISTINCT week_start FROM weekly_reports ORDER BY 1 DESC LIMIT 8)
"""

TOP_COMPANIES_TREND = f"""
SELECT score_rank, company_id, week_start, {SCORECARD_COLUMNS} FROM ({_TOP_COMPANIES_HISTORY})
"""

FINANCIAL_METRICS_MART = f"""
SELECT score_rank, company_id, week_start,
       {nan_to_null("gross_revenue", "net_revenue", "mrr", "arr", "mrr_change_pct")},
       {nan_to_null("cancellation_amount", "cancellation_rate")}, active_customers,
       {nan_to_null("top_customer_concentration")}, {DECISION_COLUMNS}
FROM ({_TOP_COMPANIES_HISTORY})
"""

BEHAVIORAL_SIGNALS_MART = f"""
SELECT score_rank, company_id, week_start, {nan_to_null("acceptance_rate")}, session_count,
       {nan_to_null("session_duration_change_pct")}, active_users,
       {nan_to_null("events_per_session", "champion_user_rate")}
FROM ({_TOP_COMPANIES_HISTORY})
"""

TIER_MIGRATION = f"""
WITH decisions AS ({DECISIONS})
SELECT b.week_start, a.final_tier AS from_tier, b.final_tier AS to_tier, count(*) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY b.week_start, a.final_tier) AS share,
       coalesce(sum(12 * b.mrr) FILTER (isfinite(b.mrr)), 0) AS total_arr
FROM decisions a JOIN decisions b ON b.company_id = a.company_id AND b.week_start = a.week_start + 7
GROUP BY b.week_start, a.final_tier, b.final_tier
"""

TIER_OUTCOME_BACKTEST = f"""
SELECT horizon_weeks, rule_tier, final_tier, count(*) AS reports,
       count(DISTINCT company_id) AS companies, count(*) FILTER (bad) AS bad_outcomes,
       avg(bad::INT) AS bad_rate, avg(ml_bad_outcome_probability_8w) AS mean_probability
FROM (SELECT *, unnest([4, 8, 12]) AS horizon_weeks,
             unnest([bad_outcome_4w, bad_outcome_8w, bad_outcome_12w]) AS bad FROM ({DECISIONS}))
WHERE bad IS NOT NULL AND isfinite(mrr) AND mrr >= 50 GROUP BY ALL
"""

PORTFOLIO_HISTORY = f"""
SELECT week_start, company_segment, tier AS final_tier, count(*) FILTER (own) AS companies,
       coalesce(avg(capital_ready_score) FILTER (own), 0) AS average_score,
       coalesce(sum(mrr) FILTER (own AND isfinite(mrr)), 0) AS total_mrr,
       12 * total_mrr AS total_arr,
       coalesce(sum(6 * mrr * final_advance_rate) FILTER (own AND isfinite(mrr) AND mrr > 0), 0)
       AS advance_capacity
FROM (SELECT *, tier = final_tier AS own
      FROM (SELECT *, unnest([1, 2, 3, 4]) AS tier FROM ({DECISIONS})))
GROUP BY week_start, company_segment, tier
"""

_SIGNALS = """acceptance_rate session_count active_users events_per_session
session_duration_change_pct champion_user_rate frustration_score support_ticket_count""".split()

EARLY_WARNING_CORRELATION = f"""
WITH earning AS (SELECT * FROM weekly_reports WHERE isfinite(mrr) AND mrr <> 0),
paired AS (
    SELECT a.horizon_weeks, b.mrr / a.mrr - 1 AS change, unnest({_SIGNALS}) AS signal,
           unnest([{", ".join(f"a.{name}::DOUBLE" for name in _SIGNALS)}]) AS value
    FROM (SELECT *, unnest([4, 8, 12]) AS horizon_weeks FROM earning) a
    JOIN earning b
      ON b.company_id = a.company_id AND b.week_start = a.week_start + 7 * a.horizon_weeks),
grid AS (SELECT *, unnest([4, 8, 12]) AS horizon_weeks FROM (SELECT unnest({_SIGNALS}) AS signal))
SELECT signal, horizon_weeks, count(value) AS pairs,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT change) > 1
            THEN corr(value, change) END AS correlation
FROM grid LEFT JOIN (SELECT * FROM paired WHERE isfinite(value)) USING (signal, horizon_weeks)
GROUP BY signal, horizon_weeks
"""
