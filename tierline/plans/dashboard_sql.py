"""DuckDB SQL equivalents of the dashboard queries, over views named after the source tables."""

from tierline.plans.behavior_sql import WHITE_SPACE


def _trim_columns_sql(table: str) -> str:
    return f"(SELECT row_no, trim(COLUMNS(* EXCLUDE (row_no)), {WHITE_SPACE}) FROM {table})"


def _number_or_null(column: str) -> str:
    decimal_pattern = "[+-]?([0-9]+[.]?|[0-9]*[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({column}, '{decimal_pattern}')
                     AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def _numbers(*columns: str) -> str:
    return ", ".join(
        f"coalesce({_number_or_null(f'f.{column}')}, 0) AS {column}"
        for column in columns
    )


def _round_half_up(value: str) -> str:
    return f"(floor({value}) + (isfinite({value}) AND {value} - floor({value}) >= 0.5)::INT)"


def _round_to_cents(amount: str) -> str:
    return f"{_round_half_up(f'({amount}) * 100')} / 100"


COMPANY_NAME_LOOKUP = f"""
SELECT company_id, company_name, coalesce(company_category, 'Demo company') AS company_category,
       row_no
FROM {_trim_columns_sql("company_names")} WHERE length(company_id) > 0 AND length(company_name) > 0
QUALIFY row_no = max(row_no) OVER (PARTITION BY company_id)
"""


def _records_sql(
    table: str,
    fields: str,
    fallback_name: str = "NULL",
    fallback_category: str = "NULL",
) -> str:
    return f"""
SELECT f.row_no, coalesce(f.company_id, 'unknown') AS company_id,
       coalesce(n.company_name, {fallback_name}, f.company_id, 'unknown') AS company_name,
       coalesce(n.company_category, {fallback_category}, 'Demo company') AS company_category,
       coalesce(f.company_identity_note, '') AS company_identity_note, {fields}
FROM {_trim_columns_sql(table)} f
LEFT JOIN ({COMPANY_NAME_LOOKUP}) n ON n.company_id = coalesce(f.company_id, 'unknown')
"""


_TRUNCATED_TIER = f"trunc({_number_or_null('f.final_tier')})"
_DECISION = f"""{_numbers("capital_ready_score")},
CASE WHEN {_TRUNCATED_TIER} IN (1, 2, 3) THEN {_TRUNCATED_TIER} ELSE 4 END::INT AS final_tier,
coalesce(f.final_credit_action, 'Declined') AS final_credit_action,
{_numbers("final_advance_rate")}"""

_SOURCES = f"""[trim(entry, {WHITE_SPACE})
FOR entry IN string_split(coalesce(f.data_sources, ''), ',')
IF trim(entry, {WHITE_SPACE}) <> ''] AS data_sources"""

_SCORE_FIELDS = f"""coalesce(f.scoring_date, '') AS scoring_date, {_DECISION},
{_numbers("composite_risk_score_legacy", "ml_bad_outcome_probability_8w")},
{_numbers("output_acceptance_score", "engagement_score", "retention_score", "concentration_score")},
{_number_or_null("f.sentiment_score")} AS sentiment_score,
{_numbers("arr", "mrr", "advance_rate_applied")}, {_SOURCES}"""


def _score_records_sql(feed: str, fields: str) -> str:
    feed_sql = f"(SELECT * FROM score_feed WHERE feed = '{feed}')"
    return _records_sql(feed_sql, fields, "f.company_name", "f.company_category")


SCORE_RECORDS = f"""
SELECT *, row_number() OVER (ORDER BY capital_ready_score DESC, row_no) AS score_rank
FROM ({_score_records_sql("latest", _SCORE_FIELDS)})
"""

_TREND_COLUMNS = (
    f"{_SCORE_FIELDS}, coalesce(f.week_start, f.scoring_date, '') AS week_start"
)

TREND_RECORDS = f"""
SELECT *, substr(week_start, 6) AS week_label,
       {_round_half_up("(ml_bad_outcome_probability_8w * 100)")} AS risk_percent,
       row_number() OVER (PARTITION BY company_id ORDER BY week_start, row_no) AS point_no
FROM ({_score_records_sql("trend", _TREND_COLUMNS)})
"""

_APPLICATION_COLUMNS = f"""{_numbers("arr")},
coalesce(lower(f.behavioral_consent) = 'true', false) AS behavioral_consent,
coalesce(f.submission_date, '') AS submission_date, nullif(f.company_id, '') AS stated_id"""

APPLICATION_RECORDS = f"""
SELECT a.* EXCLUDE (stated_id), s.row_no IS NOT NULL AS has_score,
       coalesce(s.capital_ready_score, 0) AS capital_ready_score,
       coalesce(s.final_tier, 4) AS final_tier,
       coalesce(s.final_advance_rate, 0) AS final_advance_rate
FROM ({_records_sql("application_feed", _APPLICATION_COLUMNS, "f.company_name")}) a
LEFT JOIN (SELECT * FROM ({SCORE_RECORDS})
           QUALIFY score_rank = min(score_rank) OVER (PARTITION BY company_id)) s
  ON s.company_id = a.stated_id
"""

_SIGNAL_COLUMNS = f"""coalesce(f.week_start, '') AS week_start,
{_numbers("acceptance_rate", "session_count", "session_duration_change_pct", "active_users")},
{_numbers("events_per_session", "champion_user_rate")}, {_SOURCES}"""

BEHAVIORAL_RECORDS = _records_sql("signal_feed", _SIGNAL_COLUMNS)

_FINANCE_COLUMNS = f"""coalesce(f.week_start, '') AS week_start,
{_numbers("gross_revenue", "net_revenue", "mrr", "arr", "mrr_change_pct", "cancellation_rate")},
{_numbers("active_customers", "top_customer_concentration")}, {_DECISION}"""

FINANCIAL_RECORDS = _records_sql("finance_feed", _FINANCE_COLUMNS)

PORTFOLIO_SUMMARY = f"""
SELECT count(*) AS company_count,
       coalesce(avg(capital_ready_score), 0) AS average_capital_ready_score,
       coalesce(sum(arr), 0) AS total_arr, coalesce(sum(mrr), 0) AS total_mrr
FROM ({SCORE_RECORDS})
"""

ACTION_TIER_COUNTS = f"""
WITH records AS ({SCORE_RECORDS})
SELECT 'action' AS dimension, label, count(row_no) AS company_count
FROM (SELECT unnest(['Advance eligible', 'Monitor', 'Review', 'Declined']) AS label)
LEFT JOIN records ON final_credit_action = label GROUP BY label
UNION ALL
SELECT 'tier', label, count(row_no)
FROM (SELECT unnest(['1', '2', '3', '4']) AS label)
LEFT JOIN records ON final_tier::VARCHAR = label GROUP BY label
"""

SIGNAL_BREAKDOWN = f"""
SELECT row_no, company_id, unnest([1, 2, 3, 4, 5]) AS signal_no,
       unnest(['outputAcceptance', 'engagement', 'retention', 'concentration', 'sentiment'])
       AS signal_key,
       unnest(['Output acceptance', 'Engagement', 'Retention', 'Concentration', 'Sentiment'])
       AS signal_label,
       unnest([output_acceptance_score, engagement_score, retention_score, concentration_score,
               sentiment_score]) AS signal_value
FROM ({SCORE_RECORDS})
"""

WEAKEST_SIGNALS = f"""
SELECT row_no, company_id, labels[1] AS weakest_label, scores[1] AS weakest_value,
       labels[2] AS second_label, scores[2] AS second_value,
       printf('Improve %s and %s to move closer to Tier 1 terms.',
              lower(labels[1]), lower(labels[2])) AS recommendation
FROM (SELECT row_no, company_id, list(signal_label ORDER BY signal_value, signal_no) AS labels,
             list(signal_value ORDER BY signal_value, signal_no) AS scores
      FROM ({SIGNAL_BREAKDOWN}) WHERE signal_value IS NOT NULL GROUP BY row_no, company_id)
"""

ADVANCE_OFFERS = f"""
SELECT row_no, company_id, arr, final_advance_rate,
       {_round_to_cents("half * greatest(final_advance_rate, 0)")} AS advance_amount,
       {_round_to_cents("half * 0.575")} AS without_behavioral,
       {_round_to_cents("half * 0.875")} AS with_behavioral,
       {_round_to_cents("with_behavioral - without_behavioral")} AS lift,
       CASE WHEN capital_ready_score >= 85 THEN 'green'
            WHEN capital_ready_score >= 55 THEN 'amber' ELSE 'red' END AS score_tone
FROM (SELECT *, greatest(arr, 0) / 2 AS half FROM ({SCORE_RECORDS}))
"""


def _build_search_query(
    search_no: int, search_text: str, condition: str, order_by: str
) -> str:
    return f"""
SELECT {search_no} AS search_no, row_number() OVER (ORDER BY {order_by}, score_rank) AS result_no,
       row_no, company_id, company_name, company_category, capital_ready_score, final_tier,
       final_credit_action, arr, mrr, ml_bad_outcome_probability_8w
FROM records
WHERE {condition} AND list_bool_or([contains(lower(cell), '{search_text}')
      FOR cell IN [company_name, company_category, company_id, final_credit_action]])
"""


SAVED_SEARCH_RESULTS = f"""
WITH records AS ({SCORE_RECORDS})
{_build_search_query(1, "lab", "true", "capital_ready_score DESC")}
UNION ALL {_build_search_query(2, "équipe", "final_credit_action = 'Monitor'", "arr")}
UNION ALL {_build_search_query(3, "review", "true", "company_name")}
"""

COMPANY_SCORECARDS = f"""
WITH charts AS (
    SELECT company_id, list(week_label ORDER BY point_no) AS weeks,
           list(capital_ready_score ORDER BY point_no) AS scores,
           list(risk_percent ORDER BY point_no) AS risks
    FROM ({TREND_RECORDS}) GROUP BY company_id)
SELECT company_id, row_no, company_name, company_category, capital_ready_score, final_tier,
       final_credit_action, final_advance_rate, coalesce(weeks, []) AS trend_weeks,
       coalesce(scores, []) AS trend_scores, coalesce(risks, []) AS trend_risk_percents
FROM ({SCORE_RECORDS}) LEFT JOIN charts USING (company_id)
QUALIFY score_rank = min(score_rank) OVER (PARTITION BY company_id)
"""

APPLICATION_OVERVIEW = f"""
SELECT count(*) AS applications, count(*) FILTER (behavioral_consent) AS consenting,
       coalesce(avg(behavioral_consent::INT), 0) AS consent_rate,
       coalesce(avg(arr), 0) AS average_arr,
       coalesce(list(company_id ORDER BY row_no)[:5], []) AS first_company_ids
FROM ({APPLICATION_RECORDS})
"""

BEHAVIORAL_OVERVIEW = f"""
SELECT count(*) AS behavioral_rows, coalesce(avg(acceptance_rate), 0) AS average_acceptance_rate,
       coalesce(list(company_id ORDER BY row_no)[:4], []) AS first_company_ids
FROM ({BEHAVIORAL_RECORDS})
"""

APPLICATION_SHORTLIST = f"""
WITH applicants AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS applications
    FROM ({APPLICATION_RECORDS}) WHERE has_score
    QUALIFY row_no = max(row_no) OVER (PARTITION BY company_id))
SELECT (row_number() OVER (ORDER BY final_tier, capital_ready_score DESC, company_id))::INT
       AS place,
       company_id, row_no, company_name, applications, arr, behavioral_consent, submission_date,
       capital_ready_score, final_tier, final_advance_rate
FROM applicants QUALIFY place <= 12
"""
