"""DuckDB reference SQL for the behaviour queries, run against views named after the tables."""

from tierline.plans.billing_sql import (
    DENSE_COLUMNS,
    TREND_COLUMNS,
    financial_ctes,
    clipped_change_sql,
    parse_timestamp_sql,
)

WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

SIGNAL_COLUMNS = """acceptance_rate, session_count, session_duration_change_pct, active_users,
events_per_session, champion_user_rate"""

_DELIVERED_FIELDS = """['company_id', 'week_start', 'acceptance_rate', 'session_count',
'session_duration_change_pct', 'active_users', 'events_per_session', 'champion_user_rate']"""


def _compact_list_sql(list_expr: str, default: str = "[]") -> str:
    return f"coalesce([entry FOR entry IN {list_expr} IF entry IS NOT NULL], {default})"


CONNECTOR_SETTINGS = f"""
WITH newest AS (
    SELECT *, coalesce(company_id, 'unknown_company') AS owner,
           nullif(regexp_extract(amplitude.champion_user_rule, '[0-9]+'), '') AS digits
    FROM connector_configs QUALIFY config_id = max(config_id) OVER (PARTITION BY owner))
SELECT owner AS company_id, config_id, {_compact_list_sql("analytics_sources")} AS analytics_sources,
       CASE WHEN mixpanel.session_start_event <> '' THEN mixpanel.session_start_event
            WHEN amplitude.session_event <> '' THEN amplitude.session_event
            ELSE 'session_start' END AS session_start_event,
       nullif(mixpanel.session_end_event, '') AS session_end_event,
       {_compact_list_sql("mixpanel.accepted_output_events")} AS accepted_output_events,
       {_compact_list_sql("mixpanel.rejected_output_events")} AS rejected_output_events,
       coalesce(mixpanel.duration_property, 'duration_seconds') AS duration_property,
       coalesce(amplitude.active_user_event, '_active') AS active_user_event,
       least(coalesce(try_cast(digits AS DOUBLE), 3), 2147483647)::INT AS champion_min_sessions,
       {_compact_list_sql("output_contract", _DELIVERED_FIELDS)} AS output_contract
FROM newest
"""

OUTPUT_CONTRACT_VIOLATIONS = f"""
SELECT DISTINCT * FROM (
    SELECT company_id, config_id, unnest(output_contract) AS missing_field
    FROM ({CONNECTOR_SETTINGS}))
WHERE NOT list_contains({_DELIVERED_FIELDS}, missing_field)
"""

PARSED_EVENTS = f"""
SELECT *, date_trunc('week', event_time)::DATE AS week_start
FROM (SELECT * REPLACE ({parse_timestamp_sql("event_time")} AS event_time) FROM product_events)
WHERE event_time IS NOT NULL
"""

VALID_EVENTS = f"SELECT * FROM ({PARSED_EVENTS}) WHERE company_id IS NOT NULL"

COMPANY_EVENTS_IN_RANGE = f"""
SELECT event_id, company_id, user_id, event_name, event_time,
       CASE WHEN NOT isnan(duration_seconds) THEN duration_seconds END AS duration_seconds
FROM ({VALID_EVENTS})
WHERE company_id = 'co_00000000' AND event_time >= '2025-04-07' AND event_time < '2025-10-06'
"""

_PARSED_PAYLOADS = """
SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS document
FROM vendor_exports
"""

MIXPANEL_EVENTS = f"""
WITH lines AS (
    SELECT *, try_cast(document ->> '$.properties.time' AS BIGINT) AS seconds,
           '/properties/' || replace(replace(
               coalesce(duration_property, 'duration_seconds'), '~', '~0'), '/', '~1') AS pointer
    FROM ({_PARSED_PAYLOADS}) LEFT JOIN ({CONNECTOR_SETTINGS}) USING (company_id)
    WHERE vendor = 'mixpanel' AND json_type(document, '$.properties.time') LIKE '%BIGINT')
SELECT line_id, company_id, document ->> '$.properties.distinct_id' AS user_id,
       document ->> '$.event' AS event_name, make_timestamp(seconds * 1000000) AS event_time,
       CASE WHEN json_type(document, pointer) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND isfinite(try_cast(document ->> pointer AS DOUBLE))
            THEN try_cast(document ->> pointer AS DOUBLE) END AS duration_seconds
FROM lines WHERE seconds BETWEEN 0 AND 253402300799
"""

AMPLITUDE_EVENTS = f"""
SELECT * FROM (
    SELECT line_id, company_id,
           coalesce(document ->> '$.user_id', document ->> '$.amplitude_id') AS user_id,
           document ->> '$.event_type' AS event_name,
           {parse_timestamp_sql("written", "([.][0-9]{1,6})?")} AS event_time
    FROM (SELECT *, document ->> '$.event_time' AS written FROM ({_PARSED_PAYLOADS}))
    WHERE vendor = 'amplitude')
WHERE event_time IS NOT NULL
"""

_ROLES = """
coalesce(event_name = coalesce(session_start_event, 'session_start'), false) AS is_session_start,
coalesce(event_name = session_end_event, false) AS is_session_end,
coalesce(list_contains(accepted_output_events, event_name), false) AS is_accepted,
coalesce(list_contains(rejected_output_events, event_name), false) AS is_rejected
"""


def _classified_events_sql(events_sql: str, config_owner: str) -> str:
    return f"""
SELECT e.*, {_ROLES}, coalesce(champion_min_sessions, 3) AS threshold
FROM (SELECT *, {config_owner} AS config_owner FROM ({events_sql})) e
LEFT JOIN ({CONNECTOR_SETTINGS}) s ON s.company_id = e.config_owner
"""


def usage_measures_sql(
    events_sql: str = VALID_EVENTS, config_owner: str = "company_id"
) -> str:
    """Build SQL that computes all usage metrics for each company and week in ``events_sql``."""
    lagged_duration = "lag(avg_session_duration, 4) OVER (PARTITION BY company_id ORDER BY week_start)"
    return f"""
WITH flagged AS (
    SELECT *, bool_or(is_session_end) OVER (PARTITION BY config_owner) AS sends_ends,
           sum(is_session_start::INT) OVER (PARTITION BY company_id, week_start, user_id) AS visits
    FROM ({_classified_events_sql(events_sql, config_owner)})),
weekly AS (
    SELECT company_id, week_start, count(*) AS total_events,
           count(*) FILTER (is_session_start) AS session_count,
           count(DISTINCT user_id) AS active_users,
           count(*) FILTER (is_accepted) AS accepted_outputs,
           count(*) FILTER (is_rejected) AS regenerated_outputs,
           max(threshold) AS champion_min_sessions,
           count(DISTINCT user_id) FILTER (visits > 0) AS users_with_sessions,
           count(DISTINCT user_id) FILTER (visits > 0 AND visits >= threshold) AS champion_users,
           bool_or(sends_ends) AS used_session_end,
           avg(duration_seconds)
           FILTER (isfinite(duration_seconds) AND (is_session_end OR NOT sends_ends))
           AS avg_session_duration
    FROM flagged GROUP BY company_id, week_start)
SELECT *, accepted_outputs + regenerated_outputs AS generated_outputs,
       if(generated_outputs = 0, 0, accepted_outputs / generated_outputs) AS acceptance_rate,
       1 - acceptance_rate AS regeneration_rate,
       if(session_count = 0, 0, total_events / session_count) AS events_per_session,
       if(users_with_sessions = 0, 0, champion_users / users_with_sessions) AS champion_user_rate,
       {clipped_change_sql("avg_session_duration", lagged_duration)} AS session_duration_change_pct
FROM weekly
"""


WEEKLY_ACTIVITY = f"""
SELECT company_id, week_start, total_events, session_count, active_users, events_per_session
FROM ({usage_measures_sql()})
"""

WEEKLY_OUTPUT_ACCEPTANCE = f"""
SELECT company_id, week_start, accepted_outputs, regenerated_outputs, generated_outputs,
       acceptance_rate, regeneration_rate
FROM ({usage_measures_sql()})
"""

WEEKLY_CHAMPION_USERS = f"""
SELECT company_id, week_start, champion_min_sessions, users_with_sessions, champion_users,
       champion_user_rate
FROM ({usage_measures_sql()})
"""

SESSION_DURATION_TREND = f"""
SELECT company_id, week_start, used_session_end, avg_session_duration, session_duration_change_pct
FROM ({usage_measures_sql()})
"""

CALENDAR_DURATION_CHANGE = f"""
WITH observed AS ({SESSION_DURATION_TREND}),
grid AS (
    SELECT company_id, unnest((SELECT generate_series(min(week_start), max(week_start),
                                                      INTERVAL 7 DAY) FROM observed))::DATE AS week
    FROM (SELECT DISTINCT company_id FROM observed))
SELECT g.company_id, g.week AS week_start, a.company_id IS NOT NULL AS has_events,
       a.avg_session_duration / 60 AS avg_session_duration_min,
       {clipped_change_sql("a.avg_session_duration", "b.avg_session_duration")}
       AS session_duration_change_pct
FROM grid g
LEFT JOIN observed a ON a.company_id = g.company_id AND a.week_start = g.week
LEFT JOIN observed b ON b.company_id = g.company_id AND b.week_start = g.week - 28
"""

EVENT_MAPPING_COVERAGE = f"""
WITH counted AS ({VALID_EVENTS}),
senders AS (
    SELECT * FROM (SELECT DISTINCT company_id FROM counted)
    LEFT JOIN ({CONNECTOR_SETTINGS}) USING (company_id)),
known AS (
    SELECT company_id, event_name FROM counted
    UNION SELECT company_id, coalesce(session_start_event, 'session_start') FROM senders
    UNION SELECT company_id, session_end_event FROM senders
    UNION SELECT company_id, unnest(accepted_output_events) FROM senders
    UNION SELECT company_id, unnest(rejected_output_events) FROM senders),
sent AS (
    SELECT company_id, event_name, count(*) AS times, max(event_time) AS last_seen
    FROM counted GROUP BY ALL)
SELECT company_id, event_name, coalesce(times, 0) AS event_count, {_ROLES},
       NOT (is_session_start OR is_session_end OR is_accepted OR is_rejected) AS is_unmapped,
       last_seen
FROM known JOIN senders USING (company_id) LEFT JOIN sent USING (company_id, event_name)
WHERE event_name IS NOT NULL
"""

_ON_TIME_EVENTS = f"SELECT * FROM ({VALID_EVENTS}) WHERE received_at < week_start + 7"

LATE_EVENT_RESTATEMENT = f"""
SELECT company_id, week_start, b.total_events - coalesce(a.total_events, 0) AS late_events,
       b.total_events,
       coalesce(a.session_count, 0) AS first_session_count, b.session_count AS final_session_count,
       coalesce(a.active_users, 0) AS first_active_users, b.active_users AS final_active_users,
       coalesce(a.acceptance_rate, 0) AS first_acceptance_rate,
       b.acceptance_rate AS final_acceptance_rate
FROM ({usage_measures_sql()}) b
LEFT JOIN ({usage_measures_sql(_ON_TIME_EVENTS)}) a USING (company_id, week_start)
WHERE late_events > 0
"""

WEEKLY_SUPPORT_SIGNALS = """
SELECT company_id, date_trunc('week', opened_at)::DATE AS week_start,
       count(*) AS support_ticket_count, avg(frustration) AS frustration_score,
       CASE WHEN frustration_score <= 5 THEN 92 WHEN frustration_score <= 10 THEN 75
            WHEN frustration_score <= 20 THEN 45 ELSE 18 END::DOUBLE AS sentiment_score
FROM (SELECT DISTINCT ON (ticket_id) * FROM support_tickets)
WHERE company_id IS NOT NULL AND opened_at IS NOT NULL
GROUP BY company_id, week_start
"""

FEATURE_COLUMNS = f"""company_id, week_start, company_segment, {DENSE_COLUMNS}, {TREND_COLUMNS},
{SIGNAL_COLUMNS}, regeneration_rate, frustration_score, support_ticket_count"""

COMPANY_WEEK_FEATURES = f"""
WITH {financial_ctes()},
segments AS (
    SELECT trim(company_id, {WHITE_SPACE}) AS listed_id, company_segment AS listed_segment
    FROM company_names QUALIFY row_no = max(row_no) OVER (PARTITION BY listed_id))
SELECT {FEATURE_COLUMNS} FROM (
    SELECT * REPLACE (coalesce(support_ticket_count, 0) AS support_ticket_count),
           coalesce(listed_segment, 'unknown') AS company_segment
    FROM financials
    LEFT JOIN ({usage_measures_sql()}) USING (company_id, week_start)
    LEFT JOIN ({WEEKLY_SUPPORT_SIGNALS}) USING (company_id, week_start)
    LEFT JOIN segments ON listed_id = company_id)
"""
