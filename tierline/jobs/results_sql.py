"""DuckDB reference queries for jobs with exact results, over views named after the input tables."""

from tierline.plans import behavior_sql, billing_sql, dashboard_sql, scores_sql
from tierline.plans.behavior_sql import SIGNAL_COLUMNS, usage_measures_sql
from tierline.plans.billing_sql import (
    DENSE_COLUMNS,
    VALID_LINES,
    LABEL_COLUMNS,
    TREND_COLUMNS,
    financial_ctes,
)

WEEKLY_DATASET = f"""
SELECT {behavior_sql.FEATURE_COLUMNS}, {scores_sql.RULE_COLUMNS}, {LABEL_COLUMNS}
FROM ({scores_sql.with_rule_scores(behavior_sql.COMPANY_WEEK_FEATURES)})
JOIN (SELECT * EXCLUDE (mrr) FROM ({billing_sql.DETERIORATION_LABELS}))
USING (company_id, week_start)
"""


def _build_proxy_dataset_sql(assignment_sql: str) -> str:
    lines_sql = f"""
SELECT lines.* REPLACE (proxy_company_id AS company_id)
FROM ({VALID_LINES}) lines JOIN ({assignment_sql}) USING (customer_id)
"""
    return f"""
WITH {financial_ctes(lines_sql)}
SELECT company_id, week_start, {DENSE_COLUMNS}, {TREND_COLUMNS},
       {scores_sql.MRR_TREND_POINTS} AS mrr_trend_score,
       {scores_sql.CONCENTRATION_POINTS} AS concentration_score, {LABEL_COLUMNS}
FROM labelled
"""


PROXY_DATASET = _build_proxy_dataset_sql(billing_sql.GREEDY_CUSTOMER_ASSIGNMENT)
DEALT_PROXY_DATASET = _build_proxy_dataset_sql(billing_sql.SNAKE_CUSTOMER_ASSIGNMENT)

_VALID_COMPANY_FILTER = f"""
company_id NOT IN (SELECT company_id FROM ({behavior_sql.OUTPUT_CONTRACT_VIOLATIONS}))
"""

EVENT_SIGNALS = f"""
SELECT company_id, '' AS company_identity_note, week_start, {SIGNAL_COLUMNS},
       coalesce(array_to_string(analytics_sources, ','), '') AS data_sources,
       'behavioral_connector_v1' AS behavioral_feature_source
FROM ({usage_measures_sql()}) LEFT JOIN ({behavior_sql.CONNECTOR_SETTINGS}) USING (company_id)
WHERE {_VALID_COMPANY_FILTER}
"""

SHARED_CONFIG_SIGNALS = f"""
SELECT company_id, '' AS company_identity_note, week_start, {SIGNAL_COLUMNS},
       coalesce((SELECT array_to_string(analytics_sources, ',')
                 FROM ({behavior_sql.CONNECTOR_SETTINGS}) WHERE company_id = 'unknown_company'), '')
       AS data_sources,
       'behavioral_connector_v1' AS behavioral_feature_source
FROM ({usage_measures_sql(behavior_sql.PARSED_EVENTS, config_owner="'unknown_company'")})
WHERE company_id IS NOT NULL
"""

EXPORTED_EVENTS = f"""
SELECT *, date_trunc('week', event_time)::DATE AS week_start
FROM (SELECT *, 'mixpanel' AS source FROM ({behavior_sql.MIXPANEL_EVENTS})
      UNION ALL SELECT *, NULL, 'amplitude' FROM ({behavior_sql.AMPLITUDE_EVENTS}))
"""

EXPORT_SIGNALS = f"""
SELECT company_id, week_start, total_events, {SIGNAL_COLUMNS}, vendors
FROM ({usage_measures_sql(EXPORTED_EVENTS)})
JOIN (SELECT company_id, week_start, string_agg(DISTINCT source, ',' ORDER BY source) AS vendors
      FROM ({EXPORTED_EVENTS}) GROUP BY ALL) USING (company_id, week_start)
WHERE {_VALID_COMPANY_FILTER}
"""

REFRESHED_FINANCIALS = f"""
WITH {financial_ctes()},
deliveries AS (
    SELECT company_id, week_start,
           max(CASE WHEN loaded_at < '2026-01-05' THEN 1
                    WHEN loaded_at < '2026-02-16' THEN 2 ELSE 3 END) AS last_delivery
    FROM ({VALID_LINES}) GROUP BY ALL)
SELECT company_id, week_start, {DENSE_COLUMNS}, {TREND_COLUMNS}, {LABEL_COLUMNS}, last_delivery
FROM labelled LEFT JOIN deliveries USING (company_id, week_start)
"""

_LATEST_FEATURES = f"""
SELECT * FROM ({behavior_sql.COMPANY_WEEK_FEATURES}) QUALIFY week_start = max(week_start) OVER ()
"""

CONNECTED_DECISIONS = f"""
SELECT {scores_sql.LATEST_COLUMNS} FROM ({scores_sql.with_decisions(_LATEST_FEATURES)})
"""

POLICY_COMPARISON = f"""
WITH outcomes AS (
    WITH {financial_ctes(horizons="4, 8, 12, 26")}
    SELECT company_id, week_start, horizon_weeks, deteriorated FROM outlook WHERE label_available),
blends AS (
    SELECT company_id, week_start, mrr, rule_weight_pct, final_tier AS current_tier,
           round_even((rule_weight_pct / 100 * capital_ready_rule_score
                       + (100 - rule_weight_pct) / 100 * ml_health_score) * 100, 0) / 100 AS score
    FROM (SELECT *, unnest([0, 50, 65, 100]) AS rule_weight_pct
          FROM ({scores_sql.with_decisions(behavior_sql.COMPANY_WEEK_FEATURES)}))),
eligible AS (
    SELECT *, 4 - (score >= 55)::INT - (score >= 70)::INT - (score >= 85)::INT AS final_tier
    FROM (SELECT *, unnest([50, 1000]) AS min_mrr FROM blends)
    JOIN outcomes USING (company_id, week_start) WHERE mrr >= min_mrr),
policies AS (
    FROM unnest([0, 50, 65, 100]) a(rule_weight_pct), unnest([4, 8, 12, 26]) b(horizon_weeks),
         unnest([50, 1000]) c(min_mrr), unnest([1, 2, 3, 4]) d(final_tier))
SELECT rule_weight_pct, horizon_weeks, min_mrr, final_tier, count(score) AS company_weeks,
       count(*) FILTER (final_tier < current_tier) AS upgraded,
       count(*) FILTER (final_tier > current_tier) AS downgraded,
       count(*) FILTER (deteriorated) AS bad_outcomes, avg(deteriorated::INT) AS bad_rate
FROM policies LEFT JOIN eligible USING (rule_weight_pct, horizon_weeks, min_mrr, final_tier)
GROUP BY rule_weight_pct, horizon_weeks, min_mrr, final_tier
"""

HANDOFF_SCORES = f"""
SELECT company_id, week_start AS scoring_date, {scores_sql.SCORECARD_COLUMNS},
       'weekly_reports,risk_model' AS data_sources
FROM ({scores_sql.LATEST_DECISIONS})
"""

DASHBOARD_OVERVIEW = f"""
SELECT *,
       (SELECT count(*) FROM ({dashboard_sql.SCORE_RECORDS})
        JOIN ({dashboard_sql.COMPANY_NAME_LOOKUP}) USING (company_id)) AS named_count,
       (SELECT count(*) FROM score_feed WHERE feed = 'trend') AS trend_rows,
       (SELECT count(*) FROM signal_feed) AS behavioral_rows,
       (SELECT count(*) FROM finance_feed) AS financial_rows,
       (SELECT count(*) FROM application_feed) AS application_rows,
       (SELECT average_acceptance_rate FROM ({dashboard_sql.BEHAVIORAL_OVERVIEW}))
       AS average_acceptance_rate
FROM ({dashboard_sql.PORTFOLIO_SUMMARY})
"""
