"""DuckDB SQL for the streaming jobs' final results, over views named after the input tables."""

from tierline.jobs.results_sql import EXPORTED_EVENTS
from tierline.plans import billing_sql
from tierline.plans.behavior_sql import VALID_EVENTS, SIGNAL_COLUMNS, usage_measures_sql
from tierline.plans.scores_sql import BLEND_COLUMNS, DECISION_COLUMNS, DECISIONS

WEEKLY_REVENUE = billing_sql.WEEKLY_REVENUE_WITH_RATIOS

WEEKLY_SIGNALS = f"""
SELECT company_id, week_start, total_events, {SIGNAL_COLUMNS} FROM ({usage_measures_sql()})
"""

REVENUE_WITH_USAGE = f"""
SELECT company_id, week_start, gross_revenue, net_revenue, active_customers, session_count,
       active_users, acceptance_rate,
       CASE WHEN invoice_count > 0 AND total_events > 0 THEN 'both'
            WHEN invoice_count > 0 THEN 'billing_only' ELSE 'usage_only' END AS coverage
FROM ({billing_sql.WEEKLY_REVENUE}) FULL JOIN ({usage_measures_sql()}) USING (company_id, week_start)
"""

LANDED_EVENTS = f"""
SELECT DISTINCT ON (event_id) event_id, company_id, user_id, event_name, event_time, week_start,
       CASE WHEN NOT isnan(duration_seconds) THEN duration_seconds END AS duration_seconds,
       received_at
FROM ({VALID_EVENTS})
"""

DAILY_EXPORT_COUNTS = f"""
SELECT v.company_id, vendor, landed_at::DATE AS landed_date, count(*) AS line_count,
       count(event_time) AS mapped_lines, count(*) - count(event_time) AS rejected_lines,
       count(duration_seconds) AS lines_with_duration,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM vendor_exports v LEFT JOIN ({EXPORTED_EVENTS}) USING (line_id) GROUP BY ALL
"""

CURRENT_SCORES = f"""
SELECT company_id, week_start, {BLEND_COLUMNS},
       count(*) OVER (PARTITION BY company_id) AS reports_seen
FROM ({DECISIONS}) QUALIFY week_start = max(week_start) OVER (PARTITION BY company_id)
"""

TIER_DOWNGRADES = f"""
SELECT company_id, week_start, lag(week_start) OVER w AS previous_week,
       lag(final_tier) OVER w AS previous_tier, lag(capital_ready_score) OVER w AS previous_score,
       {DECISION_COLUMNS}
FROM ({DECISIONS}) WINDOW w AS (PARTITION BY company_id ORDER BY week_start)
QUALIFY final_tier > previous_tier
"""
