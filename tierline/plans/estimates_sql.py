"""DuckDB SQL for the exact values that the approximate queries estimate."""

from tierline.plans.behavior_sql import VALID_EVENTS
from tierline.plans.billing_sql import VALID_LINES
from tierline.plans.models_sql import (
    ROC_AUC,
    TRAINABLE_CONDITION,
    count_negatives_below,
)
from tierline.plans.scores_sql import DECISIONS

EXACT_ACTIVE_USERS = f"""
SELECT company_id, week_start + 7 * age AS week_start, count(*) FILTER (age = 0) AS total_events,
       count(DISTINCT user_id) FILTER (age = 0) AS active_users,
       count(DISTINCT user_id) AS active_users_4w
FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM ({VALID_EVENTS}))
GROUP BY 1, 2 HAVING total_events > 0
"""

EXACT_CUSTOMER_REACH = f"""
SELECT scope, scope_value, count(*) AS line_count, sum(greatest(cents, 0)) / 100 AS gross_revenue,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT (company_id, invoice_no)) AS invoices
FROM (SELECT *, unnest(['company', 'week', 'portfolio']) AS scope,
             unnest([company_id, week_start::VARCHAR, 'all']) AS scope_value FROM ({VALID_LINES}))
GROUP BY scope, scope_value
"""

EXACT_SEGMENT_AUC = f"""
WITH risks AS (
    SELECT company_segment, ml_bad_outcome_probability_8w AS p, bad_outcome_8w::INT AS y
    FROM ({DECISIONS}) WHERE {TRAINABLE_CONDITION})
SELECT company_segment, count(*) AS row_count, sum(y)::BIGINT AS positives, {ROC_AUC} AS roc_auc
FROM (SELECT *, {count_negatives_below("company_segment", "p")} AS beaten FROM risks)
GROUP BY company_segment
"""
