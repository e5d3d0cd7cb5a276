"""DuckDB SQL for the model queries with exact results, run over views named after the tables."""

from tierline.plans.scores_sql import (
    DECISIONS,
    FEATURES,
    unpivot_features,
    with_rule_scores,
)

TRAINABLE_CONDITION = "bad_outcome_8w IS NOT NULL AND isfinite(mrr) AND mrr >= 50"

REPORT_SPLITS = f"""
WITH trainable AS (SELECT company_id, week_start FROM weekly_reports WHERE {TRAINABLE_CONDITION}),
weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) - 1 AS number,
           (count(*) OVER ())::DOUBLE AS n
    FROM (SELECT DISTINCT week_start FROM trainable))
SELECT company_id, week_start,
       CASE WHEN number <= floor(n * 0.70) THEN 'train'
            WHEN number <= floor(n * 0.85) THEN 'validation' ELSE 'test' END AS split
FROM trainable JOIN weeks USING (week_start)
"""

TIME_SPLIT = f"""
SELECT split, count(*) AS row_count, count(DISTINCT week_start) AS week_count,
       count(*) FILTER (bad_outcome_8w) AS positives, avg(bad_outcome_8w::INT) AS positive_rate,
       min(week_start) AS week_min, max(week_start) AS week_max
FROM weekly_reports JOIN ({REPORT_SPLITS}) USING (company_id, week_start) GROUP BY split
"""

SPLIT_REPORTS = f"""
SELECT * REPLACE (coalesce(split, 'unused') AS split)
FROM ({with_rule_scores()}) LEFT JOIN ({REPORT_SPLITS}) USING (company_id, week_start)
"""

TRAINING_FEATURE_VALUES = unpivot_features(
    f"(SELECT * FROM ({SPLIT_REPORTS}) WHERE split = 'train')"
)

FEATURE_STATISTICS = f"""
WITH observed AS ({TRAINING_FEATURE_VALUES}),
fills AS (SELECT feature, coalesce(median(value), 0) AS fill_value FROM observed GROUP BY feature),
filled AS (SELECT *, coalesce(value, fill_value) AS x FROM observed JOIN fills USING (feature))
SELECT feature, count(*) - count(value) AS missing_count, fill_value, avg(x) AS center,
       if(count(DISTINCT x) > 1, stddev_samp(x), 1) AS spread
FROM filled GROUP BY feature, fill_value
"""

MODEL_MATRIX = f"""
WITH reports AS ({SPLIT_REPORTS}),
standardised AS (
    SELECT company_id, week_start,
           {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
    FROM (SELECT *, (coalesce(value, fill_value) - center) / spread AS z
          FROM ({unpivot_features("reports")}) JOIN ({FEATURE_STATISTICS}) USING (feature))
    GROUP BY ALL),
encodable AS (
    SELECT company_id, week_start, split, company_segment,
           (SELECT list_sort(list(DISTINCT company_segment)) FROM reports WHERE split = 'train')
           AS segments
    FROM reports)
SELECT company_id, week_start, split, {", ".join(FEATURES)},
       [(segment = company_segment)::INT FOR segment IN segments] AS segment_vector
FROM encodable JOIN standardised USING (company_id, week_start)
"""

_PREDICTIONS = f"""
SELECT split, company_id, week_start, ml_bad_outcome_probability_8w AS p, bad_outcome_8w::INT AS y
FROM ({DECISIONS}) JOIN ({REPORT_SPLITS}) USING (company_id, week_start)
"""


def count_negatives_below(partition_by: str, order_by: str) -> str:
    """Build SQL counting negatives (``y`` = 0) below a row in its partition; ties count as half."""
    return f"""(sum(1 - y) OVER (PARTITION BY {partition_by} ORDER BY {order_by})
                - sum(1 - y) OVER (PARTITION BY {partition_by}, {order_by}) / 2)"""


ROC_AUC = "sum(y * beaten) / nullif(sum(y) * sum(1 - y), 0)"

RISK_METRICS_BY_SPLIT = f"""
SELECT split, count(*) AS row_count, avg(y) AS positive_rate, {ROC_AUC} AS roc_auc,
       CASE WHEN min(y) < max(y) THEN avg(hit_rate) FILTER (y = 1) END AS average_precision,
       CASE WHEN min(y) < max(y) THEN avg((p - y) * (p - y)) END AS brier
FROM (SELECT *, {count_negatives_below("split", "p")} AS beaten,
             avg(y) OVER (PARTITION BY split ORDER BY p DESC, company_id, week_start) AS hit_rate
      FROM ({_PREDICTIONS}))
GROUP BY split
"""

RISK_CALIBRATION = f"""
SELECT split, (1 + (10 * i) // n)::INT AS decile, count(*) AS row_count, min(p) AS min_probability,
       max(p) AS max_probability, avg(p) AS mean_probability, sum(y)::BIGINT AS positives,
       avg(y) AS observed_rate
FROM (SELECT *, count(*) OVER (PARTITION BY split) AS n,
             row_number() OVER (PARTITION BY split ORDER BY p, company_id, week_start) - 1 AS i
      FROM ({_PREDICTIONS}))
GROUP BY split, decile
"""

_RULE_SCORE_FEATURES = FEATURES[-6:]

RULE_SCORE_DISCRIMINATION = f"""
WITH scores AS (
    SELECT week_start, bad_outcome_8w::INT AS y, unnest({_RULE_SCORE_FEATURES}) AS score_name,
           -round(unnest([{", ".join(_RULE_SCORE_FEATURES)}]), 2) AS risk
    FROM ({with_rule_scores()}) WHERE {TRAINABLE_CONDITION})
SELECT week_start, score_name, count(*) AS row_count, sum(y)::BIGINT AS positives,
       {ROC_AUC} AS roc_auc
FROM (SELECT *, {count_negatives_below("week_start, score_name", "risk")} AS beaten FROM scores)
GROUP BY week_start, score_name
"""

WEEKLY_FEATURE_DRIFT = f"""
WITH baseline AS ({TRAINING_FEATURE_VALUES}),
cuts AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ordered
          FROM baseline GROUP BY feature)),
binned AS (
    SELECT *, if(value IS NULL, -1, len([edge FOR edge IN edges IF edge < value])) AS bin,
           unnest(range(-1, 10)) AS asked
    FROM (SELECT *, true AS is_baseline FROM baseline
          UNION ALL SELECT *, false FROM ({unpivot_features(f"({with_rule_scores()})")}))
    JOIN cuts USING (feature)),
shares AS (
    SELECT if(is_baseline, NULL, week_start) AS week, feature, asked, count(*) AS reports,
           avg((bin = asked)::INT) AS share, greatest(share, 0.0001) AS raised
    FROM binned GROUP BY week, feature, asked)
SELECT a.week AS week_start, feature, a.reports, max(a.share) FILTER (asked = -1) AS missing_share,
       sum((a.raised - b.raised) * ln(a.raised / b.raised)) AS stability_index
FROM shares a JOIN shares b USING (feature, asked) WHERE a.week IS NOT NULL AND b.week IS NULL
GROUP BY a.week, feature, a.reports
"""
