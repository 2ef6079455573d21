"""DuckDB SQL equivalents of the alert jobs."""

from epitherm.plans.training_table_sql import DISTINCT_REQUESTS, OUTBREAK

_WITH_ALERTS = f"""
WITH alerts AS (
    SELECT dim_geo_code_m49 AS m49, {OUTBREAK} AS actual, CAST(field_alert AS INTEGER) AS predicted
    FROM ({DISTINCT_REQUESTS}) WHERE field_alert IS NOT NULL AND rate_per_1000_nl IS NOT NULL),
classes AS (SELECT actual AS class FROM alerts UNION SELECT predicted FROM alerts)"""

_METRICS = """
count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

ALERT_CONFUSION_MATRIX = f"""{_WITH_ALERTS},
counts AS (SELECT actual, predicted, count(*) AS row_count FROM alerts GROUP BY ALL)
SELECT actual, predicted, coalesce(row_count, 0) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) LEFT JOIN counts USING (actual, predicted)
WHERE actual IN (FROM classes) AND predicted IN (FROM classes)"""

ALERT_METRICS = f"{_WITH_ALERTS} SELECT {_METRICS} FROM alerts"

ALERT_METRICS_BY_PLACE = (
    f"{_WITH_ALERTS} SELECT m49, {_METRICS} FROM alerts GROUP BY m49"
)

ALERT_CLASS_REPORT = f"""{_WITH_ALERTS},
tallies AS (
    SELECT class, (SELECT count(*) FROM alerts WHERE actual = class AND predicted = class) AS hits,
           (SELECT count(*) FROM alerts WHERE predicted = class) AS calls,
           (SELECT count(*) FROM alerts WHERE actual = class) AS support
    FROM classes),
scores AS (
    SELECT *, coalesce(hits / nullif(calls, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM tallies),
overall(entry, p, r, f) AS (
    SELECT 'macro_avg', avg(p), avg(r), avg(f) FROM scores
    UNION ALL
    SELECT 'weighted_avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support) FROM scores
    UNION ALL
    SELECT 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support), sum(hits) / sum(support) FROM scores)
SELECT CAST(class AS VARCHAR) AS entry, p AS "precision", r AS recall, f AS f1, support FROM scores
UNION ALL
SELECT entry, coalesce(p, 0), coalesce(r, 0), coalesce(f, 0), (SELECT count(*) FROM alerts) FROM overall"""
