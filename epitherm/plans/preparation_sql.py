"""DuckDB SQL reference queries for the exact preprocessing jobs."""

from epitherm.columns import CLIMATE_COLUMNS, REPORT_NUMERIC_COLUMNS
from epitherm.plans.training_table_sql import (
    CLEAN_REPORTS,
    DISTINCT_REQUESTS,
    LABELLED_REPORTS,
    TRAINING_TABLE,
)

_NUMERIC_VECTOR_FEATURES = (*REPORT_NUMERIC_COLUMNS, *CLIMATE_COLUMNS)


def _with_fitted_stats(training_sql: str, feature_names: tuple[str, ...]) -> str:
    """Build a WITH clause with CTEs for the training rows and their fitted feature statistics."""
    stats_sql = "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS feature, count(*) - count({name}) AS missing_count,
                   median(CAST({name} AS DOUBLE)) AS median,
                   CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END AS mean,
                   CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS scale
            FROM (SELECT {name}, coalesce({name}, (SELECT median(CAST({name} AS DOUBLE)) FROM training)) AS v
                  FROM training)
            HAVING count({name}) > 0""" for name in feature_names
    )
    return f"WITH training AS MATERIALIZED ({training_sql}), learned AS MATERIALIZED ({stats_sql})\n"


def _fitted_stat_sql(statistic: str, name: str) -> str:
    return f"(SELECT {statistic} FROM learned WHERE feature = '{name}')"


def _impute_sql(name: str) -> str:
    return f"coalesce(CAST({name} AS DOUBLE), {_fitted_stat_sql('median', name)})"


def _standardize_sql(name: str) -> str:
    return f"({_impute_sql(name)} - {_fitted_stat_sql('mean', name)}) / {_fitted_stat_sql('scale', name)}"


_WITH_REPORT_STATS = _with_fitted_stats(CLEAN_REPORTS, REPORT_NUMERIC_COLUMNS)

_IMPUTED_REGION = """coalesce(region, (
    SELECT region FROM incidence_reports WHERE region IS NOT NULL
    GROUP BY region ORDER BY count(*) DESC, region LIMIT 1))"""

BALANCED_CLASS_WEIGHTS = f"""
WITH totals AS (SELECT count(*) AS n, sum(outbreak) AS m, (3 * n + 9) // 10 AS t FROM ({LABELLED_REPORTS})),
held_out AS (SELECT *, floor(t * m / n + 0.5) AS test_outbreaks FROM totals WHERE n > 0),
sizes(outbreak, train_count) AS (
    SELECT 1, m - test_outbreaks FROM held_out UNION ALL SELECT 0, n - m - (t - test_outbreaks) FROM held_out)
SELECT outbreak, CAST(train_count AS BIGINT) AS train_count,
       sum(train_count) OVER () / (train_count * count(*) OVER ()) AS weight
FROM sizes WHERE train_count > 0"""

NUMERIC_PREPROCESSING = f"{_WITH_REPORT_STATS} SELECT * FROM learned"

IMPUTED_REQUESTS = f"""{_WITH_REPORT_STATS}
SELECT request_id, {", ".join(f"{_impute_sql(name)} AS {name}" for name in REPORT_NUMERIC_COLUMNS)}, {_IMPUTED_REGION} AS region
FROM ({DISTINCT_REQUESTS})"""

STANDARDIZED_REPORTS = f"""{_WITH_REPORT_STATS}
SELECT record_id, {", ".join(f"{_standardize_sql(name)} AS {name}" for name in REPORT_NUMERIC_COLUMNS)} FROM training"""

REGION_INDICATORS = f"""
SELECT request_id, list_position(categories, filled) - 1 AS category_index,
       list_transform(categories, lambda category: CAST(category = filled AS INTEGER)) AS indicators
FROM (SELECT request_id, {_IMPUTED_REGION} AS filled,
             (SELECT coalesce(list(DISTINCT region ORDER BY region), [])
              FROM incidence_reports WHERE region IS NOT NULL) AS categories
      FROM ({DISTINCT_REQUESTS}))"""

FEATURE_VECTORS = f"""{_with_fitted_stats(TRAINING_TABLE, _NUMERIC_VECTOR_FEATURES)}
SELECT request_id, list_filter(numbers, lambda x: x IS NOT NULL) || CAST(indicators AS DOUBLE[]) AS features
FROM (SELECT request_id, [{", ".join(map(_standardize_sql, _NUMERIC_VECTOR_FEATURES))}] AS numbers FROM ({DISTINCT_REQUESTS}))
JOIN ({REGION_INDICATORS}) USING (request_id)"""
