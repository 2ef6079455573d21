"""DuckDB reference queries for the exact (non-approximate) exploration jobs."""

from itertools import product

from epitherm.columns import CLIMATE_COLUMNS, LABEL, RATE, REPORT_NUMERIC_COLUMNS
from epitherm.plans.training_table_sql import (
    CLEAN_REPORTS,
    CLEAN_REQUESTS,
    DISTINCT_REQUESTS,
    LABELLED_REPORTS,
    TRAINING_TABLE,
)
from epitherm.sources.schemas import REPORTS, REQUESTS

_FEATURES = (*REPORT_NUMERIC_COLUMNS, RATE, *CLIMATE_COLUMNS)
_NUMBERS = (*_FEATURES, LABEL)
_TYPES = {
    **{field.name: field.dataType.simpleString() for field in REPORTS.schema},
    **dict.fromkeys(CLIMATE_COLUMNS, "double"),
    LABEL: "int",
}
_CATEGORICAL_REQUEST_COLUMNS = ("requested_at", "region", "field_alert", "remarks")
_WITH_TRAINING = f"WITH training AS MATERIALIZED ({TRAINING_TABLE})\n"
_UNION_ALL = "\nUNION ALL\n"

NUMERIC_SUMMARY = _WITH_TRAINING + _UNION_ALL.join(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS minimum, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
               quantile_cont(v, 0.75) AS q75, max(v) AS maximum
        FROM (SELECT CAST({name} AS DOUBLE) AS v FROM training)"""
    for name in _NUMBERS
)

TRAINING_TABLE_PROFILE = _WITH_TRAINING + _UNION_ALL.join(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
               '{data_type}' <> 'string' AS is_numeric, count(*) AS row_count, count({name}) AS non_null_count
        FROM training"""
    for ordinal, (name, data_type) in enumerate(_TYPES.items(), start=1)
)

CORRELATION_MATRIX = _WITH_TRAINING + _UNION_ALL.join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pair_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
        FROM training WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(_NUMBERS, repeat=2)
)

LABEL_DISTRIBUTION = f"""
SELECT outbreak, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ({LABELLED_REPORTS}) GROUP BY outbreak"""

REGION_VALUE_COUNTS = """
SELECT region, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS count_rank
FROM incidence_reports WHERE region IS NOT NULL GROUP BY region"""

# Compute ROC AUC from the rank sum of the positive class (Mann-Whitney U), using average ranks for ties.
LABEL_LEAKS = _WITH_TRAINING + _UNION_ALL.join(
    f"""SELECT '{name}' AS feature, count(*) AS value_count,
               (sum(mid_rank * outbreak) - sum(outbreak) * (sum(outbreak) + 1) / 2)
                   / nullif(sum(outbreak) * sum(1 - outbreak), 0) AS auc,
               coalesce(auc IN (0, 1), false) AS leaks
        FROM (SELECT outbreak, rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS mid_rank
              FROM training WHERE {name} IS NOT NULL)""" for name in _FEATURES
)

FEATURE_ROLES = _UNION_ALL.join(f"""SELECT '{name}' AS column_name,
               '{"categorical" if name in _CATEGORICAL_REQUEST_COLUMNS else "numeric"}' AS feature_role,
               count(DISTINCT {name}) AS distinct_count,
               CASE feature_role WHEN 'numeric' THEN least(distinct_count, 1) ELSE distinct_count END AS encoded_width
        FROM ({CLEAN_REQUESTS})""" for name in REQUESTS.schema.names[1:])

INPUT_SHIFT = (
    f"WITH reports AS ({CLEAN_REPORTS}), requests AS ({DISTINCT_REQUESTS})\n"
    + _UNION_ALL.join(f"""SELECT '{name}' AS feature,
               (SELECT avg(CAST({name} IS NULL AS INTEGER)) FROM reports) AS train_missing_share,
               avg(CAST({name} IS NULL AS INTEGER)) AS request_missing_share,
               (SELECT avg({name}) FROM reports) AS train_mean, avg({name}) AS request_mean,
               (SELECT stddev_pop({name}) FROM reports) AS train_std, stddev_pop({name}) AS request_std,
               count(*) FILTER ({name} < (SELECT min({name}) FROM reports)
                                OR {name} > (SELECT max({name}) FROM reports)) AS out_of_range_count
        FROM requests""" for name in REPORT_NUMERIC_COLUMNS)
)
