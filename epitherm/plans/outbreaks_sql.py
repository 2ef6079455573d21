"""DuckDB reference queries for the outbreak analyses, computed over the full training table."""

from epitherm.plans.grid_sql import DOMAIN_YEARLY_FEATURES
from epitherm.plans.places_sql import PLACE_REFERENCE, PLACES_WITH_COVERAGE
from epitherm.plans.training_table_sql import LABELLED_REPORTS, TRAINING_TABLE

_KEYS = "dim_time AS year, dim_geo_code_m49 AS m49"
_REPORTS = f"(SELECT *, {_KEYS} FROM ({LABELLED_REPORTS}))"
_TRAINING = f"(SELECT *, {_KEYS} FROM ({TRAINING_TABLE}))"
_OUTBREAKS = "count(*) FILTER (outbreak = 1) AS outbreak_count"

YEARLY_OUTBREAKS = f"""
SELECT year, count(*) AS report_count, {_OUTBREAKS}, avg(outbreak) AS outbreak_share,
       avg(rate_per_1000_nl) AS mean_rate, climate_t2m_domain_mean_c
FROM {_REPORTS} LEFT JOIN ({DOMAIN_YEARLY_FEATURES}) USING (year) GROUP BY ALL"""

PLACE_YEAR_SUMMARY = f"""
SELECT year, m49, name, count(*) AS report_count, {_OUTBREAKS}, median(rate_per_1000_nl) AS median_rate,
       max(rate_per_1000_nl) AS max_rate, climate_t2m_local_mean_c
FROM {_TRAINING} LEFT JOIN ({PLACE_REFERENCE}) USING (m49) GROUP BY ALL"""

TOP_OUTBREAK_PLACES = f"""
WITH counts AS (SELECT year, m49, count(*) AS report_count, {_OUTBREAKS} FROM {_REPORTS} GROUP BY ALL)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY outbreak_count DESC, m49) AS INTEGER) AS place_rank,
       m49, name, report_count, outbreak_count
FROM counts LEFT JOIN ({PLACE_REFERENCE}) USING (m49)
WHERE year IS NOT NULL AND m49 IS NOT NULL AND outbreak_count > 0 QUALIFY place_rank <= 10"""

CLIMATE_COVERAGE = f"""
WITH judged AS (
    SELECT t.m49, year,
           CASE WHEN year IS NULL OR t.m49 IS NULL THEN 'no_key'
                WHEN p.m49 IS NULL THEN 'unknown_place'
                WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
                WHEN NOT inside_grid THEN 'outside_grid'
                WHEN year NOT IN (SELECT year(valid_time) FROM climate_grid) THEN 'year_not_in_grid'
                WHEN climate_t2m_local_mean_c IS NULL THEN 'no_reading'
                ELSE 'covered' END AS reason
    FROM {_TRAINING} t LEFT JOIN ({PLACES_WITH_COVERAGE}) p ON t.m49 = p.m49)
SELECT m49, reason, count(*) AS report_count, count(DISTINCT year) AS year_count FROM judged GROUP BY ALL"""

TEMPERATURE_BANDS = f"""
SELECT CAST(floor(climate_t2m_local_mean_c) AS INTEGER) AS band_c, count(*) AS report_count,
       count(DISTINCT m49) AS place_count, {_OUTBREAKS}, avg(outbreak) AS outbreak_share,
       avg(rate_per_1000_nl) AS mean_rate
FROM {_TRAINING} GROUP BY 1"""

PLACE_TEMPERATURE_CORRELATION = f"""
WITH years AS (
    SELECT m49, year, avg(rate_per_1000_nl) AS rate, climate_t2m_local_mean_c AS temperature FROM {_TRAINING}
    WHERE rate_per_1000_nl IS NOT NULL AND climate_t2m_local_mean_c IS NOT NULL GROUP BY ALL)
SELECT m49, count(year) AS year_count,
       CASE WHEN stddev_pop(rate) > 1e-10 AND stddev_pop(temperature) > 1e-10 THEN corr(rate, temperature) END AS r
FROM (SELECT DISTINCT m49 FROM {_REPORTS} WHERE m49 IS NOT NULL) LEFT JOIN years USING (m49) GROUP BY m49"""
