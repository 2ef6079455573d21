"""DuckDB SQL for the expected output of each streaming job after all input files are processed."""

from epitherm.columns import MEASURE_COLUMNS
from epitherm.plans.grid_sql import CELL_MEANS_WITH_COUNTS
from epitherm.plans.training_table_sql import DISTINCT_REQUESTS, TRAINING_TABLE
from epitherm.plans.updates_sql import CORRECTED_REPORTS, LATEST_DELIVERIES

LIVE_CELL_MEANS = CELL_MEANS_WITH_COUNTS

DELIVERED_MONTHLY_SERIES = f"""
SELECT valid_time, count(*) AS cell_count, count(t2m) AS reading_count, avg(CAST(t2m AS DOUBLE)) AS t2m_k,
       t2m_k - 273.15e0 AS t2m_c
FROM ({LATEST_DELIVERIES}) GROUP BY valid_time"""

LABELLED_REPORTS_WITH_CLIMATE = (
    f"SELECT * EXCLUDE ({', '.join(MEASURE_COLUMNS)}, region) FROM ({TRAINING_TABLE})"
)

CORRECTED_OUTBREAK_COUNTS = f"""
SELECT dim_time AS year, dim_geo_code_m49 AS m49, count(*) AS report_count,
       count(*) FILTER (outbreak = 1) AS outbreak_count
FROM ({CORRECTED_REPORTS}) GROUP BY ALL"""

DAILY_REQUEST_COUNTS = f"""
SELECT CAST(requested_at AS DATE) AS request_day, count(*) AS request_count,
       count(*) FILTER (field_alert) AS alert_count,
       count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in MEASURE_COLUMNS)}) AS incomplete_count,
       count(region) FILTER (region NOT IN (SELECT region FROM incidence_reports WHERE region IS NOT NULL))
           AS unknown_region_count
FROM ({DISTINCT_REQUESTS}) WHERE requested_at IS NOT NULL GROUP BY 1"""
