"""DuckDB SQL reference queries for the update jobs."""

from epitherm.plans.climate_sql import CLIMATE_FEATURES
from epitherm.plans.training_table_sql import CLEAN_CORRECTIONS, CLEAN_REPORTS, OUTBREAK
from epitherm.sources.schemas import REPORTS

LATEST_DELIVERIES = """
SELECT valid_time, latitude, longitude, nullif(t2m, 'NaN') AS t2m, delivery_id FROM grid_deliveries
WHERE valid_time IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
QUALIFY row_number() OVER (
    PARTITION BY valid_time, latitude, longitude ORDER BY issued_at DESC, delivery_id DESC) = 1"""

UPDATED_GRID = f"""
SELECT valid_time, latitude, longitude,
       CASE WHEN delivery_id IS NULL THEN nullif(g.t2m, 'NaN') ELSE d.t2m END AS t2m, delivery_id
FROM climate_grid g FULL JOIN ({LATEST_DELIVERIES}) d USING (valid_time, latitude, longitude)"""

CORRECTED_REPORTS = f"""
WITH winners AS (
    SELECT * FROM ({CLEAN_REPORTS} UNION ALL BY NAME {CLEAN_CORRECTIONS})
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1)
SELECT {", ".join(REPORTS.schema.names)}, {OUTBREAK} AS outbreak, correction_id
FROM winners WHERE withdrawn IS NOT TRUE"""

REFRESHED_CLIMATE_FEATURES = f"""
WITH updated_grid AS MATERIALIZED ({UPDATED_GRID})
SELECT *, coalesce(year IN (SELECT year(valid_time) FROM ({LATEST_DELIVERIES})), false) AS year_delivered
FROM ({CLIMATE_FEATURES.replace("climate_grid", "updated_grid")})"""
