"""DuckDB reference queries for the grid jobs."""

READINGS = """
SELECT valid_time, CAST(year(valid_time) AS INTEGER) AS year, latitude, longitude,
       CAST(nullif(t2m, 'NaN') AS DOUBLE) AS t2m_k, t2m_k - 273.15e0 AS t2m_c
FROM climate_grid"""

DOMAIN_MONTHLY_SERIES = f"""
SELECT valid_time, avg(t2m_k) AS t2m_k, avg(t2m_k) - 273.15e0 AS t2m_c FROM ({READINGS}) GROUP BY valid_time"""

DOMAIN_YEARLY_FEATURES = f"""
SELECT CAST(year(valid_time) AS INTEGER) AS year,
       avg(t2m_c) AS climate_t2m_domain_mean_c, stddev_samp(t2m_c) AS climate_t2m_domain_std_monthly_c,
       min(t2m_c) AS climate_t2m_domain_min_monthly_c, max(t2m_c) AS climate_t2m_domain_max_monthly_c
FROM ({DOMAIN_MONTHLY_SERIES}) GROUP BY 1"""

CELL_MEANS_WITH_COUNTS = f"""
SELECT year, latitude, longitude, count(*) AS reading_count, avg(t2m_k) - 273.15e0 AS t2m_c
FROM ({READINGS}) WHERE t2m_k IS NOT NULL GROUP BY ALL"""

GRIDDED_YEARLY_MEANS = (
    f"SELECT * EXCLUDE (reading_count) FROM ({CELL_MEANS_WITH_COUNTS})"
)

GRID_EXTENT = """
SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
       min(valid_time) AS first_time, max(valid_time) AS last_time, count(DISTINCT latitude) AS latitude_count,
       count(DISTINCT longitude) AS longitude_count, count(DISTINCT valid_time) AS time_count
FROM climate_grid"""

GRID_COMPLETENESS = f"""
WITH readings AS ({READINGS}),
reporting AS (SELECT DISTINCT latitude, longitude FROM readings WHERE t2m_k IS NOT NULL),
times AS (SELECT valid_time, count(t2m_k) AS reading_count FROM readings GROUP BY valid_time)
SELECT valid_time, (SELECT latitude_count * longitude_count FROM ({GRID_EXTENT})) AS expected_cells, reading_count,
       reading_count / (SELECT latitude_count * longitude_count FROM ({GRID_EXTENT})) AS reading_share,
       (SELECT count(*) FROM reporting) - reading_count AS gap_count
FROM times"""

CELL_TEMPERATURE_ANOMALIES = f"""
WITH readings AS (SELECT *, month(valid_time) AS month FROM ({READINGS}) WHERE t2m_c IS NOT NULL),
normals AS (SELECT latitude, longitude, month, avg(t2m_c) AS normal_c FROM readings GROUP BY ALL)
SELECT valid_time, latitude, longitude, normal_c, t2m_c - normal_c AS anomaly_c
FROM readings JOIN normals USING (latitude, longitude, month)"""

CELL_WARMING_TREND = f"""
WITH complete AS (
    SELECT latitude, longitude, year, avg(t2m_c) AS year_c FROM ({READINGS}) WHERE t2m_c IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT month(valid_time)) = 12)
SELECT latitude, longitude, count(year) AS year_count, avg(year_c) AS mean_c,
       CASE WHEN count(year) > 1 THEN 10 * regr_slope(year_c, year) END AS trend_c_per_decade
FROM (SELECT DISTINCT latitude, longitude FROM climate_grid) LEFT JOIN complete USING (latitude, longitude)
GROUP BY latitude, longitude"""

ARCHIVE_READINGS = """
WITH strips AS (SELECT *, unnest(generate_series(1, len(latitudes))) AS i FROM grid_archive),
cells AS (SELECT tile_id, valid_time, latitudes[i] AS latitude, longitudes, t2m[i] AS strip,
                 unnest(generate_series(1, len(longitudes))) AS j FROM strips)
SELECT tile_id, valid_time, latitude, longitudes[j] AS longitude, nullif(strip[j], 'NaN') AS t2m FROM cells"""

BACKFILLED_CELL_MEANS = f"""
WITH kept AS (
    SELECT * FROM (SELECT * FROM ({ARCHIVE_READINGS})
                   UNION ALL SELECT NULL, valid_time, latitude, longitude, nullif(t2m, 'NaN') FROM climate_grid)
    QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude ORDER BY tile_id DESC NULLS FIRST) = 1)
SELECT CAST(year(valid_time) AS INTEGER) AS year, latitude, longitude, count(*) AS reading_count,
       count(tile_id) AS archive_count, avg(CAST(t2m AS DOUBLE)) - 273.15e0 AS t2m_c
FROM kept WHERE t2m IS NOT NULL GROUP BY ALL"""
