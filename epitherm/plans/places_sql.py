"""DuckDB reference queries for the place jobs."""

from epitherm.plans.grid_sql import READINGS

PLACE_REFERENCE = """
SELECT TRY_CAST(country_code AS BIGINT) AS m49, nullif(latitude, 'NaN') AS lat, nullif(longitude, 'NaN') AS lon, name
FROM iso_codes i JOIN country_centroids c ON alpha_2 IS NOT DISTINCT FROM iso
WHERE regexp_full_match(country_code, '[0-9]{1,3}')
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(country_code AS BIGINT) ORDER BY i.line_no, c.line_no) = 1"""

_INSIDE_GRID = """coalesce(
    lat BETWEEN (SELECT min(latitude) FROM climate_grid) AND (SELECT max(latitude) FROM climate_grid)
    AND lon BETWEEN (SELECT min(longitude) FROM climate_grid) AND (SELECT max(longitude) FROM climate_grid), false)"""

_IS_REPORTED = "m49 IN (SELECT dim_geo_code_m49 FROM incidence_reports)"


def _with_nearest_cell(points_query: str) -> str:
    return f"""
SELECT p.*,
       (SELECT latitude FROM (SELECT DISTINCT latitude FROM climate_grid) WHERE p.inside_grid
        ORDER BY abs(latitude - p.lat), latitude DESC LIMIT 1) AS latitude,
       (SELECT longitude FROM (SELECT DISTINCT longitude FROM climate_grid) WHERE p.inside_grid
        ORDER BY abs(longitude - p.lon), longitude DESC LIMIT 1) AS longitude
FROM (SELECT *, {_INSIDE_GRID} AS inside_grid FROM ({points_query})) p"""


_DISTRICT_CELLS = _with_nearest_cell("SELECT * FROM district_centroids")
_PLACE_READINGS = f"({_with_nearest_cell(PLACE_REFERENCE)}) JOIN ({READINGS}) USING (latitude, longitude)"

PLACES_WITH_COVERAGE = (
    f"SELECT *, {_INSIDE_GRID} AS inside_grid FROM ({PLACE_REFERENCE})"
)

REPORTED_PLACES = f"{PLACES_WITH_COVERAGE} WHERE {_IS_REPORTED}"

LOCAL_MONTHLY_SERIES = (
    f"SELECT m49, valid_time, latitude, longitude, t2m_c FROM {_PLACE_READINGS}"
)

LOCAL_YEARLY_TEMPERATURE = f"""
SELECT year, m49, avg(t2m_k) - 273.15e0 AS climate_t2m_local_mean_c
FROM {_PLACE_READINGS} WHERE {_IS_REPORTED} GROUP BY year, m49"""

DISTRICT_NEAREST_CELL = (
    f"SELECT district_id, inside_grid, latitude, longitude FROM ({_DISTRICT_CELLS})"
)

DISTRICT_YEARLY_FEATURES = f"""
SELECT district_id, year, m49, count(t2m_c) AS reading_count, avg(t2m_c) AS mean_c, stddev_samp(t2m_c) AS std_c,
       min(t2m_c) AS min_c, max(t2m_c) AS max_c
FROM ({_DISTRICT_CELLS}) JOIN ({READINGS}) USING (latitude, longitude) GROUP BY ALL"""
