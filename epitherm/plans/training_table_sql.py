"""DuckDB SQL reference queries for the training table."""

from epitherm.columns import CLIMATE_COLUMNS, MEASURE_COLUMNS, RATE
from epitherm.plans.climate_sql import CLIMATE_FEATURES

_REPORT_DOUBLE_COLUMNS = (RATE, *MEASURE_COLUMNS[:-1])


def _nan_to_null_sql(table: str, columns: tuple[str, ...]) -> str:
    replacements = ", ".join(f"nullif({name}, 'NaN') AS {name}" for name in columns)
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


CLEAN_REPORTS = _nan_to_null_sql("incidence_reports", _REPORT_DOUBLE_COLUMNS)
CLEAN_CORRECTIONS = _nan_to_null_sql("incidence_corrections", _REPORT_DOUBLE_COLUMNS)
CLEAN_REQUESTS = _nan_to_null_sql(
    "scoring_requests", (*_REPORT_DOUBLE_COLUMNS, *CLIMATE_COLUMNS)
)
DISTINCT_REQUESTS = f"SELECT DISTINCT ON (request_id) * FROM ({CLEAN_REQUESTS})"

OUTBREAK = "CASE WHEN rate_per_1000_nl > 50 THEN 1 ELSE 0 END"

LABELLED_REPORTS = f"SELECT *, {OUTBREAK} AS outbreak FROM ({CLEAN_REPORTS})"

REPORTS_WITH_CLIMATE = f"""
SELECT r.*, f.* EXCLUDE (year, m49) FROM ({CLEAN_REPORTS}) r
LEFT JOIN ({CLIMATE_FEATURES}) f ON dim_time IS NOT DISTINCT FROM year AND dim_geo_code_m49 IS NOT DISTINCT FROM m49"""

TRAINING_TABLE = f"SELECT *, {OUTBREAK} AS outbreak FROM ({REPORTS_WITH_CLIMATE})"

FIRST_REPORTS = f"SELECT * FROM ({REPORTS_WITH_CLIMATE}) ORDER BY record_id LIMIT 5"
