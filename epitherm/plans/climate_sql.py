"""DuckDB SQL equivalent of the feature extraction job."""

from epitherm.plans.grid_sql import DOMAIN_YEARLY_FEATURES
from epitherm.plans.places_sql import LOCAL_YEARLY_TEMPERATURE

CLIMATE_FEATURES = f"""
SELECT * FROM (SELECT DISTINCT dim_time AS year, dim_geo_code_m49 AS m49 FROM incidence_reports)
LEFT JOIN ({DOMAIN_YEARLY_FEATURES}) USING (year)
LEFT JOIN ({LOCAL_YEARLY_TEMPERATURE}) USING (year, m49)"""
