"""Column names shared across jobs."""

RECORD_ID = "record_id"
REQUEST_ID = "request_id"
REPORT_YEAR = "dim_time"
REPORT_PLACE = "dim_geo_code_m49"
RATE = "rate_per_1000_nl"
REGION = "region"

MEASURE_COLUMNS = (
    "rainfall_mm",
    "temperature_c",
    "humidity_pct",
    "population_density",
    "altitude_m",
    "cases_last_month",
)
REPORT_NUMERIC_COLUMNS = (REPORT_YEAR, REPORT_PLACE, *MEASURE_COLUMNS)

CELL_KEYS = ("latitude", "longitude")
YEAR_PLACE_KEYS = ("year", "m49")

DOMAIN_MEAN = "climate_t2m_domain_mean_c"
DOMAIN_STD = "climate_t2m_domain_std_monthly_c"
DOMAIN_MIN = "climate_t2m_domain_min_monthly_c"
DOMAIN_MAX = "climate_t2m_domain_max_monthly_c"
LOCAL_MEAN = "climate_t2m_local_mean_c"
DOMAIN_COLUMNS = (DOMAIN_MEAN, DOMAIN_STD, DOMAIN_MIN, DOMAIN_MAX)
CLIMATE_COLUMNS = (*DOMAIN_COLUMNS, LOCAL_MEAN)

LABEL = "outbreak"
SPLIT = "split"
PREDICTION = "prediction_outbreak"
PROBABILITY = "p_outbreak"
