"""Core domain definitions: Celsius conversion and the outbreak label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitherm.columns import RATE

ZERO_CELSIUS_IN_KELVIN = 273.15

# Cases per 1,000 people at risk above which a report counts as an outbreak.
OUTBREAK_THRESHOLD = 50.0


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to Celsius, using double precision even for single-precision readings."""
    return kelvin.cast("double") - ZERO_CELSIUS_IN_KELVIN


def outbreak_label(threshold: float = OUTBREAK_THRESHOLD) -> Column:
    """Return 1 where the rate is strictly above ``threshold`` and 0 otherwise, including for null and NaN."""
    rate = F.col(RATE)
    return F.when((rate > threshold) & ~F.isnan(rate), 1).otherwise(0)
