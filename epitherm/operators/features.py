"""Build climate features by year and place, and join them to incidence reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.columns import CLIMATE_COLUMNS, REPORT_PLACE, REPORT_YEAR, YEAR_PLACE_KEYS
from epitherm.errors import UnusableDataError
from epitherm.operators.grid import compute_monthly_series, compute_yearly_features
from epitherm.operators.joins import lookup_join
from epitherm.operators.nearest import GridAxes
from epitherm.operators.places import compute_local_yearly_means

_REPORT_KEY_MAPPING = {"year": REPORT_YEAR, "m49": REPORT_PLACE}


def year_place_columns() -> list[Column]:
    """Return the report year and place columns, aliased to the names used in feature and summary tables."""
    return [
        F.col(report_name).alias(name)
        for name, report_name in _REPORT_KEY_MAPPING.items()
    ]


@dataclass(frozen=True)
class Climate:
    """Climate features aggregated from the grid by year (``domain``) and by year and place (``local``).

    Both tables are safe to broadcast: per calendar year, ``domain`` has one row and ``local`` at
    most 1,000, regardless of the grid resolution or the number of reports.
    """

    domain: DataFrame
    local: DataFrame

    @classmethod
    def of_grid(cls, grid: DataFrame, places: DataFrame, axes: GridAxes) -> "Climate":
        """Derive both tables from the grid."""
        return cls(
            compute_yearly_features(compute_monthly_series(grid)),
            compute_local_yearly_means(grid, places, axes),
        )

    def attach(self, reports: DataFrame) -> DataFrame:
        """Append the five climate columns to batch or streaming reports without shuffling them."""
        domain = self.domain.withColumnRenamed("year", "_year")
        local = self.local.withColumnsRenamed({"year": "_local_year", "m49": "_m49"})
        return (
            reports.join(F.broadcast(domain), F.expr(f"{REPORT_YEAR} = _year"), "left")
            .join(
                F.broadcast(local),
                F.expr(f"{REPORT_YEAR} = _local_year AND {REPORT_PLACE} = _m49"),
                "left",
            )
            .drop("_year", "_local_year", "_m49")
        )

    def feature_table(self, reports: DataFrame) -> DataFrame:
        """Return one row of climate features per reported year and place, including null keys."""
        keys = reports.select(REPORT_YEAR, REPORT_PLACE).distinct()
        return self.attach(keys).select(*year_place_columns(), *CLIMATE_COLUMNS)


def join_features(reports: DataFrame, features: DataFrame) -> DataFrame:
    """Append a stored feature table's columns to the reports with a null-safe join.

    Duplicate keys would multiply reports, so they raise ``UnusableDataError``. The same check
    yields the row count that determines whether the table is broadcast.
    """
    rows_per_key = features.groupBy(*YEAR_PLACE_KEYS).count()
    key_count, duplicate_key_count = rows_per_key.selectExpr(
        "count(*)", "count_if(count > 1)"
    ).first()
    if duplicate_key_count:
        example = (
            rows_per_key.filter("count > 1").select(*YEAR_PLACE_KEYS).first().asDict()
        )
        raise UnusableDataError(
            f"The climate feature table holds a key more than once, for example {example}"
        )
    lookup = features.withColumnsRenamed(_REPORT_KEY_MAPPING)
    return lookup_join(reports, lookup, [REPORT_YEAR, REPORT_PLACE], key_count)
