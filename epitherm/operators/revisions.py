"""Deduplication and upserts for feeds with revised, duplicate and late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.columns import CELL_KEYS
from epitherm.operators.joins import distinct_join_keys

READING_KEY = ("valid_time", *CELL_KEYS)
DELIVERY_VERSION = ("issued_at", "delivery_id")
CORRECTION_VERSION = ("issued_at", "correction_id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the record with the highest version for each key.

    This uses an aggregate rather than a window, so a frequently revised key is reduced to
    one row per task before the shuffle.
    """
    payload = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*version_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*")


def upsert_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    change_count: int,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return ``target_df`` with ``changes_df`` upserted, keeping the highest version per key.

    Most rows are unversioned originals that any change supersedes, so an anti join handles them.
    Only previously changed rows are deduplicated against the new changes. Small change sets are
    broadcast. Large ones need a shuffle, which has no skew because keys are unique on both sides.
    """
    version_id = F.col(version_cols[-1])
    changed_keys_df = distinct_join_keys(changes_df, keys, change_count)
    unchanged_df = target_df.filter(version_id.isNull()).join(
        changed_keys_df, list(keys), "left_anti"
    )
    versioned_df = target_df.filter(version_id.isNotNull()).unionByName(changes_df)
    return unchanged_df.unionByName(
        get_latest_records(versioned_df, keys, version_cols)
    )


def is_usable_delivery() -> Column:
    """Return whether a delivery's time and cell keys are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in READING_KEY))


def filter_usable_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep deliveries with non-null time and cell keys, and add a ``year`` column."""
    return deliveries_df.filter(is_usable_delivery()).withColumn(
        "year", F.year("valid_time")
    )
