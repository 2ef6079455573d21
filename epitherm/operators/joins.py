"""Skew-tolerant joins between a large table and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables have only a few numeric columns, so this many rows stay well below 100 MB.
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000


def can_broadcast(row_count: int) -> bool:
    """Return whether a table of keys and a few numeric columns is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def distinct_join_keys(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Return distinct keys for a semi or anti join, with a broadcast or sort-merge hint based on ``row_count``."""
    return (
        df.select(*keys)
        .distinct()
        .hint("broadcast" if can_broadcast(row_count) else "merge")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    how: str = "left",
) -> DataFrame:
    """Add the lookup's columns to ``facts`` with a null-safe join.

    ``lookup_row_count`` determines the strategy. A small lookup is broadcast to avoid shuffling
    the fact table; a larger one uses ``salted_join``.
    """
    if can_broadcast(lookup_row_count):
        return null_safe_join(facts, F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on identically named keys, treating nulls as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their fact rows across several tasks.

    The salt is a hash of the whole fact row, so it is deterministic across task retries. Only the
    lookup rows of hot keys are replicated, once per salt. The hot key list is broadcast and
    therefore capped: a key beyond the cap accounts for less than 1 / ``MAX_HOT_KEYS`` of the fact
    rows and is joined unsalted.
    """
    hot_keys = F.broadcast(
        facts.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = null_safe_join(facts, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64("*"), num_salts)
    )
    replicated = null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")
