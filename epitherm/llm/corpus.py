"""Helpers for reading document tables, handling nulls and duplicate keys, and filtering by document id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import MissingInputError, require_columns
from epitherm.operators.joins import can_broadcast
from epitherm.sources.inputs import scan_uses_all_cores, repartition_across_cores


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning by ``spread_by`` (if given) when the scan would not use all cores."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not storage.exists(spark, path):
        raise MissingInputError(f"Input table {name} not found at {path}")
    df = spark.read.parquet(path)
    return (
        df
        if spread_by is None or scan_uses_all_cores(df, path)
        else repartition_across_cores(df, spread_by)
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` per non-null ``key``, breaking ties by the greatest row JSON.

    Duplicate keys are rare, so check for them first by shuffling only the key column.
    """
    require_columns(df.columns, [key, content_col], "the input")
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    row = F.struct("*")
    return (
        valid_df.groupBy(key)
        .agg(F.max_by(row, F.struct(content_col, F.to_json(row))).alias("row"))
        .select("row.*")
    )


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Return one row per document, with a non-null ``doc_id`` and non-null ``text`` as UTF-8 bytes."""
    return deduplicate_by_key(docs).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "coalesce(CAST(text AS BINARY), X'') AS text",
    )


def total_bytes(corpus: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, otherwise a sort-merge join.

    ``df`` should be a materialized table of a few numeric columns that will be joined to the documents.
    """
    return df.hint("broadcast" if can_broadcast(df.count()) else "merge")


def semi_join_docs(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``doc_id`` is in the materialized table ``ids_to_keep``."""
    return docs.join(
        broadcast_if_small(ids_to_keep.select("doc_id")), "doc_id", "left_semi"
    )


def anti_join_docs(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in the materialized table ``ids_to_drop``, preserving the schema."""
    ids = broadcast_if_small(ids_to_drop.select("doc_id")).alias("dropped")
    return docs.alias("docs").join(
        ids, F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti"
    )
