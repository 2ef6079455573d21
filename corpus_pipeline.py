"""Turn raw documents into packed training sequences: filter by quality, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from epitherm.llm.corpus import read_table
from epitherm.llm.decontamination import drop_contaminated
from epitherm.llm.exact_dedup import drop_exact_duplicates
from epitherm.llm.jaccard_join import drop_near_copies
from epitherm.llm.quality import drop_low_quality
from epitherm.llm.queries import (
    build_packed_pieces,
    fit_quality_model_with_holdout,
    read_documents,
)
from epitherm.llm.scratch import stored, tidies_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels table in ``sf_dir``."""
    return drop_low_quality(
        docs, fit_quality_model_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep_largest_id=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into segments of training sequences."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


@tidies_up
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
