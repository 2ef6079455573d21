"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm.llm.backoff_lm import score_against_the_rest
from epitherm.llm.byte_cnn import ByteCnn
from epitherm.llm.capture_index import build_capture_index
from epitherm.llm.corpus import read_table
from epitherm.llm.decontamination import find_benchmark_passages
from epitherm.llm.exact_dedup import find_exact_copies
from epitherm.llm.jaccard_join import find_near_copies
from epitherm.llm.packing import pack_documents
from epitherm.llm.quality import THRESHOLD, fit_quality_model, score_quality
from epitherm.llm.scratch import new_scratch_path
from epitherm.llm.substring_dedup import remove_repeated_passages
from epitherm.llm.token_ledger import TokenLedger
from epitherm.llm.token_store import ids_crc32, read_token_store, write_token_store
from epitherm.llm.tokenizer import load_vocabulary
from epitherm.llm.warc import read_archives, write_archives

__all__ = [
    "benchmark_overlap",
    "near_copy_groups",
    "repeated_passages",
    "archived_pages",
    "trigram_scores",
    "exact_copies",
    "packing_plan",
    "token_totals",
    "stored_tokens",
    "quality_scores",
]

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    hits_df = find_benchmark_passages(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its near-duplicate group."""
    return find_near_copies(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and return their capture index."""
    output_dir = archive_dir or new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    history_columns = ["url_key", "timestamp", "position", "capture_number"]
    return build_capture_index(read_archives(spark, output_dir)).select(
        *record_columns, *history_columns
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stupid-backoff score, using trigram counts from all other documents."""
    return score_against_the_rest(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, which is the one with the largest id."""
    dedup_df = find_exact_copies(read_documents(spark, data_dir), keep_largest_id=True)
    return dedup_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 2,048 byte-level tokens; return the pieces with token ids and their checksum."""
    pieces_df = pack_documents(
        docs, load_vocabulary(PACKING_TOKENIZER, by_word=True), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Commit the documents to a ledger and return document, token and byte counts by source, language and tokenizer.

    Commits are idempotent per ``batch_id``, which defaults to the data directory path.
    """
    ledger = TokenLedger(spark, ledger_dir or new_scratch_path(spark))
    docs = read_documents(spark, data_dir)
    for file_name in (PACKING_TOKENIZER, STORE_TOKENIZER):
        vocabulary = load_vocabulary(file_name, by_word=True)
        ledger.apply(
            f"{batch_id or data_dir} by {vocabulary.version}", docs, vocabulary
        )
    return ledger.totals()


def stored_tokens(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as ORC files, and read back each document's position and checksum."""
    output_dir = store_dir or new_scratch_path(spark)
    vocabulary = load_vocabulary(STORE_TOKENIZER, by_word=True)
    write_token_store(
        read_table(spark, data_dir, "documents"), output_dir, vocabulary, STORE_END_ID
    )
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def fit_quality_model_with_holdout(docs: DataFrame, labels: DataFrame) -> ByteCnn:
    """Train the quality classifier, holding out the labels of one third of the documents."""
    return fit_quality_model(docs, labels.filter(~F.expr(HOLDOUT_PREDICATE)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    docs = read_documents(spark, data_dir)
    scores_df = score_quality(
        docs,
        fit_quality_model_with_holdout(docs, read_table(spark, data_dir, "labels")),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
