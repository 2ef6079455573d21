"""Document quality scoring with a byte-level convolutional network trained on labelled documents."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm import storage
from epitherm.errors import require_columns
from epitherm.functions.values import create_local_df
from epitherm.llm.arrays import TextChunk, to_byte_buffer, iter_text_chunks
from epitherm.llm.byte_cnn import ByteCnn, train_network
from epitherm.llm.corpus import deduplicate_by_key, prepare_corpus, anti_join_docs
from epitherm.llm.scratch import stored

THRESHOLD = 0.5
EXAMPLES_PER_LABEL = 3_000
BYTES_PER_LABEL = 32 << 20
TRAINING_STEPS = 600


def _take_within_budget(
    candidates: Iterable[tuple], bytes_per_label: int
) -> Iterator[tuple[int, int]]:
    """Yield the id and label of each candidate, in sampling order, that fits its label's remaining byte budget."""
    used_bytes = Counter()
    for _, doc_id, label, n_bytes in sorted(candidates):
        if used_bytes[label] + n_bytes <= bytes_per_label:
            used_bytes[label] += n_bytes
            yield doc_id, label


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    examples_per_label: int = EXAMPLES_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteCnn:
    """Train the model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    For each label, whole texts are sampled in id hash order, up to ``examples_per_label`` texts and
    ``bytes_per_label`` bytes in total. Sizes are checked before any text is collected, and a text
    that exceeds the remaining budget is skipped. The text is the only feature.
    Null and other labels are ignored, and a document with both labels counts as 0. Unless both
    classes are present, every text gets the same score, which is 0.5 when there are no labels.
    """
    require_columns(labels.columns, ["doc_id", label_column], "the labels")
    corpus = prepare_corpus(docs)
    labels_df = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    labels_df = stored(
        labels_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(corpus, "doc_id", "left_semi")
    )
    label_counts = dict(labels_df.groupBy("label").count().collect())

    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    negative_df, positive_df = (
        labels_df.filter(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(examples_per_label)
        for label in (0, 1)
    )
    candidates_df = corpus.join(
        F.broadcast(negative_df.union(positive_df)), "doc_id"
    ).select(*sort_keys, "label", F.octet_length("text"))
    selected_df = create_local_df(
        docs.sparkSession,
        _take_within_budget(candidates_df.collect(), bytes_per_label),
        "doc_id long, label int",
    )
    sample = corpus.join(F.broadcast(selected_df), "doc_id").toArrow().sort_by("doc_id")

    examples = TextChunk(
        sample["doc_id"].to_numpy(), *to_byte_buffer(sample["text"].combine_chunks())
    )
    prior_log_odds = math.log(
        (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    )
    return train_network(
        examples, sample["label"].to_numpy(), prior_log_odds, steps, seed
    )


def save_quality_model(spark: SparkSession, model: ByteCnn, path: str) -> None:
    """Write the model weights to a single JSON file."""
    storage.write_json(
        spark,
        path,
        {name: weights.tolist() for name, weights in model._asdict().items()},
    )


def load_quality_model(spark: SparkSession, path: str) -> ByteCnn:
    """Load a model written by ``save_quality_model``."""
    return ByteCnn(
        **{
            name: np.float32(weights)
            for name, weights in storage.read_json(spark, path).items()
        }
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ByteCnn
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch(
            {"doc_id": chunk.ids, "score": model.probabilities(chunk)}
        )


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, the probability of label 1 given its full text.

    A null or empty text is scored as one chunk of padding; other irregular rows are handled as
    described in the package documentation. The texts are not shuffled.
    """
    return prepare_corpus(docs).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``."""
    return anti_join_docs(
        deduplicate_by_key(docs),
        stored(score_quality(docs, model).filter(F.col("score") < threshold)),
    )
