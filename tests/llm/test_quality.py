"""Test the quality classifier's gradients, held-out accuracy and full-text coverage."""

import numpy as np
import pyarrow as pa
import pytest

from epitherm.llm.arrays import texts_of
from epitherm.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteCnn,
    Chunks,
    init_network,
)
from epitherm.llm.quality import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    prose,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_text_chunk(texts: list[str]):
    return texts_of(pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts}))


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by inserting symbols, uppercasing it or repeating a single word."""
    text = prose(seed, words)
    return [text.replace(" ", "$$$ "), text.upper(), f"{text.split()[0]} " * words][
        seed % 3
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(*(weights.astype(float) for weights in init_network(rng)))
    texts = make_text_chunk([prose(1, 99)[:300], junk(3, 99)[:300]])
    labels = np.array([1.0, 0.0])
    gradients = network.gradients(Chunks(texts).symbols(slice(None)), labels)

    def compute_loss(name: str, step: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + step})
        return -np.log(abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, gradient in gradients._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("size", [0, 5, 256, 257, 496, 497, 5_000])
def test_chunks_cover_every_filter_position(size):
    chunks = Chunks(make_text_chunk(["x" * size]))
    covered = {
        start + offset
        for start in chunks.starts
        for offset in range(CHUNK_BYTES - FILTER_BYTES + 1)
    }
    assert covered == set(range(max(size, CHUNK_BYTES) - FILTER_BYTES + 1))


def test_classifies_held_out_documents_using_full_text(spark, tmp_path):
    rows = [(n, (junk if n % 4 == 0 else prose)(n, 60)) for n in range(900)]
    mixed_quality_rows = [
        (1_000, f"{prose(1, 200)} {junk(3, 5_000)}"),
        (1_001, f"{junk(3, 200)} {prose(1, 5_000)}"),
    ]
    docs = make_documents_df(spark, [*rows, *mixed_quality_rows, *EDGE_CASE_ROWS])
    labels = [
        *((n, int(n % 4 != 0)) for n in range(700)),
        (0, 0),
        (0, 1),
        (5, None),
        (None, 1),
        (10**9, 0),
        (6, 7),
    ]
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        examples_per_label=300,
        steps=250,
    )
    save_quality_model(spark, model, str(tmp_path / "model.json"))

    scores = dict(
        collect_sorted_rows(
            score_quality(docs, load_quality_model(spark, str(tmp_path / "model.json")))
        )
    )
    assert list(scores) == list(
        texts_by_id([*rows, *mixed_quality_rows, *EDGE_CASE_ROWS])
    ) and all(0 <= p <= 1 for p in scores.values())
    assert (
        np.mean([(scores[n] >= 0.5) == (n % 4 != 0) for n in range(700, 900)]) >= 0.97
    )
    assert scores[1_000] < 0.5 < scores[1_001]
    assert (
        scores[-7]
        == scores[-8]
        == pytest.approx(model.probabilities(make_text_chunk([""]))[0])
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, [(1, "one"), (2, "two")])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.probabilities(make_text_chunk(["one", "$$$"])) == pytest.approx(
        [score, score]
    )


def test_oversized_texts_do_not_exhaust_sample_budget(spark):
    small_rows = [(0, junk(0, 40)), (1, prose(1, 40))]
    oversized_rows = [(n, prose(n, 400)) for n in range(2, 40)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    model = fit_quality_model(
        make_documents_df(spark, [*small_rows, *oversized_rows]),
        labels,
        bytes_per_label=1_000,
        steps=50,
    )
    junk_score, prose_score = model.probabilities(
        make_text_chunk([text for _, text in small_rows])
    )
    assert junk_score < 0.1 and prose_score > 0.9
