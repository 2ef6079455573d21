"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The document's logit is the
mean of its chunk logits.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from epitherm.llm.arrays import (
    TextChunk,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 6
FILTERS = 32
EMBEDDING = 8
HIDDEN = 32
PADDING_SYMBOL = 256

CHUNKS_PER_PASS = 16
DOCUMENTS_PER_STEP = 40
CHUNKS_PER_DOCUMENT = 3
LEARNING_RATE = 0.02


class Chunks:
    """Overlapping chunks of a batch of texts. Each text's last chunk is aligned to its end; short texts are padded."""

    def __init__(self, texts: TextChunk):
        sizes = np.diff(texts.offsets)
        max_starts = np.maximum(sizes - CHUNK_BYTES, 0)
        self.counts = -(-max_starts // CHUNK_STRIDE) + 1
        self.docs = lengths_to_segment_ids(self.counts)
        relative_starts = np.minimum(
            concat_ranges(0, self.counts) * CHUNK_STRIDE, max_starts[self.docs]
        )
        self.starts, self._sizes = (
            texts.offsets[self.docs] + relative_starts,
            sizes[self.docs],
        )
        self._windows = sliding_window_view(
            np.pad(texts.data, (0, CHUNK_BYTES)), CHUNK_BYTES
        )

    def symbols(self, chunk_idx: np.ndarray | slice) -> np.ndarray:
        """Return the selected chunks as padded rows of byte values."""
        is_text = np.arange(CHUNK_BYTES) < self._sizes[chunk_idx, None]
        return np.where(
            is_text, self._windows[self.starts[chunk_idx]], np.int16(PADDING_SYMBOL)
        )


class ByteCnn(NamedTuple):
    """The weights of the network."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.embeddings.take(symbols, axis=0).reshape(len(symbols), -1)
        windows = np.ascontiguousarray(
            sliding_window_view(embedded, len(self.filters), axis=1)[:, ::EMBEDDING]
        )
        return windows, windows @ self.filters

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(
            np.einsum("cf,fh", pooled + self.filter_bias, self.hidden)
            + self.hidden_bias
        )

    def probabilities(self, texts: TextChunk) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = Chunks(texts)
        batches = (
            slice(start, start + CHUNKS_PER_PASS)
            for start in range(0, len(chunks.docs), CHUNKS_PER_PASS)
        )
        pooled = np.concatenate(
            [self._convolve(chunks.symbols(batch))[1].max(axis=1) for batch in batches]
        )
        chunk_logits = np.einsum("ch,h", self._activations(pooled), self.output)
        return _sigmoid(
            np.bincount(chunks.docs, chunk_logits) / chunks.counts + self.output_bias
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute gradients of the mean log loss. Every document must have the same number of consecutive chunks."""
        windows, feature_maps = self._convolve(symbols)
        chunk_idx = np.arange(len(symbols))[:, None]
        max_idx = feature_maps.argmax(axis=1)
        pooled = feature_maps[chunk_idx, max_idx, np.arange(FILTERS)]
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            _sigmoid(logits) - labels, len(symbols) // len(labels)
        ) / len(symbols)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        pooled_symbols = sliding_window_view(symbols, FILTER_BYTES, axis=1)[
            chunk_idx, max_idx
        ]
        flat_idx = pooled_symbols[..., None] * EMBEDDING + np.arange(EMBEDDING)
        grad_embeddings = np.bincount(
            flat_idx.ravel(),
            (grad_pooled[..., None] * self.filters.T).ravel(),
            self.embeddings.size,
        )
        return ByteCnn(
            embeddings=grad_embeddings.reshape(self.embeddings.shape),
            filters=np.einsum("cfw,cf->wf", windows[chunk_idx, max_idx], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def init_network(rng: np.random.Generator) -> ByteCnn:
    """Return a network with randomly initialized weights."""

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return ByteCnn(
        embeddings=sample_normal(0.3, PADDING_SYMBOL + 1, EMBEDDING),
        filters=sample_normal(
            (FILTER_BYTES * EMBEDDING) ** -0.5, FILTER_BYTES * EMBEDDING, FILTERS
        ),
        filter_bias=np.full(FILTERS, -0.7, np.float32),
        hidden=sample_normal(FILTERS**-0.5, FILTERS, HIDDEN),
        hidden_bias=sample_normal(0, HIDDEN),
        output=sample_normal(HIDDEN**-0.5, HIDDEN),
        output_bias=sample_normal(0, 1),
    )


def train_network(
    texts: TextChunk, labels: np.ndarray, prior_log_odds: float, steps: int, seed: int
) -> ByteCnn:
    """Train the network with Adam on class-balanced mini-batches of randomly sampled chunks.

    The output bias is then shifted by ``prior_log_odds`` to correct for the balanced sampling. If
    either class has no examples, training is skipped and the network always predicts the prior.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network._replace(
            output=0 * network.output, output_bias=np.float32([prior_log_odds])
        )
    chunks = Chunks(texts)
    chunk_offsets = lengths_to_offsets(chunks.counts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        doc_idx = np.concatenate(
            [rng.choice(indices, DOCUMENTS_PER_STEP // 2) for indices in class_indices]
        )
        chunk_doc_idx = np.repeat(doc_idx, CHUNKS_PER_DOCUMENT)
        symbols = chunks.symbols(
            chunk_offsets[chunk_doc_idx] + rng.integers(chunks.counts[chunk_doc_idx])
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(symbols, labels[doc_idx].astype(np.float32))
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        output_bias=network.output_bias + np.float32(prior_log_odds)
    )
