"""A small Kim-style CNN text classifier with hashed embeddings, multiple kernel widths and k-max pooling."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopsignal.llm.batches import (
    expand_ranges,
    mix64,
    tokenize_alphanumeric,
    iter_text_batches,
)

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
# Keep the top k activations per filter to distinguish an isolated match from repeated matches.
POOL_TOP_K = 3
# Prefix lengths in bytes. A token's embedding is the sum of one row for the full token and one per prefix,
# so inflected forms share weights and a hash collision in a single row has little effect.
PREFIX_LENGTHS = (4, 5, 6, 7)

_BUCKET_BITS = 19
# Zero padding follows each text so that no filter spans two texts and even an empty text has k activations to pool.
_PADDING_INDEX = 1 << _BUCKET_BITS
_CONV_PADDING = max(KERNEL_WIDTHS) - 1
_TEXT_PADDING = _CONV_PADDING + POOL_TOP_K


class TextCnn(NamedTuple):
    """Model weights: ``embeddings`` by hash bucket, ``filters`` by kernel width, and the output layer (bias last)."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        bucket_ids, offsets = _encode(texts)
        _, pooled = _k_max_pool(self.convolve(self.embed(bucket_ids)), offsets)
        return self.classify(pooled)

    def embed(self, bucket_ids: np.ndarray) -> np.ndarray:
        """Return the embedding vector for each token."""
        return sum(self.embeddings.take(row, axis=0) for row in bucket_ids)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each position. Padding yields 0, so a text's maximum is non-negative."""
        num_positions = len(vectors) - _CONV_PADDING
        return np.concatenate(
            [
                sum(
                    weights @ vectors[shift : shift + num_positions].T
                    for shift, weights in enumerate(kernel)
                )
                for kernel in self.filters
            ]
        )

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities from pooled activations with one column per text."""
        return np.exp(-np.logaddexp(0, -(self.output[:-1] @ pooled + self.output[-1])))


def train_text_cnn(
    examples: pa.Table, steps: int = 500, batch_size: int = 32, seed: int = 0
) -> TextCnn:
    """Train on a table of ``text`` and ``label`` (0 or 1) using AdaGrad with class-balanced batches.

    With max pooling, only a few windows per filter receive a gradient, so a randomly initialized model would
    struggle to find one informative token among thousands. One embedding dimension is therefore initialized with
    each bucket's positive-class log ratio. With fewer than two classes, training is skipped and the model predicts
    the smoothed positive rate for every text, which is below 0.5 if there are no positives.
    """
    rng = np.random.default_rng(seed)
    labels = examples["label"].to_numpy()
    filters = [
        rng.normal(0, 0.1, (width, FILTERS_PER_WIDTH, EMBEDDING_DIM)).astype(np.float32)
        for width in KERNEL_WIDTHS
    ]
    output = np.zeros(len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH * POOL_TOP_K + 1)
    model = TextCnn(
        np.zeros((_PADDING_INDEX + 1, EMBEDDING_DIM), np.float32), filters, output
    )
    if len(set(labels)) < 2:
        output[-1] = np.log((labels.sum() + 0.1) / ((1 - labels).sum() + 0.9))
        return model

    encoded_batches = [
        _encode(texts) for texts in iter_text_batches(examples["text"].combine_chunks())
    ]
    encoded_texts = [
        text
        for bucket_ids, offsets in encoded_batches
        for text in np.split(bucket_ids, offsets[1:-1], axis=1)
    ]
    model.embeddings[:-1, 0] = _positive_log_ratios(encoded_texts, labels)[:-1]
    for kernel in filters:
        kernel[:, 0, 0] = 1 / len(kernel)
    output[:-1] = rng.normal(0, 0.1, len(output) - 1)
    output[:POOL_TOP_K], output[-1] = 1, -4

    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    accumulators = [
        np.full(param.shape, 0.1, np.float32)
        for param in (model.embeddings, *filters, output)
    ]
    for _ in range(steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        buckets, grads = _compute_gradients(
            model, [encoded_texts[i] for i in batch_indices], labels[batch_indices]
        )
        for param, accumulator, grad in zip(
            (model.embeddings, *filters, output), accumulators, grads, strict=True
        ):
            update_index = buckets if param is model.embeddings else ...
            accumulator[update_index] += grad**2
            param[update_index] -= 0.1 * grad / np.sqrt(accumulator[update_index])
        model.embeddings[_PADDING_INDEX] = 0
    return model


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding bucket ids (one column per token or padding position) and the column offsets of the texts."""
    tokens = tokenize_alphanumeric(texts)
    offsets = tokens.first + _TEXT_PADDING * np.arange(len(texts) + 1)
    token_positions = expand_ranges(offsets[:-1], np.diff(tokens.first))
    bucket_ids = np.full(
        (1 + len(PREFIX_LENGTHS), offsets[-1]), _PADDING_INDEX, np.int32
    )
    for row, prefix_length in zip(bucket_ids, (None, *PREFIX_LENGTHS), strict=True):
        row[token_positions] = mix64(
            tokens.hashes(prefix_length) + np.uint64(prefix_length or 0)
        ) >> (64 - _BUCKET_BITS)
    return bucket_ids, offsets


def _k_max_pool(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's top-k positions (ordered by rank, then text) and their activations (one column per text)."""
    remaining = activations.copy()
    filter_indices = np.arange(len(activations))
    segments = [
        remaining[:, start : end - _CONV_PADDING]
        for start, end in zip(offsets, offsets[1:])
    ]
    top_positions = np.empty((len(filter_indices), POOL_TOP_K, len(segments)), int)
    for rank in range(POOL_TOP_K):
        top_positions[:, rank] = (
            np.stack([segment.argmax(axis=1) for segment in segments], axis=1)
            + offsets[:-1]
        )
        remaining[filter_indices[:, None], top_positions[:, rank]] = -np.inf
    return top_positions.reshape(len(filter_indices), -1), activations[
        filter_indices[:, None, None], top_positions
    ].reshape(-1, len(segments))


def _positive_log_ratios(
    encoded_texts: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return each bucket's smoothed log ratio of observed to expected counts in positive texts, floored at 0."""
    counts = np.zeros((2, _PADDING_INDEX + 1))
    for text, label in zip(encoded_texts, labels, strict=True):
        counts[label, text.ravel()] += 1
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    return np.maximum(
        np.log(
            (np.maximum(counts[1] - 2 * np.sqrt(counts[1]), 0) + 1) / (expected + 1)
        ),
        0,
    )


def _compute_gradients(
    model: TextCnn, encoded_texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a batch's active buckets and the log loss gradients for their embeddings, the filters and the output."""
    bucket_ids = np.concatenate(encoded_texts, axis=1)
    offsets = np.cumsum([0, *(text.shape[1] for text in encoded_texts)])
    vectors = model.embed(bucket_ids)
    top_positions, pooled = _k_max_pool(model.convolve(vectors), offsets)
    logit_grads = (model.classify(pooled) - labels) / len(labels)
    pooled_grads = np.outer(model.output[:-1], logit_grads).reshape(top_positions.shape)

    filter_grads, positions, vector_grads = [], [], []
    for kernel, starts, grad in zip(
        model.filters,
        np.split(top_positions, len(KERNEL_WIDTHS)),
        np.split(pooled_grads, len(KERNEL_WIDTHS)),
    ):
        windows = starts + np.arange(len(kernel))[:, None, None]
        filter_grads.append(np.einsum("ft,wftd->wfd", grad, vectors[windows]))
        vector_grads.append(
            np.einsum("ft,wfd->wftd", grad, kernel).reshape(-1, EMBEDDING_DIM)
        )
        positions.append(windows.ravel())
    buckets, inverse_indices = np.unique(
        bucket_ids[:, np.concatenate(positions)].ravel(), return_inverse=True
    )
    embedding_grads = np.zeros((len(buckets), EMBEDDING_DIM))
    np.add.at(
        embedding_grads,
        inverse_indices,
        np.tile(np.concatenate(vector_grads), (len(bucket_ids), 1)),
    )
    return buckets, [
        embedding_grads,
        *filter_grads,
        np.append(pooled @ logit_grads, logit_grads.sum()),
    ]
