"""Language identification with error-correcting output codes.

Each language has a codeword, and one linear classifier over hashed byte n-grams predicts each bit. Decoding is
loss-weighted (Escalera, Pujol and Radeva): a codeword's distance is the loss of its bits under the predicted
margins, weighted by each bit's accuracy for that language. This corrects a small number of bit errors.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    expand_ranges,
    map_texts,
    tokenize_alphanumeric,
    iter_text_batches,
)
from shopsignal.llm.documents import select_with_keys, text_or_empty, with_struct_fields
from shopsignal.llm.examples import sample_examples

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


class LanguageModel(NamedTuple):
    """A +1/-1 codeword per language, n-gram ``weights`` per bit, and decoding weights (``trust``) per language and bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each language for each text."""
        text_bytes, offsets = _normalize_texts(texts)
        return self.decode(
            _compute_margins(self.weights, _hash_ngrams(text_bytes, offsets), offsets)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities using each codeword's weighted logistic loss. Two codewords differ in about
        half of their bits, so twice the loss difference is the mean margin of those bits, i.e. their log odds.
        """
        positive_weights = self.trust * (self.codewords > 0)
        negative_weights = self.trust * (self.codewords < 0)
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame, max_texts: int = 4000, max_bytes: int = 16 << 20
) -> LanguageModel:
    """Fit a model to the ``lang`` labels, using a sample capped at ``max_texts`` and ``max_bytes``.

    Rows with a null ``lang`` or no letters are excluded. If no rows remain, the model predicts only ``und``.
    """
    with_letters = documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    labelled = select_with_keys(
        with_letters,
        F.col("lang").alias("label"),
        F.octet_length("text").alias("bytes"),
    )
    return train_language_model(
        sample_examples(documents, labelled, max_texts, max_bytes)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Predict each document's language using only its full text.

    Adds ``lang_pred``, its probability as ``score``, ``ambiguous`` (the top two probabilities differ by less than
    ``min_score_gap``) and ``rejected``. Null texts and texts without letters get ``und`` with score 0. These and
    ambiguous texts are rejected. Ties are broken by language name. Rows are scored independently, so ids and
    duplicates have no effect. Column name collisions and empty input follow the package conventions.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        labels = pa.array(model.languages, pa.string()).take(probs.argmax(axis=1))
        fields = [
            labels,
            pa.array(sorted_probs[:, -1]),
            pa.array(sorted_probs[:, -1] - sorted_probs[:, -2] < min_score_gap),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))

    has_letters = text_or_empty().rlike(_LETTER_PATTERN)
    return with_struct_fields(
        documents, map_texts(predict_batch, _PREDICTION_TYPE, F.col("text"))
    ).withColumns(
        {
            "lang_pred": F.when(has_letters, F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letters, F.round("score", 6)).otherwise(0.0),
            "ambiguous": has_letters & F.col("ambiguous"),
            "rejected": ~has_letters | F.col("ambiguous"),
        }
    )


def train_language_model(
    examples: pa.Table, steps: int = 300, batch_size: int = 256, seed: int = 0
) -> LanguageModel:
    """Fit a logistic regression per bit with AdaGrad, using ``steps`` mini-batches of ``batch_size`` text spans.

    Spans are sampled uniformly across languages and range from a word to a paragraph, to cover short texts too.
    """
    languages = sorted(set(examples["label"].to_pylist())) or [UNDETERMINED]
    codewords = generate_codewords(len(languages))
    weights = np.zeros((1 << _BUCKET_BITS, codewords.shape[1]), np.float32)
    correct_counts = np.ones(codewords.shape)
    if len(languages) == 1:
        return LanguageModel(languages, codewords, weights, correct_counts)

    rng = np.random.default_rng(seed)
    sorted_examples = examples.sort_by("label")
    batches = [
        _normalize_texts(batch)
        for batch in iter_text_batches(sorted_examples["text"].combine_chunks())
    ]
    text_bytes = np.concatenate([batch for batch, _ in batches])
    labels = np.searchsorted(languages, sorted_examples["label"].to_pylist())
    class_sizes = np.bincount(
        labels, np.concatenate([np.diff(offsets) for _, offsets in batches])
    ).astype(int)
    squared_gradient_sums = np.full(len(weights), 1e-2, np.float32)
    for _ in range(steps):
        classes = rng.integers(len(languages), size=batch_size)
        lengths = np.minimum(
            2 ** rng.uniform(3, 9, batch_size), class_sizes[classes]
        ).astype(int)
        starts = np.cumsum(class_sizes)[classes] - rng.integers(
            lengths, class_sizes[classes] + 1
        )
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ngrams = _hash_ngrams(text_bytes[expand_ranges(starts, lengths)], offsets)
        signed_margins = _compute_margins(weights, ngrams, offsets) * codewords[classes]
        np.add.at(correct_counts, classes, signed_margins > 0)

        residuals = (
            codewords[classes]
            * np.exp(-np.logaddexp(0, signed_margins))
            / np.sqrt(lengths)[:, None]
        )
        buckets, bucket_indices = np.unique(ngrams, return_inverse=True)
        span_indices = np.tile(
            np.repeat(np.arange(batch_size), lengths), len(_NGRAM_ORDERS)
        )
        gradients = np.stack(
            [
                np.bincount(bucket_indices.ravel(), residual[span_indices])
                for residual in residuals.T
            ],
            axis=1,
        )
        squared_gradient_sums[buckets] += (gradients**2).mean(axis=1)
        weights[buckets] += gradients / np.sqrt(squared_gradient_sums[buckets])[:, None]
    return LanguageModel(
        languages,
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def generate_codewords(n_classes: int) -> np.ndarray:
    """Generate well-separated +1/-1 codewords: exhaustive for up to six classes, else the best of many random codes."""
    if n_classes <= 6:
        splits = np.arange(1, max(2, 1 << (n_classes - 1)))
        return 1 - 2 * (splits >> np.arange(n_classes)[:, None] & 1)
    rng = np.random.default_rng(n_classes)
    balanced_code = np.tile(
        np.resize([1, -1], n_classes)[:, None], math.ceil(6 * math.log2(n_classes))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of each text's alphanumeric tokens, surrounded by single spaces, and the text offsets."""
    words = tokenize_alphanumeric(texts)
    lengths = words.ends - words.starts
    ends = np.concatenate([[0], np.cumsum(lengths + 1)])
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.first))
    text_bytes = np.full(ends[-1] + len(texts), ord(" "), np.uint8)
    text_bytes[expand_ranges(ends[:-1] + text_indices + 1, lengths)] = words.data[
        expand_ranges(words.starts, lengths)
    ]
    return text_bytes, ends[words.first] + np.arange(len(texts) + 1)


def _hash_ngrams(text_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram ending at each byte, per order. N-grams never cross text boundaries."""
    ngrams = np.zeros(len(text_bytes), np.uint32)
    buckets = []
    for _ in _NGRAM_ORDERS:
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[:-1]] = 0
        ngrams = prefixes << 8 | text_bytes
        buckets.append(ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS))
    return np.stack(buckets)


def _compute_margins(
    weights: np.ndarray, ngrams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each text's margin per bit, scaled to grow with the square root of its length, like statistical evidence."""
    totals = np.zeros((len(offsets) - 1, weights.shape[1]))
    chunk_size = 1 << 16
    for start in range(0, ngrams.shape[1], chunk_size):
        byte_scores = sum(
            weights.take(buckets[start : start + chunk_size], axis=0)
            for buckets in ngrams
        )
        first, last = np.searchsorted(
            offsets, [start, start + len(byte_scores) - 1], "right"
        )
        chunk_offsets = np.maximum(offsets[first - 1 : last] - start, 0)
        totals[first - 1 : last] += np.add.reduceat(
            byte_scores, chunk_offsets, dtype=np.float64
        )
    return totals / np.sqrt(np.diff(offsets))[:, None]
