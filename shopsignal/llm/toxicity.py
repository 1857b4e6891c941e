"""Toxicity scoring with a CNN classifier and per-language thresholds."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.batches import map_texts, iter_text_batches
from shopsignal.llm.documents import select_with_keys, unique_column_name, text_or_empty
from shopsignal.llm.examples import MAX_CLASSES, sample_examples
from shopsignal.llm.text_cnn import TextCnn, train_text_cnn
from shopsignal.operators.joins import lookup_join

DEFAULT_THRESHOLD = 0.5

# Number of score histogram bins. Thresholds are multiples of 1 / _STEPS.
_STEPS = 1024


def sample_toxicity_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 32 << 20,
) -> pa.Table:
    """Sample documents up to ``max_texts`` and ``max_bytes``, labelled by ``toxic`` (0 or 1, joined on ``doc_id``).

    Labels with a null id or any other value are ignored. An id with conflicting labels is treated as toxic.
    """
    document_sizes = select_with_keys(
        documents, F.octet_length(text_or_empty()).alias("bytes")
    )
    return sample_examples(
        documents, _with_labels(document_sizes, labels), max_texts, max_bytes
    )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, **sample_limits: int
) -> TextCnn:
    """Train on ``sample_toxicity_examples`` with the given limits. If there are no labels, every text scores 0.1."""
    return train_text_cnn(sample_toxicity_examples(documents, labels, **sample_limits))


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full text. Null text is scored as an empty string.

    Ids and duplicate rows do not affect scores. Column name conflicts and empty inputs follow package conventions.
    """
    score = map_texts(
        lambda texts: pa.array(model.scores(texts)), pa.float64(), F.col("text")
    )
    return documents.withColumn("score", F.round(score, 6))


def cross_fit_scores(
    scored: DataFrame, examples: pa.Table, folds: int = 3
) -> DataFrame:
    """Replace ``score`` with an out-of-fold prediction for rows whose ``text_hash`` is in ``examples``.

    A model is overconfident on its training data, so thresholds tuned on in-sample scores would not generalize.
    The examples are split into ``folds``, keeping duplicates together, and each fold is scored by a model trained on
    the others. All other rows, including those with a null hash, keep their score. No rows are added or dropped.
    """
    if folds < 2:
        raise ValueError(f"cross-fitting needs at least 2 folds, not {folds}")
    hashes = examples["text_hash"].to_numpy()
    scores = np.zeros(len(examples))
    for fold in np.unique(hashes % folds):
        holdout_mask = hashes % folds == fold
        model, texts = (
            train_text_cnn(examples.filter(~holdout_mask)),
            examples.filter(holdout_mask)["text"].combine_chunks(),
        )
        scores[holdout_mask] = np.concatenate(
            [model.scores(batch) for batch in iter_text_batches(texts)]
        )
    score_col, (hashes, first_indices) = unique_column_name(
        "unseen", scored
    ), np.unique(hashes, return_index=True)
    holdout_scores = scored.sparkSession.createDataFrame(
        pa.table({"text_hash": hashes, score_col: scores[first_indices]})
    )
    rescored = scored.join(F.broadcast(holdout_scores), "text_hash", "left")
    return rescored.withColumn("score", F.coalesce(score_col, "score")).drop(score_col)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> dict[str, float]:
    """Return the ``score`` threshold that maximizes F1 over all labelled documents of each ``lang``.

    Ties are broken by taking the middle threshold, which maximizes the margin on both sides. Null languages
    and languages with fewer than ``min_examples`` of either class are omitted.
    """
    labelled = _with_labels(
        scored.select("doc_id", "lang", "score").filter("lang IS NOT NULL"), labels
    )
    score_bin = F.least(F.floor(F.col("score") * _STEPS), F.lit(_STEPS - 1)).alias(
        "step"
    )
    histogram = labelled.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )

    language_window = Window.partitionBy("lang")
    descending_window = language_window.orderBy(F.desc("step"))
    toxic_count = F.sum("toxic").over(language_window)
    text_count = F.sum("texts").over(language_window)
    candidates = histogram.select(
        "lang",
        (
            2
            * F.sum("toxic").over(descending_window)
            / (F.sum("texts").over(descending_window) + toxic_count)
        ).alias("f1"),
        (
            F.ceil((F.col("step") + F.lead("step", 1, -1).over(descending_window)) / 2)
            / _STEPS
        ).alias("threshold"),
        (F.least(toxic_count, text_count - toxic_count) >= min_examples).alias(
            "supported"
        ),
    )
    best_thresholds = (
        candidates.filter("supported")
        .groupBy("lang")
        .agg(F.max(F.struct("f1", "threshold"))["threshold"])
    )
    thresholds = dict(best_thresholds.head(MAX_CLASSES + 1))
    if len(thresholds) > MAX_CLASSES:
        raise ValueError(f"lang has more than {MAX_CLASSES} values")
    return thresholds


def flag_toxic(scored: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default) and ``flagged``, true if score >= threshold.

    A null language uses the default, and a null score yields a null flag. Duplicate rows are preserved, existing
    columns with these names are overwritten, and an empty input returns an empty DataFrame.
    """
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)).cast("array<string>"),
        F.lit(list(thresholds.values())).cast("array<double>"),
    )
    threshold = F.coalesce(
        F.try_element_at(threshold_map, F.col("lang")), F.lit(DEFAULT_THRESHOLD)
    )
    return scored.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return lookup_join(
        df,
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")),
        ["doc_id"],
    )
