"""Size-bounded samples of labeled texts, the only data that classifier training collects to the driver."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.documents import select_with_keys, text_or_empty
from shopsignal.workspace import materialize

MAX_CLASSES = 1000


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of untruncated texts as a table of ``text_hash``, ``label`` and ``text``.

    ``labels`` lists the candidates by ``text_hash``, ``label`` and size in ``bytes``; null labels are skipped.
    The ``max_texts`` and ``max_bytes`` limits are split evenly across classes. Each class is deduplicated and taken in
    hash order, so the sample is independent of ids and partitioning. Only the selected texts are shuffled.
    """
    candidates = materialize(
        labels.filter("label IS NOT NULL")
        .select("text_hash", "label", "bytes")
        .distinct()
    )
    class_counts = candidates.groupBy("label").count()
    num_classes = max(1, class_counts.count())
    if num_classes > MAX_CLASSES:
        raise ValueError(
            f"the labels have {num_classes} classes; at most {MAX_CLASSES} can be learned"
        )
    texts_per_class = max_texts // num_classes
    bytes_per_class = max_bytes // num_classes
    # Only the lowest hashes can be selected, so prefilter each class to about twice its quota to bound window partitions.
    is_low_hash = (F.col("text_hash") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * texts_per_class + 100
    prefiltered = candidates.join(F.broadcast(class_counts), "label").filter(
        is_low_hash & (F.col("bytes") <= bytes_per_class)
    )
    running_window = Window.partitionBy("label").orderBy("text_hash")
    within_quota = (F.count("*").over(running_window) <= texts_per_class) & (
        F.sum("bytes").over(running_window) <= bytes_per_class
    )
    selected = (
        prefiltered.withColumn("fits", within_quota)
        .filter("fits")
        .select("text_hash", "label")
    )
    texts = select_with_keys(documents, text_or_empty().alias("text")).join(
        F.broadcast(selected), "text_hash"
    )
    sample = texts.select("text_hash", "label", "text").distinct().toArrow()
    return sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])
