"""Mixing sources to target weights with a low-discrepancy schedule, built from DataFrame functions.

Each source's documents are shuffled into one stream of words, which is repeated or truncated to reach the source's
target and split into blocks of equal length. The mix has one *slot* per block. Golden-ratio points, mapped
through the cumulative targets, assign a source to each slot, so every contiguous range of slots approximates the
target proportions. A source's n-th slot holds its n-th block.

Sources, documents and slots all stay distributed, and no window partition holds a whole source.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.documents import (
    DOCUMENT_KEYS,
    WORD_PATTERN,
    deduplicate_documents,
    select_with_keys,
    find_duplicate_keys,
    text_or_empty,
    word_count,
)
from shopsignal.llm.spans import let
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ranking import with_position
from shopsignal.workspace import materialize

# Default source weights, assigned round-robin unless a recipe overrides them.
SOURCE_WEIGHTS = (5, 2, 1)


class MixPlan(NamedTuple):
    """A planned mix.

    ``documents`` has one row per input row: its key, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (words used, including repeats), ``n_slots`` (slots it appears in) and ``first_slot``
    (null if unused). ``pieces`` lists the contents of each ``slot``: a span of ``n_words`` starting at a
    document's ``first_word``, its offset within the slot (``place``) and its ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, with sources in code point order, null last."""
    sources, _ = with_position(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("position") % len(weights)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Each source meets its target to the nearest word, and its documents differ by at most one epoch. Blocks hold
    ``block_words`` words, except for each source's last. The result depends only on the rows and ``seed``.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null and empty
    texts have size 0. Duplicate rows count as separate documents, null ids are allowed, and other columns are
    ignored. Empty input produces an empty mix.
    """
    document_sizes = select_with_keys(
        documents, "source", word_count(text_or_empty()).alias("size")
    )
    document_sizes = materialize(
        document_sizes.groupBy(*document_sizes.columns).agg(
            F.count("*").alias("copies")
        )
    )
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    targets = compute_source_targets(source_sizes, weights, budget, max_epochs)
    streams = lookup_join(_shuffled_streams(document_sizes, seed), targets, ["source"])

    block_counts = targets.select(
        "source", F.ceil(F.round("target") / block_words).alias("blocks")
    )
    pieces = lookup_join(
        _split_into_blocks(streams, block_words),
        schedule_blocks(block_counts),
        ["source", "block"],
    )
    usage_exprs = (
        "sum(n_words) AS taken",
        "min(slot) AS first_slot",
        "bigint(size(collect_set(slot))) AS n_slots",
    )
    usage = pieces.groupBy("source", "offset", "size").agg(*map(F.expr, usage_exprs))
    document_stats = lookup_join(
        streams, usage, ["source", "offset", "size"], "left"
    ).fillna(0, ["taken", "n_slots"])
    return MixPlan(
        document_stats.select(
            *DOCUMENT_KEYS,
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "first_slot",
            "n_slots",
        ),
        pieces.select(
            "slot",
            "place",
            "source",
            *DOCUMENT_KEYS,
            "offset",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def materialize_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the planned pieces with their ``text``. Sort by ``slot`` and ``place`` to get the training stream.

    Words keep their trailing whitespace. Each text is shuffled once, regardless of how often it is used.
    Null and empty texts produce no pieces, long texts produce one per block, and an empty mix produces no rows.
    """
    fields = ["slot", "place", "epoch", "first_word", "n_words"]
    document_pieces = plan.pieces.groupBy(*DOCUMENT_KEYS, "source", "offset").agg(
        F.collect_list(F.struct(*fields)).alias("pieces")
    )
    texts = select_with_keys(
        deduplicate_documents(
            documents.select("doc_id", "text"), find_duplicate_keys(documents)
        ),
        "text",
    )

    def attach_texts(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            return piece.withField(
                "text",
                F.concat_ws(
                    "", F.slice(words, piece["first_word"] + 1, piece["n_words"])
                ),
            )

        return F.transform("pieces", with_text)

    pieces_with_text = let(
        F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0),
        attach_texts,
    )
    return lookup_join(document_pieces, texts, DOCUMENT_KEYS).select(
        "doc_id", "source", F.inline(pieces_with_text)
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``: its weight times a shared scale factor, up to its cap.

    Uses water-filling: each iteration excludes capped sources and raises the scale for the rest, until no more are capped.
    """
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(
        lookup_join(source_sizes, weights, ["source"], "left").withColumn(
            "weight", weight
        )
    )
    cap = max_epochs * F.col("source_size")
    scale, previous_scale = 0.0, -1.0
    while scale > previous_scale:
        is_capped = scale * F.col("weight") >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        scale, previous_scale = max(scale, next_scale or 0.0), scale
    return sources.select(
        "source", "source_size", F.least(scale * F.col("weight"), cap).alias("target")
    )


def schedule_blocks(block_counts: DataFrame) -> DataFrame:
    """Assign slots 0, 1, 2... to sources based on their ``blocks`` count. Returns ``slot``, ``source`` and ``block``.

    With n slots, slot i maps to the point ``i * stride mod n``, where ``n / stride`` approximates the golden ratio.
    The points are a permutation of 0 to n - 1, so every source gets exactly as many slots as it has blocks.
    """
    block_counts = block_counts.filter("blocks > 0")
    n_sources, n_slots = block_counts.select(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    source_bucket = _leading_bits(F.xxhash64("source"), n_sources)
    ranges = _with_cumulative_offset(
        block_counts, [], source_bucket, ["source"], F.col("blocks")
    )

    # Bin points and ranges into grid cells to turn the range join into an equi-join.
    cell_size = max(1, min(1024, n_slots // max(1, n_sources)))
    cells = ranges.selectExpr(
        "*",
        f"explode(sequence(offset DIV {cell_size}, (offset + blocks - 1) DIV {cell_size})) AS cell",
    )
    point = (
        F.col("id").cast("decimal(18)") * golden_ratio_stride(n_slots) % max(1, n_slots)
    ).cast("long")
    points = block_counts.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    slots = lookup_join(
        points.withColumn("cell", F.expr(f"point DIV {cell_size}")), cells, ["cell"]
    )
    slots = materialize(
        slots.filter("point >= offset AND point < offset + blocks").select(
            "slot", "source"
        )
    )

    slot_bucket = F.expr(f"slot DIV {math.isqrt(n_slots) + 1}")
    return _with_cumulative_offset(
        slots, ["source"], slot_bucket, ["slot"], F.lit(1)
    ).withColumnRenamed("offset", "block")


def golden_ratio_stride(n_slots: int) -> int:
    """Choose a low-discrepancy stride that is coprime to ``n_slots`` and near ``n_slots`` divided by the golden ratio.

    Minimizes the sum of the continued fraction's terms, which bounds the discrepancy.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(1, ideal_stride - 200), ideal_stride + 200),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        [stride for stride in candidates if math.gcd(stride, max(1, n_slots)) == 1][:8],
        key=sum_partial_quotients,
    )


def _shuffled_streams(document_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each document copy with the ``offset`` of its first word in its source's shuffled stream."""
    sort_key = F.xxhash64(F.lit(seed), *DOCUMENT_KEYS)
    bucket = _leading_bits(sort_key, document_sizes.count())
    offsets = _with_cumulative_offset(
        document_sizes,
        ["source"],
        bucket,
        [sort_key, *DOCUMENT_KEYS],
        F.col("size") * F.col("copies"),
    )
    exploded = offsets.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return exploded.selectExpr(
        *DOCUMENT_KEYS, "source", "size", "offset + copy * size AS offset"
    )


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Repeat or truncate each stream to its target, and split each epoch of a document at block boundaries."""
    within_quota = streams.withColumn("quota", F.round("target").cast("long")).filter(
        "size > 0 AND offset < quota"
    )
    epochs = within_quota.withColumn(
        "epoch",
        F.expr("explode(sequence(0, int((quota - 1 - offset) DIV source_size)))"),
    )
    epochs = epochs.withColumn("start", F.expr("offset + epoch * source_size"))
    epochs = epochs.withColumn("stop", F.expr("least(start + size, quota)"))
    blocks = F.expr(
        f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    return epochs.withColumn("block", blocks).select(
        *DOCUMENT_KEYS,
        "source",
        "offset",
        "size",
        "epoch",
        "block",
        (piece_start - block_start).cast("int").alias("place"),
        (piece_start - F.col("start")).cast("int").alias("first_word"),
        (F.least("stop", block_start + block_words) - piece_start)
        .cast("int")
        .alias("n_words"),
    )


def _with_cumulative_offset(
    df: DataFrame,
    group_keys: Sequence[str],
    bucket: Column,
    sort_keys: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` per group, ordered by ``bucket`` and then ``sort_keys``.

    One window runs over the rows of a bucket and another over a group's bucket totals. With about sqrt(n)
    buckets for n rows, each window partition holds only about sqrt(n) rows.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    keys = [*group_keys, "part"]
    bucketed = df.withColumn("part", bucket)
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum(amount).alias("total"))
    bucket_starts = bucket_totals.select(
        *keys, sum_preceding(F.col("total"), group_keys, ["part"]).alias("part_start")
    )
    local_offsets = bucketed.withColumn(
        "offset", sum_preceding(amount, keys, sort_keys)
    )
    return lookup_join(local_offsets, bucket_starts, keys).select(
        *df.columns, (F.col("part_start") + F.col("offset")).alias("offset")
    )


def _leading_bits(hash_col: Column, n_rows: int) -> Column:
    """Return enough leading bits of a 64-bit hash to form about ``sqrt(n_rows)`` buckets."""
    return F.shiftright(hash_col, 63 - n_rows.bit_length() // 2)
