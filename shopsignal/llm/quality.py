"""Quality filters based on per-document text metrics and per-host boilerplate detection.

Implemented entirely with built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.documents import (
    DOCUMENT_KEYS,
    WORD_PATTERN,
    join_on_document_keys,
    select_with_keys,
    text_or_empty,
    with_struct_fields,
    word_count,
)
from shopsignal.llm.spans import let
from shopsignal.operators.joins import lookup_join
from shopsignal.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"


def add_text_metrics(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document text metrics. Null or empty text gets zero counts and fails the base check.

    - ``n_words`` and ``word_chars``: number of whitespace-delimited words and their total length in code points.
    - ``n_symbols``: number of characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once.
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them repeat.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_words_in_repeated_trigrams(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    metrics_df = with_struct_fields(
        documents,
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = 20,
    max_host_share: float = 0.3,
    min_documents: int = 3,
    max_loss: float = 0.5,
) -> DataFrame:
    """Remove per-host boilerplate lines and flag documents that lose too many words as a result.

    Lines are compared by a hash of their lowercased alphanumeric tokens. In lines containing a letter, numbers
    are normalized so that page counters and dates match; numeric-only lines are data and keep their values. A line
    is boilerplate for a ``host`` if it appears in more than ``max_documents`` of the host's documents, or in more
    than ``max_host_share`` of them and in at least ``min_documents``. Duplicate texts count once, so a frequently
    crawled page is not mistaken for boilerplate. Null hosts are grouped together, and lines with no letters or
    digits are never removed.

    Adds the columns from ``add_text_metrics``, then ``removed_lines`` (zero-based line numbers),
    ``n_removed_words``, ``clean_text`` (null for null text), ``depleted`` (the fraction of words removed exceeds
    ``max_loss``) and ``kept`` (neither ``base_failed`` nor ``depleted``). Duplicate rows, null ids, column name
    collisions and empty tables follow the package-wide conventions.
    """
    lines_df = materialize(
        select_with_keys(
            documents, F.col(host).alias("host"), F.inline(_hash_lines(text_or_empty()))
        )
    )
    text_count = F.count_distinct("text_hash")
    line_freq_df = lines_df.groupBy("host", "line").agg(text_count.alias("texts"))
    line_freq_df = line_freq_df.filter(
        F.col("texts") >= min(min_documents, max_documents + 1)
    )
    line_freq_df = lookup_join(
        line_freq_df,
        lines_df.groupBy("host").agg(text_count.alias("host_texts")),
        ["host"],
    )
    threshold = F.least(F.lit(max_documents), max_host_share * F.col("host_texts"))
    boilerplate_df = materialize(
        line_freq_df.filter(F.col("texts") > threshold).select("host", "line")
    )

    matched_df = lookup_join(
        lines_df, boilerplate_df, ["host", "line"], "left_semi"
    ).distinct()
    removals_df = matched_df.groupBy(*DOCUMENT_KEYS, "host").agg(
        F.sort_array(F.collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("n_removed_words"),
    )
    joined_df = join_on_document_keys(
        add_text_metrics(documents), removals_df, host=F.col(host)
    ).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
        }
    )
    exceeds_max_loss = F.col("n_removed_words") > max_loss * F.col("n_words")
    clean_text = _remove_lines(F.col("text"), F.col("removed_lines"))
    passes_checks = ~F.col("base_failed") & ~exceeds_max_loss
    return joined_df.withColumns(
        {"clean_text": clean_text, "depleted": exceeds_max_loss, "kept": passes_checks}
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting the hashes makes duplicates adjacent, avoiding a shuffle."""

    def hash_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("hash"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(x: Column, i: Column) -> Column:
            return (F.get(trigrams, i - 1)["hash"] == x["hash"]) | (
                F.get(trigrams, i + 1)["hash"] == x["hash"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda x: F.sequence(x["start"], x["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
        ),
        count_covered_words,
    )


def _hash_lines(text: Column) -> Column:
    """Return the line number, normalized hash and word count of each line containing a letter or digit."""

    def hash_line(line: Column, line_number: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))
        normalized = F.when(
            line.rlike(r"\p{L}"), F.regexp_replace(words, r"\p{N}+", "0")
        ).otherwise(words)
        record = F.struct(
            line_number.alias("number"),
            F.xxhash64(normalized).alias("line"),
            word_count(line).alias("words"),
        )
        return F.when(line.rlike(r"[\p{L}\p{N}]"), record)

    return F.array_compact(F.transform(F.split(text, "\n"), hash_line))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
