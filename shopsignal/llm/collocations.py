"""Collocation mining: find phrases whose parts usually co-occur, such as names, idioms and technical terms.

A phrase that occurs ``a`` times is split in two at every word boundary. If the parts occur ``l`` and ``r`` times, the
split has the Dice coefficient 2a / (l + r). The phrase's score is the minimum over all its splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.phrase_counts import count_phrases
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ranking import with_position
from shopsignal.workspace import delete_materialized, materialize

# Scores are Dice coefficients scaled by this factor and rounded down.
SCORE_SCALE = 1_000_000

_PHRASE_KEYS = ("lang", "phrase")


def mine_collocations(
    documents: DataFrame,
    length: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    fragment_percent: int = 80,
) -> DataFrame:
    """Return the top ``length`` rows of ``score_collocations`` per language, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by UTF-8 order. See ``count_phrases`` for tokenization and the
    handling of nulls, long texts, duplicate rows, extra columns and empty input.
    """
    phrase_counts = materialize(count_phrases(documents, max_words, min_count))
    scored = materialize(score_collocations(phrase_counts, fragment_percent))
    # Phrases may be skewed toward one language, so rank with a range-partitioned sort instead of a window.
    indexed, _ = with_position(scored, ["lang", F.desc("score"), F.desc("a"), "phrase"])
    delete_materialized(phrase_counts, scored)
    indexed = lookup_join(
        indexed, indexed.groupBy("lang").agg(F.min("position").alias("start")), ["lang"]
    )
    ranked = indexed.selectExpr(
        "lang", "position - start + 1 AS rank", "* EXCEPT (lang, position, start)"
    )
    return ranked.filter(F.col("rank") <= length)


def score_collocations(
    phrase_counts: DataFrame, fragment_percent: int = 80
) -> DataFrame:
    """Score the phrases in a materialized ``count_phrases`` result.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``l`` and ``r`` come from the lowest-scoring
    split (the earliest on ties), and ``n`` is the language's total word count. Single words are excluded, as are
    *fragments*: phrases with at least ``fragment_percent`` percent of their occurrences inside a single longer
    phrase. Products use decimal arithmetic to avoid overflow.
    """
    candidates = phrase_counts.filter("n_words > 1").selectExpr(
        *_PHRASE_KEYS, "n_words", "count AS a"
    )
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits = lookup_join(
            splits,
            phrase_counts.selectExpr(
                "lang", f"phrase AS {part_col}", f"count AS {count_col}"
            ),
            ("lang", part_col),
        )
    score = F.expr(
        f"{2 * SCORE_SCALE} * {_cast_to_decimal('a')} DIV ({_cast_to_decimal('l')} + r) AS score"
    )
    min_splits = splits.groupBy(*_PHRASE_KEYS, "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )

    # Any longer phrase that contains a phrase also contains a one-word extension of it, so only those need checking.
    subphrases_sql = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    extension_counts = candidates.filter("n_words > 2").selectExpr(
        "lang", f"{subphrases_sql} AS phrase", "a"
    )
    extension_counts = extension_counts.groupBy(*_PHRASE_KEYS).agg(
        F.max("a").alias("longer")
    )
    non_fragments = min_splits.join(
        extension_counts, list(_PHRASE_KEYS), "left"
    ).filter(
        f"longer IS NULL OR 100 * {_cast_to_decimal('longer')} < {fragment_percent} * {_cast_to_decimal('a')}"
    )
    word_totals = phrase_counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    return lookup_join(non_fragments, word_totals, ["lang"]).select(
        *_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _cast_to_decimal(count_col: str) -> str:
    return f"CAST({count_col} AS DECIMAL(20, 0))"
