"""Rule-based license detection, following German, Manabe and Inoue's sentence-matching method.

A text is split into sentences. Each is normalized and mapped to the identifier of a known license sentence,
and the sequence of identifiers is matched against ordered rules. The scan uses only column expressions and runs
in a single pass without a shuffle.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.documents import text_or_empty, with_struct_fields
from shopsignal.llm.license_texts import (
    ALTERNATIVE_PATTERN,
    WORD_NORMALIZATIONS,
    GRANT_PATTERN,
    LEGAL_WORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)
from shopsignal.llm.required_words import required_words
from shopsignal.llm.spans import let

# A sentence ends at closing punctuation, at a line without words or before a `License:` field. Other line breaks are
# treated as line wrapping.
_SENTENCE_END = r"(?<=[.!?:])(?<!(?i:identifier:|licen[cs]e:| v\.))[\"')]*+\s|\n[^\p{L}\p{N}\n]*+(?:\n|(?=(?i:licen[cs]e:)))"
_SPDX_NAME = r"[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?"
_SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t(]*+({_SPDX_NAME}(?:\)* (?:OR|AND|WITH) \(*{_SPDX_NAME})*+)"

# Identifiers for an unrecognized sentence containing a legal keyword, and for ordinary prose.
UNKNOWN, PROSE = "Unknown", "Prose"


def scan_licenses(
    documents: DataFrame,
    sentences: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Detect the license statements in each text. See ``license_texts`` for the three reference tables.

    Adds ``licenses`` (distinct names in order of appearance, as SPDX identifiers where available), ``sentence_ids``
    (recognized sentences, in order) and ``n_unknown_sentences`` (unrecognized sentences with a legal keyword, for
    manual review). Null and empty texts have no matches. Rows are scanned independently, so ids and duplicates
    have no effect. Column name collisions and empty input follow the package conventions.
    """
    keywords = extract_prefilter_keywords(sentences, legal_words)

    def identify_sentence(sentence: Column) -> Column:
        def match_patterns(normalized: Column) -> Column:
            matches = (
                F.when(
                    normalized.rlike(regex),
                    F.regexp_replace(normalized, f"^.*?(?:{regex}).*$", name),
                )
                for name, regex in sentences
            )
            return F.coalesce(*matches, F.lit(None))

        def classify(normalized: Column) -> Column:
            matched_ids = F.array_join(
                F.transform(_split_license_alternatives(normalized), match_patterns),
                " ",
            )
            legal_ids = F.coalesce(
                let(matched_ids, _null_if_empty),
                F.when(_contains_any(sentence, legal_words), UNKNOWN),
            )
            return F.coalesce(
                F.when(_contains_any(sentence, keywords), legal_ids),
                F.when(normalized.rlike(r"\p{L}{2}"), PROSE),
            )

        tags = F.regexp_extract_all(sentence, F.lit(_SPDX_TAG), 1)
        tags = F.array_join(
            F.transform(
                tags, lambda tag: F.concat(F.lit("Tag:"), F.translate(tag, " ()", "_"))
            ),
            " ",
        )
        return F.when(sentence.rlike(_SPDX_TAG), tags).otherwise(
            let(normalize_sentence(sentence), classify)
        )

    def build_result(identifiers: Column) -> Column:
        legal_ids = F.filter(
            F.split(identifiers, " "), lambda name: ~name.isin("", PROSE)
        )
        return F.struct(
            match_rules(identifiers, rules).alias("licenses"),
            F.array_remove(legal_ids, UNKNOWN).alias("sentence_ids"),
            F.size(F.filter(legal_ids, lambda name: name == UNKNOWN))
            .cast("long")
            .alias("n_unknown_sentences"),
        )

    text = text_or_empty()
    id_sequence = F.array_join(
        F.transform(F.split(text, _SENTENCE_END), identify_sentence), " "
    )
    return with_struct_fields(
        documents,
        let(
            F.when(_contains_any(text, keywords), id_sequence).otherwise(""),
            build_result,
        ),
    )


def extract_prefilter_keywords(
    sentences: Sequence[tuple[str, str]], legal_words: Sequence[str]
) -> list[str]:
    """Return lowercase keywords such that every known, SPDX-tagged or legal sentence contains at least one.

    All other sentences are prose. A word required by a pattern either appears in the raw sentence or is produced by
    a normalization, which has its own required word. Normalizations that only drop whole words produce no new ones.
    """
    normalization_patterns = [
        old
        for old, new in WORD_NORMALIZATIONS
        if re.search("[a-z]", new) or not old.startswith(r"\b")
    ]
    patterns = [*(regex for _, regex in sentences), *normalization_patterns]
    words = {"spdx-license-identifier", *legal_words}.union(
        *map(required_words, patterns)
    )
    return sorted(
        word for word in words if not any(other in word for other in words - {word})
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation, comment markers and line wrapping, and normalize its spelling."""
    words = F.regexp_extract_all(
        F.lower(sentence), F.lit(r"\p{L}++|[0-9]++(?:\.[0-9]++)?"), 0
    )
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        WORD_NORMALIZATIONS,
        F.array_join(words, " "),
    )


def match_rules(identifiers: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the licenses found in a space-separated identifier sequence. Each rule consumes what it matches."""
    for name, pattern in rules:
        identifiers = F.regexp_replace(
            identifiers, rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>"
        )
    return F.array_distinct(
        F.regexp_extract_all(F.translate(identifiers, "_", " "), F.lit("<([^>]+)>"), 1)
    )


def _split_license_alternatives(sentence: Column) -> Column:
    """Split a normalized multi-license grant into one sentence per license. Other sentences give a one-element array."""
    alternatives = F.split(
        F.regexp_replace(sentence, ALTERNATIVE_PATTERN, "\nlicense"), "\n"
    )
    return F.when(
        sentence.rlike(ALTERNATIVE_PATTERN) & sentence.rlike(GRANT_PATTERN),
        alternatives,
    ).otherwise(F.array(sentence))


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return let(
        F.lower(text),
        lambda lower: F.exists(F.lit(list(words)), lambda word: lower.contains(word)),
    )
