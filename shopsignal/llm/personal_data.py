"""Information-theoretic sanitization of personal data (PII), implemented with DataFrame functions.

Masking an email address achieves little if a nearby word only ever co-occurs with that address. Following
Sánchez and Batet's C-sanitization, the *disclosure* score of a term ``t`` for a protected entity ``c`` is:

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

The score is 0 for a term that is independent of the entity and 1 for a term that never occurs without it.
Probabilities are relative document frequencies over the whole corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.documents import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    select_with_keys,
    text_or_empty,
)
from shopsignal.llm.spans import (
    SpanPattern,
    slice_characters,
    find_matches,
    find_spans,
    sort_spans,
    let,
    replace_spans,
    span,
)
from shopsignal.operators.joins import lookup_join, tiled_join
from shopsignal.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}]++"
# Number of leading characters kept when a term is generalized.
STEM_LENGTH = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Patterns for the protected entities. The lookbehinds and possessive quantifiers do not affect what matches; they
# keep matching linear and avoid stack overflows on very long sequences of letters or digits.
PII_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanPattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    SpanPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def sanitize(
    documents: DataFrame, max_disclosure: float = 0.9, min_texts: int = 3
) -> DataFrame:
    """Mask ``PII_PATTERNS`` matches in each text, and generalize or remove their quasi-identifiers.

    Quasi-identifiers come from ``find_quasi_identifiers``. They are rewritten in every document, because they can
    identify an entity even where it is not mentioned. Their offsets are computed only for texts that contain one.

    Adds ``term_spans`` (of kind ``generalized`` or ``removed``), ``spans`` (term and PII spans, in text order) and
    ``sanitized_text``. Null and empty texts have no spans and are left unchanged. Duplicate rows all count toward
    the probabilities. Null ids, column name conflicts and empty inputs are handled as in the rest of the package.
    """
    quasi_identifiers = materialize(
        find_quasi_identifiers(documents, max_disclosure, min_texts)
    )
    rewrites = lookup_join(
        select_with_keys(documents, F.explode(_extract_terms()).alias("term")),
        quasi_identifiers,
        ["term"],
    ).groupBy(*DOCUMENT_KEYS)
    rewrites = rewrites.agg(
        F.sort_array(F.collect_set(F.struct("term", "kind", "replacement"))).alias(
            "term_spans"
        )
    )

    annotated = join_on_document_keys(
        documents.withColumn("spans", _find_pii_spans()), materialize(rewrites)
    )
    term_spans = _find_rewrite_spans(
        F.col("term_spans"), _extract_non_email_terms(F.col("spans"))
    )
    annotated = annotated.withColumn(
        "term_spans", F.when(F.isnotnull("term_spans"), term_spans).otherwise(F.array())
    )
    annotated = annotated.withColumn(
        "spans", sort_spans(F.col("spans"), F.col("term_spans"))
    )
    return annotated.withColumn(
        "sanitized_text", replace_spans(F.col("text"), F.col("spans"))
    )


def find_quasi_identifiers(
    documents: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Find the lowercase terms that score above ``max_disclosure`` for any entity, and their replacements.

    A term is ``generalized`` to its leading characters plus ``*`` if that stem's own score is within the
    threshold. Otherwise it is ``removed``. Returns ``term``, ``disclosure``, ``kind`` and ``replacement``.
    """
    high_risk_terms = materialize(
        compute_disclosure_scores(documents, min_texts).filter(
            F.col("disclosure") > max_disclosure
        )
    )
    terms = high_risk_terms.filter(~F.col("term").endswith("*")).withColumn(
        "stem", _stem(F.col("term"))
    )
    terms = lookup_join(
        terms,
        high_risk_terms.selectExpr("term AS stem", "true AS stem_reveals"),
        ["stem"],
        "left",
    )
    can_generalize = F.isnull("stem_reveals") & (F.length("term") > STEM_LENGTH)
    return terms.select(
        "term",
        "disclosure",
        F.when(can_generalize, "generalized").otherwise("removed").alias("kind"),
        F.when(can_generalize, F.col("stem"))
        .otherwise("[REMOVED]")
        .alias("replacement"),
    )


def compute_disclosure_scores(documents: DataFrame, min_texts: int) -> DataFrame:
    """Compute the maximum ``disclosure`` score of each term and stem across all entities.

    A term and an entity co-occur if they appear in the same document, at any distance. A pair needs a minimum support
    of ``min_texts`` distinct texts; otherwise every word seen only once would look like a perfect identifier. Entities
    below that support cannot form such a pair, so they are filtered out before the tiled join with their texts' terms.
    """
    pii_documents = materialize(
        select_with_keys(
            documents, F.inline(let(_find_pii_spans(), _extract_entities_and_terms))
        ).drop("doc_id")
    )
    mentions = pii_documents.select("text_hash", F.explode("entities").alias("entity"))
    mentions = mentions.groupBy("text_hash", "entity").agg(F.count("*").alias("copies"))

    def count_with_min_support(
        df: DataFrame, keys: list[str], count_column: str
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias(count_column), F.count("*").alias("texts")
        )
        return materialize(counts.filter(F.col("texts") >= min_texts).drop("texts"))

    entity_counts = count_with_min_support(mentions, ["entity"], "with_entity")
    mentions = materialize(
        lookup_join(mentions, entity_counts, ["entity"], "left_semi")
    )
    text_terms = lookup_join(
        pii_documents,
        mentions.select("text_hash").distinct(),
        ["text_hash"],
        "left_semi",
    )
    text_terms = materialize(
        text_terms.select("text_hash", F.explode("terms").alias("term")).distinct()
    )
    pair_counts = count_with_min_support(
        tiled_join(mentions, text_terms, ["text_hash"]), ["entity", "term"], "together"
    )

    terms = documents.select(F.explode(_extract_terms_and_stems()).alias("term"))
    terms = terms.groupBy("term").agg(F.count("*").alias("with_term"))
    pair_stats = lookup_join(
        lookup_join(pair_counts, entity_counts, ["entity"]), terms, ["term"]
    )

    information_content = F.log(documents.count() / F.col("with_entity"))
    pmi = F.log(F.col("together") / F.col("with_term")) + information_content
    return pair_stats.groupBy("term").agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )


def _find_pii_spans() -> Column:
    """Find the PII spans in a text. A cheap pre-check lets most texts skip the four regex searches."""
    text = text_or_empty()
    return F.when(text.rlike("[0-9@]"), find_spans(text, PII_PATTERNS)).otherwise(
        F.array()
    )


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*"))


def _extract_terms() -> Column:
    return F.transform(
        F.array_distinct(F.regexp_extract_all(text_or_empty(), F.lit(TERM_PATTERN), 0)),
        lambda term: F.lower(term),
    )


def _extract_terms_and_stems() -> Column:
    return let(
        _extract_terms(), lambda terms: F.array_union(terms, F.transform(terms, _stem))
    )


def _extract_entities_and_terms(mentions: Column) -> Column:
    """Return a single-struct array of the text's distinct ``entities`` and ``terms``, or null if it has no PII."""

    def extract_entities(characters: Column) -> Column:
        def hash_entity(mention: Column) -> Column:
            value = slice_characters(characters, mention["start"], mention["end"])
            value = F.when(
                mention["kind"].isin("card", "phone"), _extract_digits(value)
            ).otherwise(F.lower(value))
            return F.xxhash64(mention["kind"], value)

        return F.array_distinct(F.transform(mentions, hash_entity))

    row = F.struct(
        let(F.split(text_or_empty(), ""), extract_entities).alias("entities"),
        _extract_terms_and_stems().alias("terms"),
    )
    return F.when(F.size(mentions) > 0, F.array(row))


def _extract_non_email_terms(mentions: Column) -> Column:
    """Extract a text's terms, excluding those inside email addresses."""
    email_pattern = PII_PATTERNS[0]
    mask_spans = F.transform(
        F.filter(mentions, lambda mention: mention["kind"] == email_pattern.kind),
        lambda mention: mention.withField(
            "replacement", F.repeat(F.lit(" "), mention["end"] - mention["start"])
        ),
    )
    masked_text = let(mask_spans, lambda spans: replace_spans(text_or_empty(), spans))
    return let(masked_text, lambda text: find_matches(text, TERM_PATTERN))


def _find_rewrite_spans(rewrites: Column, words: Column) -> Column:
    """Return a span for each word found by binary search in the sorted ``rewrites`` array."""

    def lookup_rewrite(term: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(rewrites, next_index)["term"] <= term, next_index
            ).otherwise(index)

        exponents = F.sequence(F.log2(F.size(rewrites)).cast("int"), F.lit(0))
        return F.aggregate(
            exponents,
            F.lit(0),
            advance,
            lambda index: F.when(rewrites[index]["term"] == term, rewrites[index]),
        )

    def find_word_span(word: Column) -> Column:
        def build_span(rewrite: Column) -> Column:
            return F.when(
                rewrite.isNotNull(),
                span(
                    rewrite["kind"], word["start"], word["end"], rewrite["replacement"]
                ),
            )

        return let(let(F.lower(word["value"]), lookup_rewrite), build_span)

    return F.array_compact(F.transform(words, find_word_span))
