"""Build a training mix from a raw corpus: language filtering, deduplication, decontamination, redaction and mixing.

Each stage takes a session, the previous stage's output, and the source directory containing the other tables.
All stages except the last preserve the input columns, regardless of their names. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.contamination import find_contamination
from shopsignal.llm.documents import read_benchmark, read_documents
from shopsignal.llm.language import fit_language_model, identify_languages
from shopsignal.llm.mixing import (
    SOURCE_WEIGHTS,
    assign_round_robin_weights,
    materialize_mix,
    plan_mix,
)
from shopsignal.llm.near_duplicates import drop_near_duplicates
from shopsignal.llm.secret_scan import scan_secrets
from shopsignal.workspace import delete_materialized, materialize

logger = logging.getLogger("shopsignal.corpus_pipeline")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between the corpus's labeled languages.

    Language tags are normalized for case, whitespace and region, so ``en``, ``EN`` and ``en-GB`` are equivalent. Rows
    are not dropped for a null or incorrect ``lang``, and duplicate rows are either all kept or all dropped.
    """
    normalized_lang = F.nullif(
        F.regexp_extract(F.lower("lang"), r"^\s*([^\s_-]*)", 1), F.lit("")
    )
    model = fit_language_model(docs.withColumn("lang", normalized_lang))
    return (
        identify_languages(_pack_rows(docs), model)
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the source's ``benchmark`` table. Null and empty texts are kept."""
    return (
        find_contamination(_pack_rows(docs), read_benchmark(spark, sf_dir))
        .filter("NOT contaminated")
        .select("row.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in each text and update its ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    n_chars = F.when(F.size("spans") > 0, F.length("redacted_text")).otherwise(
        F.col("row.n_chars")
    )
    redacted_row = (
        F.col("row")
        .withField("text", F.col("redacted_text"))
        .withField("n_chars", n_chars)
    )
    return (
        scan_secrets(_pack_rows(docs)).select(redacted_row.alias("row")).select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by ``SOURCE_WEIGHTS`` into text chunks ordered by ``slot`` and ``place``, preserving the word total.

    A null source is treated as the last source, duplicate rows count separately, and texts without words produce no
    chunks. Documents are ordered by a hash of their id and text, so only identical documents can tie.
    """
    return materialize_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source's ``documents`` table. An empty corpus produces an empty mix.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor recomputes
    only part of one stage. Each intermediate result is deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        logger.info(
            "%s took %d rows and gave %d", name, input_docs.count(), docs.count()
        )
        delete_materialized(input_docs)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns into a ``row`` struct so output columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
