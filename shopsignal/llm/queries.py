"""Report queries that run each operator over a full corpus with its production settings.

Each query takes a Spark session and a source containing ``documents`` and, where required, ``labels`` or
``benchmark``. Document-level reports contain counts, offsets and digests instead of raw text, so they are small
and safe to share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.collocations import mine_collocations
from shopsignal.llm.contamination import find_contamination
from shopsignal.llm.documents import (
    select_with_keys,
    read_benchmark,
    read_documents,
    read_labels,
    text_or_empty,
)
from shopsignal.llm.fingerprints import add_fingerprints, compare_versions
from shopsignal.llm.language import fit_language_model, identify_languages
from shopsignal.llm.licenses import scan_licenses
from shopsignal.llm.manifest import (
    build_manifest,
    load_manifest,
    store_manifest,
    verify_documents,
)
from shopsignal.llm.mixing import SOURCE_WEIGHTS, assign_round_robin_weights, plan_mix
from shopsignal.llm.near_duplicates import find_near_duplicates
from shopsignal.llm.personal_data import PII_PATTERNS, sanitize
from shopsignal.llm.quality import apply_quality_rules
from shopsignal.llm.repeats import remove_repeats
from shopsignal.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from shopsignal.llm.spans import SpanPattern, format_spans
from shopsignal.llm.text_cnn import train_text_cnn
from shopsignal.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    cross_fit_scores,
    flag_toxic,
    score_toxicity,
    sample_toxicity_examples,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.workspace import materialize


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. One fifth are ``held_out`` of training and calibration for evaluation.

    ``predicted`` uses the default threshold, and ``flagged`` uses the threshold calibrated for the document's
    language. Calibration uses all remaining labels, each scored by a model that was not trained on its text.
    """
    is_holdout = _fold_index(5) == 0
    documents = read_documents(spark, source)
    labels_df = read_labels(spark, source).filter(~is_holdout)
    examples = sample_toxicity_examples(documents, labels_df)
    scored_df = materialize(
        select_with_keys(
            score_toxicity(documents, train_text_cnn(examples)), "lang", "score"
        )
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    flagged_df = flag_toxic(
        scored_df,
        calibrate_thresholds(cross_fit_scores(scored_df, examples), labels_df),
    )
    return flagged_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One quarter are ``held_out`` of training for evaluation."""
    documents = read_documents(spark, source)
    is_holdout = _fold_index(4) == 2
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list each match as ``item_id:start:end``."""
    formatted_matches = F.transform(
        "matches", lambda m: F.concat_ws(":", m["item_id"], m["start"], m["end"])
    )
    return find_contamination(
        read_documents(spark, source), read_benchmark(spark, source)
    ).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_matches"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(formatted_matches, ",").alias("matches"),
    )


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_documents(spark, source)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark one document per cluster to keep."""
    return find_near_duplicates(read_documents(spark, source)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Locate PII in each document: email and IP addresses, card and phone numbers, and terms that reveal them."""
    return sanitize(read_documents(spark, source)).select(
        "doc_id", *_span_summary_columns(PII_PATTERNS)
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Locate each document's passwords, tokens and keys."""
    return scan_secrets(read_documents(spark, source)).select(
        "doc_id", *_span_summary_columns(SECRET_PATTERNS)
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report quality metrics. A document is ``kept`` unless it is short, repetitive or mostly source boilerplate."""
    return apply_quality_rules(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the licenses declared in each document, with the ids of the matching sentences."""
    return scan_licenses(read_documents(spark, source)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        "n_unknown_sentences",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word allocation and slots in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    documents = read_documents(spark, source)
    mix = plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
        "n_slots",
    )


def top_collocations(
    spark: SparkSession, source: str, *, length: int = 2000, min_count: int = 30
) -> DataFrame:
    """List the top-scoring collocations of two to four words per language, with the counts used to score them."""
    return mine_collocations(read_documents(spark, source), length, min_count=min_count)


def publish_manifest(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write the corpus's Merkle manifest to ``folder``, and return each source's size and subroot with the root."""
    store_manifest(build_manifest(read_documents(spark, source)), folder)
    return (
        load_manifest(spark, folder)
        .subroots()
        .select("source", "documents", "subroot", "root")
    )


def audit_documents(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Classify documents as ``intact``, ``changed``, ``unlisted`` or ``missing`` against the stored manifest."""
    documents = read_documents(spark, source)
    manifest = load_manifest(spark, folder)
    status = (
        F.when(F.col("verified"), "intact")
        .when(F.isnull("leaf"), "unlisted")
        .otherwise("changed")
    )
    missing_df = lookup_join(
        manifest.documents.level(0),
        documents.select("doc_id").distinct(),
        ["doc_id"],
        "left_anti",
    )
    present_df = verify_documents(documents, manifest).select(
        "doc_id", status.alias("status")
    )
    return present_df.union(missing_df.select("doc_id", F.lit("missing")))


def document_fingerprints(
    spark: SparkSession, source: str, *, earlier: str | None = None
) -> DataFrame:
    """Fingerprint each document. If ``earlier`` is the path of a previous report, add the similarity to it."""
    report_df = add_fingerprints(read_documents(spark, source)).select(
        "doc_id", "fingerprint"
    )
    return (
        compare_versions(spark.read.parquet(earlier), report_df)
        if earlier
        else report_df
    )


def _fold_index(folds: int) -> Column:
    """Hash ``doc_id`` to a zero-based fold index. Null ids get -1 and belong to no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def _span_summary_columns(patterns: Sequence[SpanPattern]) -> list[Column]:
    """Return columns for the span count per pattern, a digest of those spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in patterns]
    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


JOBS = (
    toxicity_scores,
    personal_data_spans,
    language_predictions,
    benchmark_contamination,
    secret_spans,
    repeated_strings,
    quality_verdicts,
    license_findings,
    near_duplicate_groups,
    source_mix,
    top_collocations,
    publish_manifest,
    audit_documents,
    document_fingerprints,
)
