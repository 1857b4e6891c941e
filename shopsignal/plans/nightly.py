"""Nightly batch scoring: train and save the purchase model once, then apply it as new events arrive.

``rating`` is the raw affinity, which, unlike a fitted score, is comparable across nightly runs.
"""

from dataclasses import asdict
from datetime import date, timedelta
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS
from shopsignal.operators.classifiers import (
    DEFAULT_CLASSIFIER,
    Classifier,
    ClassifierName,
    Training,
    draw_training_sample,
    fit_classifier,
)
from shopsignal.operators.features import PAIR_FEATURES
from shopsignal.operators.joins import union_all
from shopsignal.operators.ranking import rank_pairs
from shopsignal.operators.rules import TRIM_FRACTIONS
from shopsignal.operators.snapshots import SNAPSHOT_PAIR, Snapshots
from shopsignal.operators.stored_models import load_classifier, save_classifier
from shopsignal.plans.datasets import build_training_pairs
from shopsignal.plans.ingest import read_delivered_lines
from shopsignal.plans.purchase_model import SUBMISSION_LENGTH
from shopsignal.plans.schedule import HISTORY_DAYS, LAST_DAY, TRAINING_DAYS
from shopsignal.plans.tuning import (
    RATING_DECIMALS,
    TuningFilter,
    build_flagged_pairs,
    tune_purchase_model,
)
from shopsignal.session import run_concurrently
from shopsignal.sources.exports import read_predictions, write_predictions
from shopsignal.sources.files import list_names_descending
from shopsignal.sources.schemas import SchemaError
from shopsignal.sources.tables import scan_item_catalog, read_valid_events
from shopsignal.sources.text import (
    select_valid_events,
    parse_behavior_lines,
    select_malformed_lines,
)
from shopsignal.sources.versions import new_version, iter_published_versions
from shopsignal.workspace import checkpoint, materialize, measured, new_scratch_path


def nightly_purchase_scoring(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    last_day: date = LAST_DAY,
    training: Training = Training(),
) -> DataFrame:
    """Train on the log's last day, then score the next two days, adding delivered events for the second."""
    folder = folder or new_scratch_path(spark, "nightly")
    train_purchase_model(spark, source, folder, as_of=last_day, training=training)
    score_purchases(spark, source, folder, as_of=last_day + timedelta(days=1))
    return score_purchases(
        spark, source, folder, as_of=last_day + timedelta(days=2), with_lines=True
    )


def train_purchase_model(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    as_of: date = LAST_DAY,
    training_days: int = TRAINING_DAYS,
    classifier: ClassifierName = DEFAULT_CLASSIFIER,
    training: Training = Training(),
) -> DataFrame:
    """Train with the purchases on ``as_of`` as labels, save the model to ``folder``, and return the sample counts."""
    examples = build_training_pairs(
        read_valid_events(spark, source), Snapshots(as_of, training_days), "affinity"
    )
    sample = draw_training_sample(examples, SNAPSHOT_PAIR, PAIR_FEATURES, training)
    model = fit_classifier(sample, classifier, training)
    save_classifier(
        spark,
        model,
        f"{folder}/model",
        trained_on=as_of,
        kind=classifier,
        **asdict(training),
    )
    return spark.range(1).select(
        *(F.lit(count).alias(name) for name, count in sample.counts._asdict().items())
    )


def score_purchases(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    as_of: date = LAST_DAY + timedelta(days=1),
    with_lines: bool = False,
    deliveries: str | None = None,
) -> DataFrame:
    """Score the catalog pairs for ``as_of`` with the model in ``folder``, and return the saved scores for all dates.

    Events from the CSV files at ``deliveries``, or from the ``behavior_lines`` table if ``with_lines`` is set, are
    unioned with the log. Malformed lines are written to the run's ``quarantine`` directory. The model is not refitted,
    and a rerun replaces only that date's output. If the model was tuned with a candidate filter, pairs that fail
    the filter are predicted 0.
    """
    model, metadata = _load_model(spark, folder)
    with new_version(spark, f"{folder}/nights/{as_of}") as version_dir:
        lines = (
            read_delivered_lines(spark, source, deliveries)
            if with_lines or deliveries
            else None
        )
        _classify(spark, source, as_of, lines, version_dir, model, metadata).drop(
            "passes"
        ).write.parquet(f"{version_dir}/scores")

    date_dirs = (
        f"{folder}/nights/{name}"
        for name in list_names_descending(spark, f"{folder}/nights")
    )
    latest_versions = filter(
        None,
        (
            next(iter_published_versions(spark, date_dir), None)
            for date_dir in date_dirs
        ),
    )
    return spark.read.parquet(
        *(f"{version_dir}/scores" for version_dir in latest_versions)
    )


def nightly_purchase_submission(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    output: str | None = None,
    last_day: date = LAST_DAY,
    length: int = SUBMISSION_LENGTH,
) -> DataFrame:
    """Tune and save the model, then export the next two days' predictions, adding delivered events for the second."""
    folder, output = folder or new_scratch_path(
        spark, "tuned"
    ), output or new_scratch_path(spark, "submissions")
    train_on, validate_on, first_day, second_day = (
        last_day + timedelta(days=offset) for offset in (-2, -1, 1, 2)
    )
    tune_purchase_model(
        spark,
        source,
        folder=folder,
        train_on=train_on,
        validate_on=validate_on,
        hold_out=last_day,
        length=length,
    )
    submissions = run_concurrently(
        spark,
        lambda: submit_purchases(
            spark, source, folder, output, as_of=first_day, length=length
        ),
        lambda: submit_purchases(
            spark,
            source,
            folder,
            output,
            as_of=second_day,
            length=length,
            with_lines=True,
        ),
    )
    return union_all(*submissions)


def submit_purchases(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str,
    *,
    as_of: date = LAST_DAY + timedelta(days=1),
    length: int = SUBMISSION_LENGTH,
    with_lines: bool = False,
    deliveries: str | None = None,
) -> DataFrame:
    """Export the top-rated predicted purchases for ``as_of``, using the model in ``folder`` and its candidate filter.

    The pairs are published as CSV, in rank order, to a new version of ``output/AS_OF``, so a rerun replaces only
    that date's output. Each returned row includes the model's settings, the number of pairs that passed the filter
    (``screened``) and how many of those were predicted positive (``candidates``). The model is not refitted.
    Deliveries are handled as in ``score_purchases``.
    """
    model, metadata = _load_model(spark, folder)
    with new_version(spark, f"{output}/{as_of}") as version_dir:
        lines = (
            read_delivered_lines(spark, source, deliveries)
            if with_lines or deliveries
            else None
        )
        filtered = _classify(
            spark, source, as_of, lines, version_dir, model, metadata
        ).filter("passes")
        filtered, counts = measured(
            checkpoint, filtered, F.count("*"), F.count_if(F.col("prediction") == 1)
        )
        ranked = checkpoint(
            rank_pairs(
                filtered.filter("prediction = 1"), "rating", length, RATING_DECIMALS
            )
        )
        write_predictions(ranked, f"{version_dir}/pairs")
    metadata_cols = {
        "negative_pct": F.round(100 * F.lit(metadata.get("negative_rate"))).cast("int"),
        "max_depth": F.lit(metadata.get("max_depth")).cast("int"),
        "screen": F.lit(metadata["screen"]),
        **{
            name: F.lit(count).cast("long")
            for name, count in zip(("screened", "candidates"), counts, strict=True)
        },
    }
    return ranked.select("as_of", "rank", *USER_ITEM_KEYS, "rating").withColumns(
        metadata_cols
    )


def read_submission(
    spark: SparkSession, output: str, *, as_of: date = LAST_DAY + timedelta(days=1)
) -> DataFrame:
    """Read the latest export for ``as_of`` that ``submit_purchases`` published to ``output``."""
    latest_version = next(iter_published_versions(spark, f"{output}/{as_of}"), None)
    if latest_version is None:
        raise SchemaError(f"{output} holds no export for {as_of}")
    return read_predictions(spark, f"{latest_version}/pairs")


def _load_model(spark: SparkSession, folder: str) -> tuple[Classifier, dict[str, Any]]:
    """Load the saved model and its metadata, which always includes a valid ``screen`` and its ``shares``."""
    model, metadata = load_classifier(spark, f"{folder}/model", PAIR_FEATURES)
    metadata = {"screen": "none", "shares": TRIM_FRACTIONS, **metadata}
    if metadata["screen"] not in get_args(TuningFilter):
        raise SchemaError(
            f"the model in {folder} was tuned behind the unknown screen {metadata['screen']!r}"
        )
    return model, metadata


def _classify(
    spark: SparkSession,
    source: str,
    as_of: date,
    lines: DataFrame | None,
    night: str,
    model: Classifier,
    facts: dict[str, Any],
) -> DataFrame:
    """Return each catalog pair's ``prediction`` and whether it ``passes`` the candidate filter.

    ``facts`` is the model's metadata. Malformed lines are quarantined under the run's output directory, ``night``.
    """
    snapshot = Snapshots(as_of, HISTORY_DAYS)
    filter_name = facts["screen"]
    events = snapshot.history_period.of(read_valid_events(spark, source))
    if lines is not None:
        parsed = materialize(parse_behavior_lines(lines))
        select_malformed_lines(parsed).write.parquet(f"{night}/quarantine")
        delivered = select_valid_events(parsed).drop("file_name")
        events = events.select(*delivered.columns).union(delivered)
    trim_fractions = facts["shares"] if filter_name == "trimmed_users" else None
    pairs = build_flagged_pairs(
        events, scan_item_catalog(spark, source), snapshot, trim_fractions
    )
    passthrough_cols = (*SNAPSHOT_PAIR, "event_cnt", "rating", "passes")
    classified = model.classify(
        pairs.withColumn("passes", F.col(filter_name)), passthrough_cols
    )
    return classified.withColumn("prediction", F.expr("if(passes, prediction, 0)"))


JOBS = (
    nightly_purchase_scoring,
    train_purchase_model,
    score_purchases,
    nightly_purchase_submission,
    submit_purchases,
    read_submission,
)
