"""Feature selection and hyperparameter tuning jobs for the purchase model."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import partial
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS, USER_KEYS
from shopsignal.operators.anova import compute_feature_anova
from shopsignal.operators.classifiers import (
    Classifier,
    Training,
    classify_together,
    draw_training_sample,
    fit_classifier,
)
from shopsignal.operators.features import PAIR_FEATURES, Rating
from shopsignal.operators.joins import lookup_join, union_all
from shopsignal.operators.metrics import with_ratios
from shopsignal.operators.ranking import get_top_k_per_group
from shopsignal.operators.rules import (
    CANDIDATE_FILTERS,
    TRIM_FRACTIONS,
    CandidateFilter,
    compute_purchase_measures,
    passes_filters,
    trim_users,
)
from shopsignal.operators.sampling import in_balanced_sample
from shopsignal.operators.snapshots import SNAPSHOT_PAIR, Snapshots, with_labels
from shopsignal.operators.stored_models import save_classifier
from shopsignal.options import require_choice
from shopsignal.plans.datasets import (
    get_catalog_purchases,
    load_pair_dataset,
    prepare_pair_dataset,
    build_scoring_pairs,
    save_pair_dataset,
    build_training_pairs,
)
from shopsignal.plans.purchase_model import SUBMISSION_LENGTH
from shopsignal.plans.schedule import (
    HISTORY_DAYS,
    LAST_DAY,
    TRAINING_DAYS,
    build_schedule,
)
from shopsignal.session import run_concurrently
from shopsignal.sources.tables import scan_item_catalog, read_valid_events
from shopsignal.workspace import checkpoint, materialize, new_scratch_path

TuningFilter = Literal["none", CandidateFilter, "trimmed_users"]

RATING_DECIMALS = 9

_TRIAL_KEYS = ("negative_pct", "max_depth", "screen")


def pair_feature_anova(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Save the backtest pair dataset to ``folder`` and measure how well each feature separates the classes."""
    dataset = prepare_pair_dataset(
        spark, source, build_schedule("backtest", last_day), "affinity"
    )
    return stored_feature_anova(
        spark, save_pair_dataset(dataset, folder, "backtest", "affinity")
    )


def stored_feature_anova(
    spark: SparkSession, folder: str, *, rating: Rating = "affinity"
) -> DataFrame:
    """Compute the ANOVA F statistic and the training and scoring means of each feature in a saved pair dataset."""
    dataset = load_pair_dataset(spark, folder, "backtest", rating)
    return compute_feature_anova(dataset.training, dataset.score, PAIR_FEATURES)


def tune_purchase_model(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    train_on: date = LAST_DAY - timedelta(days=2),
    validate_on: date = LAST_DAY - timedelta(days=1),
    hold_out: date = LAST_DAY,
    negative_pcts: Sequence[int] = (4, 20),
    max_depths: Sequence[int] = (4, 20),
    trees: int = 10,
    screens: Sequence[TuningFilter] = ("none", "never_bought", "open_cart"),
    shares: Sequence[float] = TRIM_FRACTIONS,
    length: int = SUBMISSION_LENGTH,
) -> DataFrame:
    """Run a grid search over the negative sampling rate, tree depth and candidate filter.

    Each boosted model is trained once and evaluated with every filter in ``screens`` on the validation and holdout
    days. The trial with the best validation F1 is flagged ``chosen``, with ties broken by the smallest settings.
    Its model and filter are saved to ``folder`` for the nightly jobs. ``shares`` holds the trim fractions for the
    ``trimmed_users`` filter.
    """
    if not train_on < validate_on < hold_out:
        raise ValueError(
            f"the days {train_on}, {validate_on} and {hold_out} overlap or are out of order"
        )
    for filter_name in screens:
        require_choice("screen", filter_name, TuningFilter)
    events = read_valid_events(spark, source)
    catalog = scan_item_catalog(spark, source)
    examples = build_training_pairs(
        events, Snapshots(train_on, TRAINING_DAYS), "affinity"
    )
    examples = checkpoint(
        examples.filter(in_balanced_sample(SNAPSHOT_PAIR, max(negative_pcts) / 100))
    )
    grid = {
        (pct, depth): Training(pct / 100, trees, depth)
        for pct, depth in product(negative_pcts, max_depths)
    }

    def fit_models(pct: int) -> dict[tuple[int, int], Classifier]:
        sample = draw_training_sample(
            examples, SNAPSHOT_PAIR, PAIR_FEATURES, Training(pct / 100)
        )
        # Checkpoint so the sample is sorted once rather than on every pass of every model.
        sample = replace(sample, rows=checkpoint(sample.rows))
        fit_tasks = (
            partial(fit_classifier, sample, "boosted_trees", grid[pct, depth])
            for depth in max_depths
        )
        return dict(
            zip(
                product([pct], max_depths),
                run_concurrently(spark, *fit_tasks),
                strict=True,
            )
        )

    def prepare_eval_data(day: date) -> tuple[DataFrame, DataFrame]:
        snapshot = Snapshots(day, HISTORY_DAYS)
        pairs = build_flagged_pairs(
            events, catalog, snapshot, shares if "trimmed_users" in screens else None
        )
        return pairs, checkpoint(get_catalog_purchases(events, catalog, snapshot))

    def evaluate(stage: str, pairs: DataFrame, truth: DataFrame) -> DataFrame:
        return _score_trials(pairs, truth, models, sorted(set(screens)), length).select(
            F.lit(stage).alias("stage"), "*"
        )

    # Training leaves cores idle between its many short jobs, so prepare the validation and holdout data concurrently.
    prepare_tasks = partial(prepare_eval_data, validate_on), partial(
        prepare_eval_data, hold_out
    )
    validation, holdout, *fitted = run_concurrently(
        spark, *prepare_tasks, *(partial(fit_models, pct) for pct in negative_pcts)
    )
    models = {
        params: model
        for models_for_rate in fitted
        for params, model in models_for_rate.items()
    }
    stage_metrics = run_concurrently(
        spark,
        partial(evaluate, "validation", *validation),
        partial(evaluate, "holdout", *holdout),
    )
    trials = materialize(union_all(*stage_metrics))
    pct, depth, filter_name = (
        trials.filter("stage = 'validation'")
        .orderBy(F.desc("f1"), *_TRIAL_KEYS)
        .select(*_TRIAL_KEYS)
        .first()
    )
    metadata = {
        "trained_on": train_on,
        "kind": "boosted_trees",
        "screen": filter_name,
        "shares": list(shares),
    }
    metadata |= asdict(grid[pct, depth])
    save_classifier(
        spark,
        models[pct, depth],
        f"{folder or new_scratch_path(spark, 'tuned')}/model",
        **metadata,
    )
    is_chosen = (
        (F.col("negative_pct") == pct)
        & (F.col("max_depth") == depth)
        & (F.col("screen") == filter_name)
    )
    return trials.withColumn("chosen", is_chosen)


def build_flagged_pairs(
    events: DataFrame,
    catalog: DataFrame,
    snapshot: Snapshots,
    shares: Sequence[float] | None,
) -> DataFrame:
    """Build a snapshot's scoring pairs with ``event_cnt`` and a boolean column per candidate filter.

    The ``trimmed_users`` column is added only if ``shares`` is provided.
    """
    flags = {
        "none": F.lit(True),
        **{
            filter_name: passes_filters([filter_name])
            for filter_name in CANDIDATE_FILTERS
        },
    }
    pairs = build_scoring_pairs(
        events, catalog, snapshot, "affinity", keep=["event_cnt"]
    ).withColumns(flags)
    if shares is None:
        return pairs
    likely_buyers = trim_users(
        compute_purchase_measures(snapshot.history(events)), shares=shares
    )
    flagged = lookup_join(
        pairs,
        likely_buyers.selectExpr(*USER_KEYS, "true AS trimmed_users"),
        USER_KEYS,
        "left",
    )
    return flagged.fillna(False, ["trimmed_users"])


def _score_trials(
    pairs: DataFrame,
    truth: DataFrame,
    models: Mapping[tuple[int, int], Classifier],
    screens: Sequence[str],
    length: int,
) -> DataFrame:
    """Compute counts and F1 for each model and filter combination in a single pass over the pair features."""
    models_by_col = {f"class_{i}": model for i, model in enumerate(models.values())}
    trial_exprs = []
    for prediction_col, (pct, depth) in zip(models_by_col, models, strict=True):
        for filter_name in screens:
            flags_sql = f"{filter_name} AS passes, {filter_name} AND {prediction_col} = 1 AS is_candidate"
            trial_exprs.append(
                f"struct({pct} AS negative_pct, {depth} AS max_depth, '{filter_name}' AS screen, {flags_sql})"
            )
    classified = checkpoint(
        with_labels(
            classify_together(
                models_by_col, pairs, [*USER_ITEM_KEYS, "rating", *screens]
            ),
            truth,
            USER_ITEM_KEYS,
        )
    )
    # Pad with a row of nulls so every trial has a result even if there are no pairs to score.
    padded = union_all(classified, pairs.sparkSession.range(1))
    trial_rows = padded.selectExpr(
        *USER_ITEM_KEYS, "rating", "label", f"inline(array({', '.join(trial_exprs)}))"
    )

    sort_order = [F.round("rating", RATING_DECIMALS).desc(), *USER_ITEM_KEYS]
    top_pairs = get_top_k_per_group(
        trial_rows.filter("is_candidate"), _TRIAL_KEYS, sort_order, length
    )
    top_pairs = top_pairs.selectExpr(*_TRIAL_KEYS, "label AS hit")
    count_exprs = (
        "count(user_id) AS scored",
        "count_if(passes) AS screened",
        "count_if(is_candidate) AS candidates",
    )
    outcome_exprs = (
        "count(hit) AS predicted",
        f"{truth.count()}L AS actual",
        "count_if(hit = 1) AS hits",
    )
    totals = (
        union_all(trial_rows, top_pairs)
        .groupBy(*_TRIAL_KEYS)
        .agg(*map(F.expr, count_exprs + outcome_exprs))
    )
    return with_ratios(totals).drop("precision", "recall")


JOBS = (pair_feature_anova, stored_feature_anova, tune_purchase_model)
