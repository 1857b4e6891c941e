"""Jobs for the buyer model, which predicts whether a user will make a purchase the next day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS, USER_KEYS
from shopsignal.operators.classifiers import (
    DEFAULT_CLASSIFIER,
    ClassifierName,
    Training,
    draw_training_sample,
    fit_classifier,
)
from shopsignal.operators.features import USER_FEATURES
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.metrics import METRICS, evaluate_selections
from shopsignal.operators.snapshots import SNAPSHOT_USER, with_labels
from shopsignal.plans.cart_rule import CART_RULE
from shopsignal.plans.datasets import (
    get_catalog_purchases,
    load_user_dataset,
    save_user_dataset,
    prepare_user_dataset,
)
from shopsignal.plans.reporting import report
from shopsignal.plans.schedule import (
    LAST_DAY,
    USER_SNAPSHOTS,
    TrainingCalendar,
    build_schedule,
)
from shopsignal.sources.datasets import Dataset
from shopsignal.sources.exports import write_predictions
from shopsignal.sources.tables import scan_item_catalog, read_valid_events
from shopsignal.workspace import checkpoint, new_scratch_path


def predict_buying_users(
    spark: SparkSession,
    source: str,
    *,
    classifier: ClassifierName = DEFAULT_CLASSIFIER,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
    calendar: TrainingCalendar = TrainingCalendar(),
    training: Training = Training(),
) -> DataFrame:
    """Predict whether each recently active user buys on the holdout day, with the actual label in ``bought``."""
    dataset = prepare_user_dataset(
        spark, source, build_schedule("backtest", last_day, snapshots, calendar)
    )
    return _classify(dataset, classifier, training)


def buyer_model_backtest(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    classifier: ClassifierName = DEFAULT_CLASSIFIER,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
    calendar: TrainingCalendar = TrainingCalendar(),
    training: Training = Training(),
) -> DataFrame:
    """Save the backtest user dataset to ``folder`` and evaluate the model on the holdout day."""
    schedule = build_schedule("backtest", last_day, snapshots, calendar)
    folder = save_user_dataset(spark, source, schedule, folder, "backtest")
    return backtest_stored_users(
        spark, folder, classifier=classifier, training=training
    )


def backtest_stored_users(
    spark: SparkSession,
    folder: str,
    *,
    classifier: ClassifierName = DEFAULT_CLASSIFIER,
    training: Training = Training(),
) -> DataFrame:
    """Train on a stored user dataset and evaluate the predicted buyers against the ground truth."""
    dataset = load_user_dataset(spark, folder, "backtest")
    selection = {classifier: "prediction = 1"}
    metrics = evaluate_selections(
        _classify(dataset, classifier, training),
        dataset.truth,
        USER_KEYS,
        "model",
        selection,
    )
    return metrics.select(
        "scored", "predicted", "actual", "reachable", "hits", "precision", "recall"
    )


def buyer_model_submission(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    output: str | None = None,
    classifier: ClassifierName = DEFAULT_CLASSIFIER,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
    calendar: TrainingCalendar = TrainingCalendar(),
    training: Training = Training(),
) -> DataFrame:
    """Save the submission user dataset to ``folder`` and export predicted buyers for the day after the log ends."""
    schedule = build_schedule("submission", last_day, snapshots, calendar)
    folder = save_user_dataset(spark, source, schedule, folder, "submission")
    return submit_stored_users(
        spark, folder, output=output, classifier=classifier, training=training
    )


def submit_stored_users(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    classifier: ClassifierName = DEFAULT_CLASSIFIER,
    training: Training = Training(),
) -> DataFrame:
    """Train on a stored submission dataset and write the predicted buyers to ``output`` as CSV."""
    buyers = _classify(
        load_user_dataset(spark, folder, "submission"), classifier, training
    ).filter("prediction = 1")
    return write_predictions(
        buyers, output or new_scratch_path(spark, "buyers"), USER_KEYS
    )


def buyer_gated_cart_rule(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = LAST_DAY,
    training: Training = Training(),
) -> DataFrame:
    """Add past-buyer and predicted-buyer flags to each open cart, and report the metrics of filtering on each flag."""
    snapshot = build_schedule("backtest", last_day).scoring
    events = read_valid_events(spark, source)
    catalog = scan_item_catalog(spark, source)
    history = CART_RULE.evidence(snapshot.history(events))
    ground_truth = get_catalog_purchases(events, catalog, snapshot)
    open_carts = with_labels(
        CART_RULE.candidates(history, catalog).filter(CART_RULE.open_cart()),
        ground_truth,
        USER_ITEM_KEYS,
    )
    predictions = predict_buying_users(
        spark, source, last_day=last_day, training=training
    ).select(*USER_KEYS, "prediction")
    flagged = checkpoint(
        lookup_join(open_carts, predictions, USER_KEYS).select(
            *USER_ITEM_KEYS,
            CART_RULE.past_buyer().alias("past_buyer"),
            (F.col("prediction") == 1).alias("predicted_buyer"),
            (F.col("label") == 1).alias("bought"),
        )
    )
    filters = {flag: flag for flag in ("past_buyer", "predicted_buyer")}
    report(
        "open carts",
        evaluate_selections(
            flagged, ground_truth, USER_ITEM_KEYS, "gate", filters
        ).select("gate", *METRICS),
    )
    return flagged


def _classify(
    dataset: Dataset, classifier: ClassifierName, training: Training
) -> DataFrame:
    sample = draw_training_sample(
        dataset.training, SNAPSHOT_USER, USER_FEATURES, training
    )
    model = fit_classifier(sample, classifier, training)
    return model.classify(dataset.score, (*USER_KEYS, "label")).selectExpr(
        *USER_KEYS, "prediction", "label AS bought"
    )


JOBS = (
    predict_buying_users,
    buyer_model_backtest,
    backtest_stored_users,
    buyer_model_submission,
    submit_stored_users,
    buyer_gated_cart_rule,
)
