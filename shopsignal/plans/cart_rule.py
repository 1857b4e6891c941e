"""Jobs for the abandoned-cart rule, which predicts that past buyers will purchase yesterday's abandoned cart items."""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import CART, USER_ITEM_KEYS, has_behavior
from shopsignal.operators.catalog import get_catalog_ids
from shopsignal.operators.joins import cross_join_totals
from shopsignal.operators.metrics import (
    evaluate,
    evaluate_snapshots,
    count_matches,
    with_ratios,
)
from shopsignal.operators.rules import CartRule
from shopsignal.operators.snapshots import Snapshots
from shopsignal.plans.datasets import get_catalog_purchases
from shopsignal.plans.ingest import read_delivered_lines
from shopsignal.plans.schedule import HISTORY_DAYS, LAST_DAY, Mode, build_schedule
from shopsignal.sources.datasets import Dataset, load_dataset, save_dataset
from shopsignal.sources.exports import read_predictions, write_predictions
from shopsignal.sources.tables import scan_item_catalog, read_valid_events
from shopsignal.sources.text import select_valid_events, parse_behavior_lines
from shopsignal.workspace import new_scratch_path

CART_RULE = CartRule()

# The cart-rule dataset contains only the rule's three features. Any full pair dataset can be used instead.
DatasetKind = Literal["cart-rule", "pairs-als", "pairs-affinity", "pairs-none"]


def abandoned_cart_rule(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = LAST_DAY,
    history_days: int = HISTORY_DAYS,
    cart_days: int = CART_RULE.cart_days,
    buyer_days: int = CART_RULE.buyer_days,
) -> DataFrame:
    """Return the catalog user-item pairs predicted to be purchased on ``as_of``, with the rule's features."""
    rule = CartRule(cart_days, buyer_days)
    history = Snapshots(as_of, history_days).history(read_valid_events(spark, source))
    candidates = rule.candidates(
        rule.evidence(history), scan_item_catalog(spark, source)
    )
    return rule.predict(candidates).select(*USER_ITEM_KEYS, *rule.features)


def cart_rule_backtest(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Save the rule's backtest dataset to ``folder`` and evaluate the rule on the holdout day."""
    return backtest_stored_rule(
        spark, _save_rule_dataset(spark, source, "backtest", folder, last_day)
    )


def backtest_stored_rule(
    spark: SparkSession, folder: str, *, kind: DatasetKind = "cart-rule"
) -> DataFrame:
    """Evaluate the rule on a saved dataset, with one row per ground truth unit: ``pairs`` and ``events``."""
    dataset = _load_rule_dataset(spark, folder, kind, "backtest")
    counts = cross_join_totals(
        evaluate(
            CART_RULE.predict(dataset.score), dataset.truth, USER_ITEM_KEYS
        ).select("predicted", "actual", "hits"),
        dataset.truth.selectExpr("coalesce(sum(purchases), 0) AS events"),
    )
    counts_by_unit = counts.selectExpr(
        "predicted",
        "hits",
        "stack(2, 'pairs', actual, 'events', events) AS (truth_unit, actual)",
    )
    return with_ratios(
        counts_by_unit.select("truth_unit", "predicted", "actual", "hits")
    )


def cart_rule_submission(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    output: str | None = None,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Save the rule's submission dataset to ``folder`` and export predictions for the day after the log ends."""
    return submit_stored_rule(
        spark,
        _save_rule_dataset(spark, source, "submission", folder, last_day),
        output=output,
    )


def submit_stored_rule(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    kind: DatasetKind = "cart-rule",
) -> DataFrame:
    """Apply the rule to a saved submission dataset and write the predicted pairs to ``output`` as CSV."""
    predictions = CART_RULE.predict(
        _load_rule_dataset(spark, folder, kind, "submission").score
    )
    return write_predictions(
        predictions.hint("rebalance"), output or new_scratch_path(spark, "predictions")
    )


def cart_rule_rolling_backtest(
    spark: SparkSession, source: str, *, last_day: date = LAST_DAY, days: int = 14
) -> DataFrame:
    """Evaluate the rule on each of the log's last ``days`` days to show day-to-day variation in the metrics."""
    snapshots = Snapshots(last_day - timedelta(days=days - 1), HISTORY_DAYS, days)
    events = read_valid_events(spark, source)
    catalog = scan_item_catalog(spark, source)
    predictions = CART_RULE.predict(
        CART_RULE.candidates(CART_RULE.evidence(snapshots.history(events)), catalog)
    )
    return evaluate_snapshots(
        predictions,
        get_catalog_purchases(events, catalog, snapshots),
        USER_ITEM_KEYS,
        snapshots.dates,
    )


def score_submission_next_day(
    spark: SparkSession,
    source: str,
    *,
    predictions: str | None = None,
    deliveries: str | None = None,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Evaluate exported predictions against the event files delivered on the target date.

    If no ``predictions`` folder is given, the cart rule's predictions are exported first.
    """
    if predictions is None:
        predictions = new_scratch_path(spark, "predictions")
        cart_rule_submission(spark, source, output=predictions, last_day=last_day)
    events = select_valid_events(
        parse_behavior_lines(read_delivered_lines(spark, source, deliveries))
    )
    ground_truth = get_catalog_purchases(
        events,
        scan_item_catalog(spark, source),
        build_schedule("submission", last_day).scoring,
    )
    return evaluate(read_predictions(spark, predictions), ground_truth, USER_ITEM_KEYS)


def prediction_hits(
    spark: SparkSession, source: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Match the previous day's cart events to the holdout day's purchases, counting duplicates on both sides."""
    snapshot = Snapshots(last_day, history_days=1)
    events = read_valid_events(spark, source)
    cart_events = snapshot.history(events).filter(has_behavior(CART))
    return count_matches(
        cart_events, snapshot.purchases(events), USER_ITEM_KEYS
    ).filter(F.col("matched_times") > 0)


def _save_rule_dataset(
    spark: SparkSession, source: str, mode: Mode, folder: str | None, last_day: date
) -> str:
    folder = folder or new_scratch_path(spark, "datasets")
    snapshot = build_schedule(mode, last_day).scoring
    events = read_valid_events(spark, source)
    catalog = scan_item_catalog(spark, source)
    dataset = Dataset(
        training=None,
        score=CART_RULE.candidates(snapshot.history(events), catalog),
        catalog=get_catalog_ids(catalog),
        truth=get_catalog_purchases(events, catalog, snapshot),
    )
    save_dataset(dataset, f"{folder}/cart-rule/{mode}")
    return folder


def _load_rule_dataset(
    spark: SparkSession, folder: str, kind: DatasetKind, mode: Mode
) -> Dataset:
    return load_dataset(
        spark,
        f"{folder}/{kind}/{mode}",
        USER_ITEM_KEYS,
        CART_RULE.features,
        for_training=False,
    )


JOBS = (
    abandoned_cart_rule,
    cart_rule_backtest,
    backtest_stored_rule,
    cart_rule_submission,
    submit_stored_rule,
    cart_rule_rolling_backtest,
    score_submission_next_day,
    prediction_hits,
)
