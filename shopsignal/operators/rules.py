"""Heuristic rules for predicting purchases and filtering candidates."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.affinity import affinity_score
from shopsignal.functions.behavior import (
    CART,
    USER_ITEM_KEYS,
    PURCHASE,
    USER_KEYS,
    behavior_counts,
    conversion_rate,
    has_behavior,
)
from shopsignal.functions.numbers import ratio_or_zero
from shopsignal.operators import activity
from shopsignal.operators.catalog import restrict_to_catalog
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ranking import keep_top_fraction
from shopsignal.operators.snapshots import SNAPSHOT_PAIR, SNAPSHOT_USER, with_recency
from shopsignal.options import require_choice
from shopsignal.workspace import checkpoint

CandidateFilter = Literal["never_bought", "open_cart", "not_bought_once"]
CANDIDATE_FILTERS = get_args(CandidateFilter)
TRIM_MEASURES = ("purchase_cnt", "cart_conversion", "conversion")
TRIM_FRACTIONS = (0.9, 0.9, 0.9)


@dataclass(frozen=True)
class CartRule:
    """Predict that users with a purchase in the last ``buyer_days`` buy what they carted in the last ``cart_days``.

    The rule reads three pair feature columns, so it can be applied to any stored scoring set.
    """

    cart_days: int = 1
    buyer_days: int = 30

    @property
    def features(self) -> tuple[str, str, str]:
        """Column names for the pair's cart count, the pair's purchase count and the user's purchase-day count."""
        cart_window = f"{self.cart_days}d"
        buyer_window = f"{self.buyer_days}d"
        return (
            f"ui_cart_cnt_{cart_window}",
            f"ui_purchase_cnt_{cart_window}",
            f"u_purchase_days_{buyer_window}",
        )

    def open_cart(self) -> Column:
        """Return a predicate for pairs with a cart event and no purchase in the window, regardless of event order."""
        cart_col, purchase_col, _ = self.features
        return (F.col(cart_col) > 0) & (F.col(purchase_col) == 0)

    def past_buyer(self) -> Column:
        """Return a predicate for users with a purchase in the last ``buyer_days``."""
        return F.col(self.features[-1]) > 0

    def predict(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates predicted to be purchased."""
        return candidates.filter(self.open_cart() & self.past_buyer())

    def evidence(self, history: DataFrame) -> DataFrame:
        """Filter the history to the few events that can affect the rule: purchases and recent cart events."""
        is_recent_cart = has_behavior(CART) & (F.col("age_days") <= self.cart_days)
        return with_recency(history.filter(has_behavior(CART, PURCHASE))).filter(
            is_recent_cart | has_behavior(PURCHASE)
        )

    def candidates(self, history: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return each snapshot's catalog pairs with only the rule's features, scanning the events once."""
        cart_col, purchase_col, purchase_days_col = self.features
        cart_window_totals = activity.activity_totals(self.cart_days)
        buyer_window_totals = activity.activity_totals(self.buyer_days)
        purchase_date_cols = activity.active_date_columns("purchase", self.buyer_days)
        summary = activity.select_measures(
            activity.summarize(
                history, USER_ITEM_KEYS, sorted({self.cart_days, self.buyer_days})
            ),
            (*SNAPSHOT_PAIR, *purchase_date_cols),
            {
                cart_col: cart_window_totals["cart_cnt"],
                purchase_col: cart_window_totals["purchase_cnt"],
            },
        )
        pairs = checkpoint(restrict_to_catalog(summary, catalog))
        users = activity.roll_up(pairs, USER_KEYS, [self.buyer_days])
        buyers = activity.select_measures(
            users,
            SNAPSHOT_USER,
            {purchase_days_col: buyer_window_totals["purchase_days"]},
        )
        return lookup_join(pairs.drop(*purchase_date_cols), buyers, SNAPSHOT_USER)


def flag_candidate_pairs(history: DataFrame, cart_days: int = 1) -> DataFrame:
    """Return each pair's ``affinity`` and a boolean column for each of the ``CANDIDATE_FILTERS``."""
    is_recent = F.col("age_days") <= cart_days
    is_purchase = has_behavior(PURCHASE)
    is_cart = has_behavior(CART)
    pairs = with_recency(history).groupBy("as_of", *USER_ITEM_KEYS)
    return pairs.agg(
        affinity_score(),
        (F.count_if(is_purchase) == 0).alias("never_bought"),
        (
            (F.count_if(is_recent & is_cart) > 0)
            & (F.count_if(is_recent & is_purchase) == 0)
        ).alias("open_cart"),
        (F.count_if(is_purchase) != 1).alias("not_bought_once"),
    )


def passes_filters(filters: Sequence[CandidateFilter]) -> Column:
    """Express ``flag_candidate_pairs`` filters as one predicate on pair features, which look back at most 30 days."""
    conditions = {
        "never_bought": "ui_purchase_cnt_30d = 0",
        "open_cart": "ui_cart_cnt_1d > 0 AND ui_purchase_cnt_1d = 0",
        "not_bought_once": "ui_purchase_cnt_30d != 1",
    }
    for filter_name in filters:
        require_choice("screen", filter_name, CandidateFilter)
    return F.expr(" AND ".join(map(conditions.get, filters)) or "true")


def compute_purchase_measures(events: DataFrame) -> DataFrame:
    """Compute the ``TRIM_MEASURES`` per user over all given events. Undefined ratios default to 0."""
    counts = events.groupBy("user_id").agg(*behavior_counts())
    return counts.select(
        "user_id",
        "purchase_cnt",
        ratio_or_zero("purchase_cnt", "cart_cnt").alias("cart_conversion"),
        F.coalesce(conversion_rate(), F.lit(0.0)).alias("conversion"),
    )


def trim_users(
    users: DataFrame,
    measures: Sequence[str] = TRIM_MEASURES,
    shares: Sequence[float] = TRIM_FRACTIONS,
) -> DataFrame:
    """Keep the top fraction of the remaining users by each measure in turn, breaking ties by ascending user ID."""
    for measure, fraction in list(zip(measures, shares, strict=True)):
        users = keep_top_fraction(users, [F.desc(measure), "user_id"], fraction)
    return users
