"""Event type codes, key columns and column expressions for the behavior log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes for the behavior_type column. Any other value, including null, is an unknown event type.
VIEW, FAVORITE, CART, PURCHASE = 1, 2, 3, 4
BEHAVIORS = {"view": VIEW, "favorite": FAVORITE, "cart": CART, "purchase": PURCHASE}

USER_KEYS = ("user_id",)
ITEM_KEYS = ("item_id",)
USER_ITEM_KEYS = ("user_id", "item_id")


def has_behavior(*codes: int) -> Column:
    """Return whether ``behavior_type`` is one of ``codes``, or null if it is null."""
    return F.col("behavior_type").isin(*codes)


def behavior_counts() -> list[Column]:
    """Return the aggregates ``view_cnt``, ``favorite_cnt``, ``cart_cnt`` and ``purchase_cnt``."""
    return [
        F.count_if(has_behavior(code)).alias(f"{name}_cnt")
        for name, code in BEHAVIORS.items()
    ]


def conversion_rate() -> Column:
    """Return purchases per view, favorite or cart event from ``behavior_counts``, or null if the denominator is 0."""
    return F.try_divide(
        "purchase_cnt", F.col("view_cnt") + F.col("favorite_cnt") + F.col("cart_cnt")
    )
