"""Implicit user-item ratings, weighted by event type and recency."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.behavior import CART, FAVORITE, PURCHASE, VIEW

# Rating parameters: the weight of each event type, the daily decay rate, and the cap on the
# per-type event count used for damping.
BEHAVIOR_WEIGHTS = {VIEW: 0.5, FAVORITE: 3.0, CART: 5.0, PURCHASE: 10.0}
DECAY_PER_DAY = 4.0
DAMPING_LIMIT = 10


def decay_factor(age_days: Column) -> Column:
    """Return the time-decay multiplier for an event of the given age."""
    return 1 / (DECAY_PER_DAY * age_days + 1)


def affinity_score(
    skip_one_time_purchases: bool = False, event_count_sql: str = "1L"
) -> Column:
    """Aggregate a user-item pair's events into an affinity score. Requires ``behavior_type`` and ``decay`` columns.

    Each event type contributes its weight times its summed decay, divided by the square root of its capped count
    so that repeated clicks do not outweigh a purchase. ``skip_one_time_purchases`` scores a pair 0 if it has exactly
    one purchase, assuming the need has been met. ``event_count_sql`` is the number of events each row represents.
    """
    score_sql = " + ".join(
        f"{weight}D * sum(if(behavior_type = {code}, decay, 0D))"
        f" / sqrt(least(greatest(sum(if(behavior_type = {code}, {event_count_sql}, 0L)), 1), {DAMPING_LIMIT}))"
        for code, weight in BEHAVIOR_WEIGHTS.items()
    )
    if skip_one_time_purchases:
        score_sql = f"if(sum(if(behavior_type = {PURCHASE}, {event_count_sql}, 0L)) = 1, 0D, {score_sql})"
    return F.expr(score_sql).alias("affinity")
