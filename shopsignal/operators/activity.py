"""Activity features for users, items and user-item pairs over trailing windows of days.

All windows are computed in one aggregation, which reduces events to a fixed-width *summary* per key: counts,
first and last timestamps, and a bitmap of active dates. Every summary column supports map-side partial
aggregation, so a hot key shuffles at most one row per task, and counting distinct dates takes a bit count
instead of a second shuffle. Pair summaries roll up into user and item summaries.

Columns are defined as SQL strings because each plan builds a few hundred of them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import BEHAVIORS, USER_ITEM_KEYS, has_behavior
from shopsignal.functions.dates import DAY_MS, epoch_day, is_midnight
from shopsignal.session import get_shuffle_partitions

# Maps output column names to SQL expressions.
Measures = dict[str, str]

TIMED_RUNS_SCHEMA = (
    "user_id long, item_id long, behavior_type long, ts timestamp, last_ts timestamp, events long,"
    " moments array<struct<offset_ms: int, events: long>>"
)

_HOUR_MS = 3_600_000
_BEHAVIOR_FILTERS = {
    name: f"behavior_type = {code}" for name, code in BEHAVIORS.items()
} | {"active": "true"}
_EVENTS_PER_TASK = 500_000
_WORD_BITS = 64


class WindowMeasures(NamedTuple):
    """SQL expression builders that read a window's totals from a summary and derive measures from those totals."""

    totals: Callable[[int], Measures]
    measures: Callable[[Measures], Measures]


class _PartialAggregate(NamedTuple):
    name: str
    combine: str
    value: str


def aggregate_daily_runs(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events by key, behavior type and date into runs from ``ts`` to ``last_ts`` with an ``events`` count.

    Runs can replace raw events in snapshots and summaries, leaving far fewer rows to replicate across overlapping
    snapshots. Events exactly at midnight form a separate run because periods are start-exclusive.
    """
    return _aggregate_events_by_period(events, keys, epoch_day("ts")).drop(
        "period", "at_midnight"
    )


def aggregate_timed_runs(
    events: DataFrame, task_events: int = _EVENTS_PER_TASK
) -> DataFrame:
    """Aggregate events into user-item runs with ``moments``: event counts by millisecond offset from the run start.

    Time decay depends on each event's exact age, so these runs can also replace raw events in affinity scoring. Runs
    are split by hour to bound the row size for hot keys. Partial aggregation barely reduces ``moments``, so events
    are counted first and shuffled once, into partitions of at most roughly ``task_events`` events.
    """
    num_partitions = max(
        get_shuffle_partitions(events.sparkSession),
        math.ceil(events.count() / task_events),
    )
    keys = (*USER_ITEM_KEYS, "hour")
    partitioned_events = events.withColumn(
        "hour", F.floor(F.unix_millis("ts") / _HOUR_MS)
    ).repartition(num_partitions, *keys)
    hourly_groups = _aggregate_events_by_period(
        partitioned_events, keys, F.unix_millis("ts")
    ).groupBy(*keys, "behavior_type", "at_midnight")
    agg_exprs = "min(ts) AS ts", "max(last_ts) AS last_ts", "sum(events) AS events"
    runs = hourly_groups.agg(
        *map(F.expr, agg_exprs),
        F.collect_list(F.struct("period", "events")).alias("times"),
    )
    offsets_sql = "transform(times, one -> (int(one.period - unix_millis(ts)) AS offset_ms, one.events AS events))"
    return runs.selectExpr(
        *USER_ITEM_KEYS,
        "behavior_type",
        "ts",
        "last_ts",
        "events",
        f"{offsets_sql} AS moments",
    )


def events_per_row(df: DataFrame) -> str:
    """Return a SQL expression for the number of events each row represents, for either runs or raw events."""
    return "events" if "events" in df.columns else "1L"


def summarize(
    history: DataFrame, keys: Sequence[str], windows: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Build a summary per ``as_of`` and key, including any ``extra_aggs``. Unused aggregates are never computed."""
    if "events" not in history.columns:
        history = history.withColumns(
            {"events": F.lit(1).cast("long"), "last_ts": F.col("ts")}
        )
    with_days_back = history.withColumn(
        "days_back", F.unix_date("as_of") - 1 - epoch_day("ts")
    )
    agg_exprs = [
        F.expr(f"{agg.combine}({agg.value}) AS {agg.name}")
        for agg in _partial_aggregates(windows)
    ]
    return with_days_back.groupBy("as_of", *keys).agg(*agg_exprs, *extra_aggs)


def roll_up(
    summary: DataFrame, keys: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Roll up a summary to a subset of its keys, merging only the aggregate columns that are present."""
    available_columns = set(summary.columns)
    agg_exprs = [
        F.expr(f"{agg.combine}({agg.name}) AS {agg.name}")
        for agg in _partial_aggregates(windows)
        if agg.name in available_columns
    ]
    return summary.groupBy("as_of", *keys).agg(*agg_exprs)


def active_date_columns(behavior: str, days: int) -> list[str]:
    """Return the names of the summary bitmap columns used to count a behavior's active dates in a window."""
    return [
        f"{behavior}_dates_{word_index}" for word_index in _bitmap_word_indices(days)
    ]


def summarize_items(pair_summary: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Count events and users per item from user-item pair summaries.

    A repeat buyer has purchases more than 24 hours apart. A bounce is a user with exactly one event.
    """
    agg_exprs = []
    for days in windows:
        for behavior in _BEHAVIOR_FILTERS:
            agg_exprs.append(f"sum({behavior}_cnt_{days}d) AS {behavior}_cnt_{days}d")
            agg_exprs.append(
                f"count_if({behavior}_cnt_{days}d > 0) AS {behavior}_users_{days}d"
            )
        purchase_span = f"last_purchase_ms - first_purchase_ms_{days}d"
        agg_exprs.append(
            f"count_if({purchase_span} > {DAY_MS}) AS repeat_buyers_{days}d"
        )
        agg_exprs.append(f"count_if(active_cnt_{days}d = 1) AS bounces_{days}d")
    return pair_summary.groupBy("as_of", "item_id").agg(*map(F.expr, agg_exprs))


def lifetime_measures() -> Measures:
    """Return expressions for a key's first and last event times in epoch milliseconds, and the span in days."""
    return {
        "first_ms": "first_ms",
        "last_ms": "last_ms",
        "span_days": f"(last_ms - first_ms) / {DAY_MS}",
    }


def recency_measures() -> Measures:
    """Return expressions for the age of a key's first and last events at the snapshot, and their span, in days."""
    as_of_ms = f"unix_date(as_of) * {DAY_MS}L"
    return {
        "first_age_days": f"({as_of_ms} - first_ms) / {DAY_MS}",
        "last_age_days": f"({as_of_ms} - last_ms) / {DAY_MS}",
        "span_days": f"(last_ms - first_ms) / {DAY_MS}",
    }


def activity_totals(days: int) -> Measures:
    """Return a user's or pair's window totals: event and active date counts per behavior, and the span in days."""
    return {
        **{f"{behavior}_cnt": f"{behavior}_cnt_{days}d" for behavior in BEHAVIORS},
        **{
            f"{behavior}_days": _count_dates_sql(behavior, days)
            for behavior in _BEHAVIOR_FILTERS
        },
        "span": f"(last_ms - first_ms_{days}d) / {DAY_MS}",
    }


def activity_measures(total: Measures) -> Measures:
    """Return the 17 window measures for a user or pair. Ratios are null when the denominator is 0.

    Rates divide active dates by the days between the window's first and last event, so they can exceed 1.
    """
    return {
        **{f"{behavior}_cnt": total[f"{behavior}_cnt"] for behavior in BEHAVIORS},
        "conversion": _conversion_rate_sql(total, "cnt"),
        "favorite_conversion": _ratio_sql(total, "purchase_cnt", "favorite_cnt"),
        "cart_conversion": _ratio_sql(total, "purchase_cnt", "cart_cnt"),
        **{f"{behavior}_days": total[f"{behavior}_days"] for behavior in BEHAVIORS},
        **{
            f"{behavior}_rate": _ratio_sql(total, f"{behavior}_days", "span")
            for behavior in BEHAVIORS
        },
        "active_days": total["active_days"],
        "active_rate": _ratio_sql(total, "active_days", "span"),
    }


def item_totals(days: int) -> Measures:
    """Return an item's window totals from ``summarize_items``: event and user counts per behavior."""
    names = [
        *(f"{behavior}_cnt" for behavior in BEHAVIORS),
        *(f"{behavior}_users" for behavior in _BEHAVIOR_FILTERS),
    ]
    return {name: f"{name}_{days}d" for name in (*names, "repeat_buyers", "bounces")}


def item_measures(total: Measures) -> Measures:
    """Return the 13 window measures for an item. Ratios are null when the denominator is 0."""
    count_columns = [
        f"{behavior}_{unit}"
        for behavior in ("purchase", "view", "favorite", "cart")
        for unit in ("cnt", "users")
    ]
    return {
        "users": total["active_users"],
        **{name: total[name] for name in count_columns},
        "conversion": _conversion_rate_sql(total, "cnt"),
        "user_conversion": _conversion_rate_sql(total, "users"),
        "repeat_buyer_rate": _ratio_sql(total, "repeat_buyers", "purchase_users"),
        "bounce_rate": _ratio_sql(total, "bounces", "active_users"),
    }


ACTIVITY_MEASURES = WindowMeasures(activity_totals, activity_measures)
ITEM_TRAFFIC_MEASURES = WindowMeasures(item_totals, item_measures)


def select_measures(
    summary: DataFrame, passthrough_columns: Sequence[str], measures: Measures
) -> DataFrame:
    """Select ``passthrough_columns``, followed by one column per measure."""
    return summary.selectExpr(
        *passthrough_columns, *(f"{expr} AS {name}" for name, expr in measures.items())
    )


def unpivot_windows(
    summary: DataFrame,
    keys: Sequence[str],
    windows: Sequence[int],
    measure_spec: WindowMeasures,
) -> DataFrame:
    """Unpivot measures to one row per key and ``window_days``, including windows with no events."""
    names = measure_spec.totals(windows[0]).keys()
    stack_args = ", ".join(
        f"{days}, {', '.join(measure_spec.totals(days).values())}" for days in windows
    )
    totals = summary.selectExpr(
        *keys,
        f"stack({len(windows)}, {stack_args}) AS (window_days, {', '.join(names)})",
    )
    return select_measures(
        totals,
        (*keys, "window_days"),
        measure_spec.measures({name: name for name in names}),
    )


def _aggregate_events_by_period(
    events: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    known_behavior = F.when(has_behavior(*BEHAVIORS.values()), F.col("behavior_type"))
    return events.groupBy(
        *keys,
        known_behavior.alias("behavior_type"),
        period.alias("period"),
        is_midnight("ts").alias("at_midnight"),
    ).agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
    )


def _partial_aggregates(windows: Sequence[int]) -> Iterator[_PartialAggregate]:
    if any(days < 1 for days in windows):
        raise ValueError(f"windows must be at least one day long: {windows}")
    first_ms = "unix_millis(ts)"
    last_ms = "unix_millis(last_ts)"
    is_purchase = _BEHAVIOR_FILTERS["purchase"]
    yield _PartialAggregate("first_ms", "min", first_ms)
    yield _PartialAggregate("last_ms", "max", last_ms)
    yield _PartialAggregate(
        "last_purchase_ms", "max", f"if({is_purchase}, {last_ms}, NULL)"
    )
    for days in windows:
        in_range = f"days_back < {days}"
        yield _PartialAggregate(
            f"first_ms_{days}d", "min", f"if({in_range}, {first_ms}, NULL)"
        )
        yield _PartialAggregate(
            f"first_purchase_ms_{days}d",
            "min",
            f"if({in_range} AND {is_purchase}, {first_ms}, NULL)",
        )
        for behavior, predicate in _BEHAVIOR_FILTERS.items():
            yield _PartialAggregate(
                f"{behavior}_cnt_{days}d",
                "sum",
                f"if({in_range} AND {predicate}, events, 0L)",
            )
    date_bit = f"shiftleft(1L, days_back % {_WORD_BITS})"
    for word_index in _bitmap_word_indices(max(windows, default=0)):
        in_range = f"days_back div {_WORD_BITS} = {word_index}"
        for behavior, predicate in _BEHAVIOR_FILTERS.items():
            yield _PartialAggregate(
                f"{behavior}_dates_{word_index}",
                "bit_or",
                f"if({in_range} AND {predicate}, {date_bit}, 0L)",
            )


def _bitmap_word_indices(days: int) -> range:
    return range(math.ceil(days / _WORD_BITS))


def _count_dates_sql(behavior: str, days: int) -> str:
    """Build SQL that counts the set bits in the date bitmap after shifting out dates older than the window."""
    count_exprs = [
        f"bit_count(shiftleft({column}, {max(0, num_words * _WORD_BITS - days)}))"
        for num_words, column in enumerate(active_date_columns(behavior, days), start=1)
    ]
    return f"bigint({' + '.join(count_exprs)})"


def _ratio_sql(total: Measures, numerator: str, *denominator_terms: str) -> str:
    return f"try_divide({total[numerator]}, {' + '.join(total[name] for name in denominator_terms)})"


def _conversion_rate_sql(total: Measures, unit: str) -> str:
    return _ratio_sql(
        total, f"purchase_{unit}", f"view_{unit}", f"favorite_{unit}", f"cart_{unit}"
    )
