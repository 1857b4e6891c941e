"""DuckDB SQL fragments shared by the reference queries."""

from shopsignal.sources.tables_sql import CATALOG_EVENTS, VALID_EVENTS, VALID_RATINGS

BEHAVIOR_COUNTS = """
    count(*) FILTER (behavior_type = 1) AS view_cnt,
    count(*) FILTER (behavior_type = 2) AS favorite_cnt,
    count(*) FILTER (behavior_type = 3) AS cart_cnt,
    count(*) FILTER (behavior_type = 4) AS purchase_cnt
"""

CONVERSION = "purchase_cnt / nullif(view_cnt + favorite_cnt + cart_cnt, 0)"

RATIOS = """
    coalesce(hits / nullif(predicted, 0), 0) AS "precision",
    coalesce(hits / nullif(actual, 0), 0) AS recall,
    coalesce(2 * hits / nullif(predicted + actual, 0), 0) AS f1
"""

RATING_CUTOFF = f"""
SELECT make_timestamp((micros - (micros % 1000 + 1000) % 1000)::BIGINT) AS cut_ts
FROM (
    SELECT min(epoch_us(ts)) + 4 * (max(epoch_us(ts)) - min(epoch_us(ts)))::HUGEINT // 5 AS micros
    FROM ({VALID_RATINGS})
)
"""

TRAINING_RATINGS = f"SELECT * FROM ({VALID_RATINGS}) WHERE ts < ({RATING_CUTOFF})"


def dates(start_date: str, end_date: str | None = None) -> str:
    """Return SQL that generates one ``as_of`` row per date in an inclusive range."""
    return f"""
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '{start_date}', DATE '{end_date or start_date}', INTERVAL 1 DAY) AS days(day)
    """


def history(events: str, snapshots: str, history_days: int) -> str:
    """Return SQL for the events in each snapshot's lookback window, with their ``age`` in days."""
    return f"""
    SELECT *, (epoch_ms(as_of::TIMESTAMP) - epoch_us(ts) // 1000) / 86400000 AS age
    FROM ({events}) JOIN ({snapshots}) ON ts > as_of - {history_days} AND ts < as_of
    """


def catalog_events_sql(events: str) -> str:
    """Return SQL that filters events to catalog items."""
    return (
        f"SELECT * FROM ({events}) WHERE item_id IN (SELECT item_id FROM item_catalog)"
    )


def purchases(events: str, snapshots: str) -> str:
    """Return SQL for the purchases in the one-day window after each snapshot's cutoff."""
    return f"""
    SELECT * FROM ({events}) JOIN ({snapshots}) ON ts > as_of AND ts < as_of + 1 WHERE behavior_type = 4
    """


def affinities_sql(events_with_age: str) -> str:
    """Return SQL for the event count and affinity (implicit rating) per snapshot and user-item pair."""
    return f"""
    SELECT as_of, user_id, item_id, count(*) AS event_cnt,
        sum(weight / (sqrt(least(repeats, 10)) * (4 * age + 1))) AS affinity
    FROM (
        SELECT *, count(*) OVER (PARTITION BY as_of, user_id, item_id, behavior_type) AS repeats,
            CASE behavior_type WHEN 1 THEN 0.5 WHEN 2 THEN 3 WHEN 3 THEN 5 WHEN 4 THEN 10 ELSE 0 END AS weight
        FROM ({events_with_age})
    )
    GROUP BY ALL
    """


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses an optionally signed digit string as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


HOLDOUT_DAY = dates("2014-12-18")
HISTORY = history(VALID_EVENTS, HOLDOUT_DAY, 17)
CATALOG_HISTORY = history(CATALOG_EVENTS, HOLDOUT_DAY, 17)
CATALOG_TRUTH = (
    f"SELECT DISTINCT user_id, item_id FROM ({purchases(CATALOG_EVENTS, HOLDOUT_DAY)})"
)
