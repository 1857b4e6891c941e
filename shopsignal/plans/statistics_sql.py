"""DuckDB reference queries for the jobs in ``statistics``."""

from shopsignal.plans.common_sql import HOLDOUT_DAY, RATIOS, dates, purchases
from shopsignal.sources.tables_sql import CATALOG_EVENTS, VALID_EVENTS

ENTITY_COUNTS = """
SELECT (SELECT count(DISTINCT user_id) FROM behavior_log) AS log_users,
    (SELECT count(DISTINCT item_id) FROM item_catalog) AS catalog_items
"""

# The exact counts that ``approx_log_cardinalities`` estimates.
EXACT_LOG_CARDINALITIES = f"""
SELECT coalesce(day::VARCHAR, 'all') AS period, count(*) AS event_cnt, count(DISTINCT user_id) AS user_cnt,
    count(DISTINCT item_id) AS item_cnt, count(DISTINCT (user_id, item_id)) AS pair_cnt
FROM (SELECT *, ts::DATE AS day FROM ({VALID_EVENTS}))
GROUP BY ROLLUP (day)
"""

LOOKBACK_COVERAGE = f"""
WITH seen AS ({CATALOG_EVENTS}), bought AS (
    SELECT DISTINCT user_id, item_id FROM seen WHERE behavior_type = 4 AND ts > DATE '2014-12-18'
)
SELECT as_of AS start_date,
    (
        SELECT count(DISTINCT (user_id, item_id)) FROM seen JOIN bought USING (user_id, item_id)
        WHERE ts > as_of AND ts < DATE '2014-12-18'
    ) AS covered,
    (SELECT count(*) FROM bought) AS actual
FROM ({dates("2014-11-12", "2014-12-17")})
"""

GEOHASH_MATCH = f"""
SELECT count(*) AS combinations,
    count(*) FILTER (user_geohash = item_geohash AND user_geohash != '') AS matches,
    count(*) FILTER (
        (user_geohash IS NULL AND item_geohash IS NULL) OR (user_geohash = '' AND item_geohash = '')
    ) AS missing_matches
FROM ({VALID_EVENTS}) JOIN item_catalog USING (item_id)
WHERE behavior_type = 4 AND ts > DATE '2014-12-18'
"""


def _repeat_purchase_pairs_sql(events: str) -> str:
    return f"""
    SELECT user_id, item_id, purchases, span / 86400000 AS span_days, purchases / span_days AS rate,
        CASE WHEN purchases * 86400000 * 7 >= span * 3 THEN 1 WHEN purchases * 86400000 * 7 >= span THEN 2
            WHEN purchases * 86400000 * 14 >= span THEN 3 ELSE 4 END AS tier
    FROM (
        SELECT user_id, item_id, count(*) AS purchases,
            epoch_us(max(ts)) // 1000 - epoch_us(min(ts)) // 1000 AS span
        FROM ({events}) WHERE behavior_type = 4 GROUP BY ALL
    )
    WHERE purchases >= 2 AND span >= 86400000
    """


REPEAT_PURCHASE_CADENCE = _repeat_purchase_pairs_sql(VALID_EVENTS)

REPEAT_PURCHASE_REPORT = f"""
SELECT tier, count(*) AS pairs, sum(purchases)::BIGINT AS purchases
FROM ({REPEAT_PURCHASE_CADENCE})
GROUP BY tier
"""

REPEAT_PURCHASE_CALENDAR = f"""
SELECT user_id, item_id, ts::DATE AS purchase_date, count(*) AS day_purchases, tier
FROM ({VALID_EVENTS}) JOIN ({REPEAT_PURCHASE_CADENCE}) USING (user_id, item_id)
WHERE behavior_type = 4
GROUP BY ALL
"""

_TRAINING_EVENTS = f"SELECT * FROM ({VALID_EVENTS}) WHERE ts < DATE '2014-12-18'"

CADENCE_TIER_BACKTEST = f"""
WITH regular AS ({_repeat_purchase_pairs_sql(_TRAINING_EVENTS)}),
    truth AS (SELECT DISTINCT user_id, item_id FROM ({purchases(VALID_EVENTS, HOLDOUT_DAY)}))
SELECT *, {RATIOS}
FROM (
    SELECT level AS tier,
        (SELECT count(*) FROM regular WHERE tier = level) AS predicted,
        (SELECT count(*) FROM truth) AS actual,
        (SELECT count(*) FROM regular JOIN truth USING (user_id, item_id) WHERE tier = level) AS hits
    FROM (VALUES (1), (2), (3), (4)) AS tiers(level)
)
"""
