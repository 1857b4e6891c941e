"""DuckDB reference queries for the jobs in ``labels``."""

from shopsignal.plans.common_sql import (
    HOLDOUT_DAY,
    affinities_sql,
    dates,
    history,
    purchases,
)
from shopsignal.sources.tables_sql import VALID_EVENTS

FILTER_BEHAVIOR = (
    f"SELECT user_id, item_id, ts FROM ({VALID_EVENTS}) WHERE behavior_type = 4"
)

PURCHASED_PAIRS = f"SELECT DISTINCT user_id, item_id FROM ({FILTER_BEHAVIOR})"

PURCHASING_USERS = f"SELECT DISTINCT user_id FROM ({FILTER_BEHAVIOR})"

HOLDOUT_TRUTH = f"""
SELECT user_id, item_id, count(*) AS purchases,
    EXISTS (SELECT 1 FROM item_catalog WHERE item_catalog.item_id = bought.item_id) AS in_catalog
FROM ({purchases(VALID_EVENTS, HOLDOUT_DAY)}) AS bought
GROUP BY user_id, item_id
"""

HOLDOUT_PURCHASE_EXPORT = f"""
SELECT DISTINCT user_id, item_id
FROM ({VALID_EVENTS})
WHERE behavior_type = 4 AND ts > DATE '2014-12-18'
ORDER BY user_id, item_id
LIMIT 2000
"""

_SNAPSHOTS = dates("2014-12-03", "2014-12-13")


def _labels_sql(snapshots: str, keys: str) -> str:
    return f"""
    SELECT as_of, {keys}, coalesce(bought, 0) AS label
    FROM (SELECT DISTINCT as_of, {keys} FROM ({history(VALID_EVENTS, snapshots, 15)}))
    LEFT JOIN (SELECT DISTINCT as_of, {keys}, 1 AS bought FROM ({purchases(VALID_EVENTS, snapshots)}))
        USING (as_of, {keys})
    """


LABEL_PAIRS = _labels_sql(dates("2014-12-03"), "user_id, item_id")

LABEL_USERS = _labels_sql(_SNAPSHOTS, "user_id")

SPLIT_BY_LABEL = f"""
SELECT as_of, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
FROM ({_labels_sql(_SNAPSHOTS, "user_id, item_id")})
GROUP BY as_of
"""

SLIDING_PAIR_SNAPSHOTS = f"""
SELECT *
FROM ({_labels_sql(_SNAPSHOTS, "user_id, item_id")})
JOIN ({affinities_sql(history(VALID_EVENTS, _SNAPSHOTS, 15))}) USING (as_of, user_id, item_id)
"""
