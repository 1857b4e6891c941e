"""DuckDB SQL equivalents of the final tables produced by the jobs in ``activity``."""

from shopsignal.plans.common_sql import (
    BEHAVIOR_COUNTS,
    CONVERSION,
    affinities_sql,
    dates,
    history,
)
from shopsignal.sources.tables_sql import CATALOG_EVENTS, VALID_EVENTS

ITEM_DAILY_ACTIVITY = f"""
SELECT *, {CONVERSION} AS conversion
FROM (
    SELECT item_id, ts::DATE AS event_date, count(*) AS event_cnt, {BEHAVIOR_COUNTS}
    FROM ({VALID_EVENTS})
    GROUP BY ALL
)
"""

USER_PROFILES = f"""
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, {BEHAVIOR_COUNTS},
    count(DISTINCT ts::DATE) AS active_days,
    count(DISTINCT ts::DATE) FILTER (behavior_type = 4) AS purchase_days
FROM ({VALID_EVENTS})
GROUP BY user_id
"""

NEXT_MIDNIGHT_AFFINITY = f"""
SELECT * EXCLUDE (as_of) FROM ({affinities_sql(history(CATALOG_EVENTS, dates("2014-12-19"), 17))})
"""
