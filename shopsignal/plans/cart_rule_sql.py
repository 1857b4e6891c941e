"""DuckDB reference queries for the jobs in ``cart_rule``."""

from shopsignal.plans.common_sql import (
    CATALOG_TRUTH,
    HOLDOUT_DAY,
    RATIOS,
    dates,
    history,
    purchases,
)
from shopsignal.plans.ingest_sql import DELIVERED_EVENTS
from shopsignal.sources.tables_sql import CATALOG_EVENTS, VALID_EVENTS


def _abandoned_carts_sql(snapshots: str) -> str:
    return f"""
    WITH past AS ({history(CATALOG_EVENTS, snapshots, 17)})
    SELECT *
    FROM (
        SELECT as_of, user_id, item_id, count(*) FILTER (behavior_type = 3) AS ui_cart_cnt_1d,
            count(*) FILTER (behavior_type = 4) AS ui_purchase_cnt_1d
        FROM past WHERE age <= 1 GROUP BY ALL
    )
    JOIN (
        SELECT as_of, user_id, count(DISTINCT ts::DATE) AS u_purchase_days_30d
        FROM past WHERE behavior_type = 4 GROUP BY ALL
    ) USING (as_of, user_id)
    WHERE ui_cart_cnt_1d > 0 AND ui_purchase_cnt_1d = 0
    """


ABANDONED_CART_RULE = (
    f"SELECT * EXCLUDE (as_of) FROM ({_abandoned_carts_sql(HOLDOUT_DAY)})"
)

CART_RULE_BACKTEST = f"""
WITH picked AS ({ABANDONED_CART_RULE})
SELECT *, {RATIOS}
FROM (
    SELECT truth_unit, (SELECT count(*) FROM picked) AS predicted, actual,
        (SELECT count(*) FROM picked JOIN ({CATALOG_TRUTH}) USING (user_id, item_id)) AS hits
    FROM (
        SELECT 'pairs' AS truth_unit, count(*) AS actual FROM ({CATALOG_TRUTH})
        UNION ALL
        SELECT 'events', count(*) FROM ({purchases(CATALOG_EVENTS, HOLDOUT_DAY)})
    )
)
"""

CART_RULE_SUBMISSION = (
    f"SELECT user_id, item_id FROM ({_abandoned_carts_sql(dates('2014-12-19'))})"
)

_ROLLING_BACKTEST_DATES = dates("2014-12-05", "2014-12-18")

CART_RULE_ROLLING_BACKTEST = f"""
WITH picked AS ({_abandoned_carts_sql(_ROLLING_BACKTEST_DATES)}),
    truth AS (SELECT DISTINCT as_of, user_id, item_id FROM ({purchases(CATALOG_EVENTS, _ROLLING_BACKTEST_DATES)})),
    both_sides AS (SELECT as_of FROM picked JOIN truth USING (as_of, user_id, item_id))
SELECT *, {RATIOS}
FROM (
    SELECT as_of,
        (SELECT count(*) FROM picked WHERE picked.as_of = days.as_of) AS predicted,
        (SELECT count(*) FROM truth WHERE truth.as_of = days.as_of) AS actual,
        (SELECT count(*) FROM both_sides WHERE both_sides.as_of = days.as_of) AS hits
    FROM ({_ROLLING_BACKTEST_DATES}) AS days
)
"""

SCORE_SUBMISSION_NEXT_DAY = f"""
WITH picked AS ({CART_RULE_SUBMISSION}), truth AS (
    SELECT DISTINCT user_id, item_id
    FROM ({purchases(DELIVERED_EVENTS, dates("2014-12-19"))})
    WHERE item_id IN (SELECT item_id FROM item_catalog)
)
SELECT *, {RATIOS}
FROM (
    SELECT (SELECT count(*) FROM picked) AS predicted, (SELECT count(*) FROM truth) AS actual,
        (SELECT count(*) FROM picked JOIN truth USING (user_id, item_id)) AS hits
)
"""

PREDICTION_HITS = f"""
SELECT *, least(predicted_times, bought_times) AS matched_times
FROM (
    SELECT user_id, item_id, count(*) AS predicted_times
    FROM ({history(VALID_EVENTS, HOLDOUT_DAY, 1)}) WHERE behavior_type = 3 GROUP BY ALL
)
JOIN (
    SELECT user_id, item_id, count(*) AS bought_times
    FROM ({purchases(VALID_EVENTS, HOLDOUT_DAY)}) GROUP BY ALL
) USING (user_id, item_id)
"""
