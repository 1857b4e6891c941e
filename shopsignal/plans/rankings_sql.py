"""DuckDB reference queries for the jobs in ``rankings``."""

from shopsignal.plans.common_sql import (
    BEHAVIOR_COUNTS,
    CATALOG_HISTORY,
    CATALOG_TRUTH,
    CONVERSION,
    HISTORY,
    RATIOS,
    affinities_sql,
)

_LIST_LENGTHS = "SELECT k::INT AS k FROM generate_series(100, 1500, 100) AS lengths(k) UNION ALL SELECT 99999"
_ORDER_BY_AFFINITY = "ORDER BY round(affinity, 9) DESC, user_id, item_id"

CANDIDATE_SCREENS = f"""
SELECT user_id, item_id,
    count(*) FILTER (behavior_type = 4) = 0 AS never_bought,
    count(*) FILTER (behavior_type = 3 AND ts >= DATE '2014-12-17') > 0
        AND count(*) FILTER (behavior_type = 4 AND ts >= DATE '2014-12-17') = 0 AS open_cart,
    count(*) FILTER (behavior_type = 4) != 1 AS not_bought_once
FROM ({CATALOG_HISTORY})
GROUP BY user_id, item_id
"""


def _top_90_percent_sql(users: str, metric: str) -> str:
    return f"""
    SELECT * FROM {users}
    QUALIFY row_number() OVER (ORDER BY {metric} DESC, user_id) <= 9 * count(*) OVER () // 10
    """


TRIM_USERS_BY_RANK = f"""
WITH measured AS (
    SELECT user_id, purchase_cnt, coalesce(purchase_cnt / nullif(cart_cnt, 0), 0) AS cart_conversion,
        coalesce({CONVERSION}, 0) AS conversion
    FROM (SELECT user_id, {BEHAVIOR_COUNTS} FROM ({HISTORY}) GROUP BY user_id)
), trimmed_once AS ({_top_90_percent_sql("measured", "purchase_cnt")}),
    trimmed_twice AS ({_top_90_percent_sql("trimmed_once", "cart_conversion")})
{_top_90_percent_sql("trimmed_twice", "conversion")}
"""

TOP_K_SWEEP = f"""
SELECT k, rank, user_id, item_id, affinity
FROM (SELECT *, row_number() OVER ({_ORDER_BY_AFFINITY})::INT AS rank FROM ({affinities_sql(CATALOG_HISTORY)}))
JOIN ({_LIST_LENGTHS}) ON rank <= k
"""

METRICS_BY_CUTOFF = f"""
WITH truth AS (SELECT *, true AS bought FROM ({CATALOG_TRUTH})), scores AS (
    SELECT *, {RATIOS}
    FROM (
        SELECT k, count(rank) AS predicted, (SELECT count(*) FROM truth) AS actual, count(bought) AS hits
        FROM ({_LIST_LENGTHS}) LEFT JOIN ({TOP_K_SWEEP}) USING (k) LEFT JOIN truth USING (user_id, item_id)
        GROUP BY k
    )
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, k) = 1 AS is_best FROM scores
"""

SCREENED_RANKING_BACKTEST = f"""
WITH truth AS (SELECT *, true AS bought FROM ({CATALOG_TRUTH})), screens AS (
    SELECT unnest(['none', 'never_bought', 'open_cart', 'not_bought_once', 'trimmed_users']) AS screen
), ranked AS (
    SELECT screen, bought, row_number() OVER (PARTITION BY screen {_ORDER_BY_AFFINITY}) AS rank
    FROM screens, ({affinities_sql(CATALOG_HISTORY)})
    JOIN ({CANDIDATE_SCREENS}) USING (user_id, item_id)
    LEFT JOIN truth USING (user_id, item_id)
    WHERE CASE screen
        WHEN 'never_bought' THEN never_bought
        WHEN 'open_cart' THEN open_cart
        WHEN 'not_bought_once' THEN not_bought_once
        WHEN 'trimmed_users' THEN user_id IN (SELECT user_id FROM ({TRIM_USERS_BY_RANK}))
        ELSE true END
)
SELECT *, {RATIOS}
FROM (
    SELECT lists.screen, k, count(rank) AS predicted, (SELECT count(*) FROM truth) AS actual,
        count(bought) AS hits
    FROM (SELECT * FROM screens, ({_LIST_LENGTHS})) AS lists
    LEFT JOIN ranked ON ranked.screen = lists.screen AND rank <= k
    GROUP BY lists.screen, k
)
"""
