"""DuckDB reference queries for the output tables of the ``carts`` jobs."""

from shopsignal.sources.tables_sql import CATALOG_EVENTS, VALID_EVENTS

CART_LABELS = f"""
SELECT cart_date, carts.user_id, carts.item_id, (count(ts) > 0)::INT AS label, min(ts) AS first_purchase_ts
FROM (
    SELECT DISTINCT ts::DATE AS cart_date, user_id, item_id FROM ({VALID_EVENTS}) WHERE behavior_type = 3
) AS carts
LEFT JOIN (SELECT * FROM ({VALID_EVENTS}) WHERE behavior_type = 4) AS bought
    ON bought.user_id = carts.user_id AND bought.item_id = carts.item_id
    AND ts > cart_date + 1 AND ts < cart_date + 2
GROUP BY ALL
"""

ABANDONED_CARTS = f"""
SELECT *
FROM (
    SELECT ts::DATE AS cart_date, user_id, item_id, count(*) FILTER (behavior_type = 3) AS cart_cnt,
        max(ts) FILTER (behavior_type = 3) AS last_cart_ts
    FROM ({CATALOG_EVENTS})
    GROUP BY ALL
    HAVING cart_cnt > 0 AND count(*) FILTER (behavior_type = 4) = 0
) AS carts
WHERE EXISTS (
    SELECT 1 FROM ({CATALOG_EVENTS}) AS bought
    WHERE bought.user_id = carts.user_id AND behavior_type = 4 AND ts > cart_date - 16 AND ts < cart_date + 1
)
"""
