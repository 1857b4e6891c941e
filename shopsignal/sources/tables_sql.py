"""DuckDB SQL equivalents of the readers in ``tables``. Timestamps are naive UTC in any connection time zone."""

SCAN_BEHAVIOR_LOG = """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, make_timestamp(epoch_us(ts)) AS ts
FROM behavior_log
"""

SCAN_ITEM_CATALOG = "SELECT item_id, item_geohash, item_category FROM item_catalog"

SCAN_RATINGS = "SELECT user_id, movie_id, rating, make_timestamp(epoch_us(ts)) AS ts FROM movie_ratings"

VALID_EVENTS = f"""
SELECT * FROM ({SCAN_BEHAVIOR_LOG}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
"""

CATALOG_EVENTS = f"SELECT * FROM ({VALID_EVENTS}) WHERE item_id IN (SELECT item_id FROM item_catalog)"

VALID_RATINGS = f"""
SELECT * FROM ({SCAN_RATINGS}) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
"""
