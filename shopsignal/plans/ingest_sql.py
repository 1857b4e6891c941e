"""DuckDB reference queries for the jobs in ``ingest``."""

from shopsignal.plans.common_sql import BEHAVIOR_COUNTS, parse_integer_sql
from shopsignal.sources.tables_sql import SCAN_BEHAVIOR_LOG, VALID_EVENTS

VALIDATE_BEHAVIOR_LOG = f"""
SELECT CASE WHEN user_id IS NULL THEN 'no_user' WHEN item_id IS NULL THEN 'no_item'
        WHEN ts IS NULL THEN 'no_time' ELSE 'ok' END AS status,
    count(*) AS row_count,
    count(DISTINCT (user_id, item_id, behavior_type, user_geohash, item_category, ts)) AS distinct_rows,
    count(*) FILTER (behavior_type IS NULL OR behavior_type NOT BETWEEN 1 AND 4) AS unknown_type_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ({SCAN_BEHAVIOR_LOG})
GROUP BY ALL
"""

_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

LOAD_BEHAVIOR_LINES = f"""
WITH parsed AS (
    SELECT file_name, line, string_split(line, ',') AS f,
        struct_pack(
            user_id := {parse_integer_sql("f[1]")},
            item_id := {parse_integer_sql("f[2]")},
            behavior_type := {parse_integer_sql("f[3]")},
            user_geohash := nullif(f[4], ''),
            item_category := {parse_integer_sql("f[5]")},
            ts := CASE WHEN regexp_full_match(f[6], '{_TIMESTAMP_PATTERN}') AND f[6] NOT LIKE '0000%'
                THEN try_cast(f[6] AS TIMESTAMP) END
        ) AS e
    FROM behavior_lines
), judged AS (
    SELECT *, CASE
        WHEN len(f) != 6 THEN 'bad_shape'
        WHEN e.user_id IS NULL OR e.item_id IS NULL OR (e.behavior_type IS NULL AND f[3] != '')
            OR (e.item_category IS NULL AND f[5] != '') THEN 'bad_number'
        WHEN e.ts IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM parsed
)
SELECT file_name, line, status, unnest(CASE WHEN status = 'ok' THEN e END) FROM judged
"""

DELIVERED_EVENTS = (
    f"SELECT * EXCLUDE (line, status) FROM ({LOAD_BEHAVIOR_LINES}) WHERE status = 'ok'"
)
LOGGED_AND_DELIVERED_EVENTS = f"({VALID_EVENTS}) UNION ALL BY NAME ({DELIVERED_EVENTS})"

CATALOG_ITEM_LIST = """
SELECT item_id, count(*) AS catalog_rows, count(DISTINCT nullif(item_geohash, '')) AS geohashes,
    CASE WHEN count(DISTINCT item_category) = 1 THEN max(item_category) END AS item_category
FROM item_catalog
WHERE item_id IS NOT NULL
GROUP BY item_id
"""

CATALOG_LOG_EXPORT = f"""
SELECT * REPLACE (nullif(user_geohash, '') AS user_geohash)
FROM ({SCAN_BEHAVIOR_LOG})
WHERE item_id IN (SELECT item_id FROM item_catalog)
"""

MERGE_DAILY_PAIR_COUNTS = f"""
SELECT ts::DATE AS event_date, user_id, item_id, count(*) AS event_cnt, {BEHAVIOR_COUNTS}, max(ts) AS last_ts
FROM ({LOGGED_AND_DELIVERED_EVENTS})
GROUP BY ALL
"""
