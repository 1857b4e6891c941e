"""DuckDB reference queries for the jobs in ``features``."""

from shopsignal.plans.common_sql import (
    BEHAVIOR_COUNTS,
    CONVERSION,
    HISTORY,
    affinities_sql,
)


def _windowed_events_sql(history: str, keys: str, windows: str) -> str:
    """Return SQL that repeats each event per window, nulling out-of-window values so empty windows keep a row."""
    return f"""
    SELECT as_of, {keys}, window_days,
        if(age <= window_days, ts, NULL) AS ts, if(age <= window_days, behavior_type, NULL) AS behavior_type
    FROM (SELECT *, unnest([{windows}]) AS window_days FROM ({history}))
    """


def activity_windows_sql(history: str, keys: str, windows: str) -> str:
    """Return SQL for the 17 activity measures per snapshot, key and window."""
    return f"""
    SELECT as_of, {keys}, window_days, view_cnt, favorite_cnt, cart_cnt, purchase_cnt,
        {CONVERSION} AS conversion,
        purchase_cnt / nullif(favorite_cnt, 0) AS favorite_conversion,
        purchase_cnt / nullif(cart_cnt, 0) AS cart_conversion,
        view_days, favorite_days, cart_days, purchase_days,
        view_days / span AS view_rate, favorite_days / span AS favorite_rate,
        cart_days / span AS cart_rate, purchase_days / span AS purchase_rate,
        active_days, active_days / span AS active_rate
    FROM (
        SELECT as_of, {keys}, window_days, {BEHAVIOR_COUNTS},
            count(DISTINCT ts::DATE) FILTER (behavior_type = 1) AS view_days,
            count(DISTINCT ts::DATE) FILTER (behavior_type = 2) AS favorite_days,
            count(DISTINCT ts::DATE) FILTER (behavior_type = 3) AS cart_days,
            count(DISTINCT ts::DATE) FILTER (behavior_type = 4) AS purchase_days,
            count(DISTINCT ts::DATE) AS active_days,
            nullif(epoch_us(max(ts)) // 1000 - epoch_us(min(ts)) // 1000, 0) / 86400000 AS span
        FROM ({_windowed_events_sql(history, keys, windows)})
        GROUP BY ALL
    )
    """


def item_windows_sql(history: str) -> str:
    """Return SQL for the 13 item measures per snapshot, item and window."""
    return f"""
    SELECT * EXCLUDE (repeat_buyers, bounces), {CONVERSION} AS conversion,
        purchase_users / nullif(view_users + favorite_users + cart_users, 0) AS user_conversion,
        repeat_buyers / nullif(purchase_users, 0) AS repeat_buyer_rate,
        bounces / nullif(users, 0) AS bounce_rate
    FROM (
        SELECT as_of, item_id, window_days, count(*) FILTER (event_cnt > 0) AS users,
            sum(purchase_cnt)::BIGINT AS purchase_cnt, count(*) FILTER (purchase_cnt > 0) AS purchase_users,
            sum(view_cnt)::BIGINT AS view_cnt, count(*) FILTER (view_cnt > 0) AS view_users,
            sum(favorite_cnt)::BIGINT AS favorite_cnt, count(*) FILTER (favorite_cnt > 0) AS favorite_users,
            sum(cart_cnt)::BIGINT AS cart_cnt, count(*) FILTER (cart_cnt > 0) AS cart_users,
            count(*) FILTER (last_purchase - first_purchase > 86400000) AS repeat_buyers,
            count(*) FILTER (event_cnt = 1) AS bounces
        FROM (
            SELECT as_of, item_id, user_id, window_days, count(ts) AS event_cnt, {BEHAVIOR_COUNTS},
                min(epoch_us(ts) // 1000) FILTER (behavior_type = 4) AS first_purchase,
                max(epoch_us(ts) // 1000) FILTER (behavior_type = 4) AS last_purchase
            FROM ({_windowed_events_sql(history, "item_id, user_id", "1, 7, 30")})
            GROUP BY ALL
        )
        GROUP BY ALL
    )
    """


def user_lifetime_sql(history: str) -> str:
    """Return SQL for the first and last event timestamps per snapshot and user."""
    return f"""
    SELECT as_of, user_id, epoch_us(min(ts)) // 1000 AS first_ms, epoch_us(max(ts)) // 1000 AS last_ms,
        (last_ms - first_ms) / 86400000 AS span_days
    FROM ({history})
    GROUP BY as_of, user_id
    """


def pair_recency_sql(history: str) -> str:
    """Return SQL for the ages of the first and last events per snapshot and user-item pair."""
    return f"""
    SELECT as_of, user_id, item_id, max(age) AS first_age_days, min(age) AS last_age_days,
        (epoch_us(max(ts)) // 1000 - epoch_us(min(ts)) // 1000) / 86400000 AS span_days
    FROM ({history})
    GROUP BY ALL
    """


_ACTIVITY_MEASURES = """
    view_cnt favorite_cnt cart_cnt purchase_cnt conversion favorite_conversion cart_conversion view_days
    favorite_days cart_days purchase_days view_rate favorite_rate cart_rate purchase_rate active_days active_rate
""".split()

_ITEM_MEASURES = """
    users purchase_cnt purchase_users view_cnt view_users favorite_cnt favorite_users cart_cnt cart_users
    conversion user_conversion repeat_buyer_rate bounce_rate
""".split()


def _pivot_sql(
    query: str, keys: str, prefix: str, windows: tuple[int, ...], measures: list[str]
) -> str:
    columns = ", ".join(
        f"coalesce(max({measure}) FILTER (window_days = {days}), 0) AS {prefix}_{measure}_{days}d"
        for days in windows
        for measure in measures
    )
    return f"SELECT as_of, {keys}, {columns} FROM ({query}) GROUP BY ALL"


def user_features_sql(history: str) -> str:
    """Return SQL for the 54 user features, one column per feature."""
    window_features = _pivot_sql(
        activity_windows_sql(history, "user_id", "1, 7, 30"),
        "user_id",
        "u",
        (1, 7, 30),
        _ACTIVITY_MEASURES,
    )
    return f"""
    SELECT * RENAME (first_ms AS u_first_ms, last_ms AS u_last_ms, span_days AS u_span_days)
    FROM ({user_lifetime_sql(history)}) JOIN ({window_features}) USING (as_of, user_id)
    """


def pair_features_sql(history: str) -> str:
    """Return SQL for the 165 pair features, one column per feature, using affinity as the rating."""
    pair_keys = "user_id, item_id"
    activity = activity_windows_sql(history, pair_keys, "1, 3, 7, 30")
    return f"""
    SELECT as_of, user_id, item_id, users.* EXCLUDE (as_of, user_id), items.* EXCLUDE (as_of, item_id),
        affinity AS rating, first_age_days AS ui_first_age_days, last_age_days AS ui_last_age_days,
        span_days AS ui_span_days, pairs.* EXCLUDE (as_of, user_id, item_id)
    FROM ({_pivot_sql(activity, pair_keys, "ui", (1, 3, 7, 30), _ACTIVITY_MEASURES)}) AS pairs
    JOIN ({affinities_sql(history)}) USING (as_of, user_id, item_id)
    JOIN ({pair_recency_sql(history)}) USING (as_of, user_id, item_id)
    JOIN ({user_features_sql(history)}) AS users USING (as_of, user_id)
    JOIN ({_pivot_sql(item_windows_sql(history), "item_id", "i", (1, 7, 30), _ITEM_MEASURES)}) AS items USING (as_of, item_id)
    """


EVENT_RECENCY_WEIGHTS = f"""
SELECT user_id, item_id, behavior_type, ts, ts::DATE AS event_date, age AS age_days, 1 / (4 * age + 1) AS decay
FROM ({HISTORY})
"""

DECAYED_AFFINITY = f"SELECT user_id, item_id, affinity FROM ({affinities_sql(HISTORY)})"

USER_LIFETIME = f"SELECT * EXCLUDE (as_of) FROM ({user_lifetime_sql(HISTORY)})"

PAIR_RECENCY = f"SELECT * EXCLUDE (as_of) FROM ({pair_recency_sql(HISTORY)})"

USER_WINDOW_FEATURES = f"SELECT * EXCLUDE (as_of) FROM ({activity_windows_sql(HISTORY, 'user_id', '1, 7, 30')})"

PAIR_WINDOW_FEATURES = f"""
SELECT * EXCLUDE (as_of) FROM ({activity_windows_sql(HISTORY, "user_id, item_id", "1, 3, 7, 30")})
"""

ITEM_WINDOW_FEATURES = f"SELECT * EXCLUDE (as_of) FROM ({item_windows_sql(HISTORY)})"

MERGE_FEATURES = f"SELECT * EXCLUDE (as_of) FROM ({pair_features_sql(HISTORY)})"

PAIR_FEATURE_VECTORS = f"""
SELECT user_id, item_id, list_value(*COLUMNS('^(u_|i_|ui_|rating)')) AS features FROM ({MERGE_FEATURES})
"""

USER_FEATURE_VECTORS = f"SELECT user_id, list_value(*COLUMNS('^u_')) AS features FROM ({user_features_sql(HISTORY)})"
