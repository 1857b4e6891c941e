"""DuckDB reference queries for the jobs in ``neighbors``, comparing every pair of users who share an item."""

from shopsignal.plans.common_sql import RATING_CUTOFF, TRAINING_RATINGS
from shopsignal.sources.tables_sql import VALID_EVENTS, VALID_RATINGS

_RATING_ITEM_SETS = (
    f"SELECT DISTINCT user_id, movie_id AS item_id FROM ({TRAINING_RATINGS})"
)
_RATING_HOLDOUT = f"SELECT DISTINCT user_id, movie_id AS item_id FROM ({VALID_RATINGS}) WHERE ts > ({RATING_CUTOFF})"

EVENT_ITEM_SETS = f"SELECT DISTINCT user_id, item_id FROM ({VALID_EVENTS}) WHERE ts < DATE '2014-12-18'"
_EVENT_HOLDOUT = f"SELECT DISTINCT user_id, item_id FROM ({VALID_EVENTS}) WHERE ts > DATE '2014-12-18'"


def _similarities_sql(item_sets: str, predicate: str = "audience < 10009") -> str:
    return f"""
    WITH holders AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size, count(*) OVER (PARTITION BY item_id) AS audience
        FROM ({item_sets})
        QUALIFY {predicate}
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared, a.size AS size_a, b.size AS size_b,
        shared / (a.size + b.size - shared) AS similarity
    FROM holders AS a JOIN holders AS b ON a.item_id = b.item_id AND a.user_id != b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
    """


def _nearest_neighbors_sql(item_sets: str) -> str:
    return f"""
    SELECT user_a AS user_id,
        row_number() OVER (PARTITION BY user_a ORDER BY similarity DESC, user_b)::INT AS rank,
        user_b AS neighbor_id, similarity
    FROM ({_similarities_sql(item_sets)})
    QUALIFY rank <= 30
    """


def _recommendations_sql(item_sets: str) -> str:
    return f"""
    SELECT near.user_id,
        row_number() OVER (PARTITION BY near.user_id ORDER BY count(*) DESC, item_id)::INT AS rank,
        item_id, count(*) AS votes
    FROM (SELECT user_id, neighbor_id FROM ({_nearest_neighbors_sql(item_sets)})) AS near
    JOIN ({item_sets}) AS held ON held.user_id = neighbor_id
    GROUP BY near.user_id, item_id
    QUALIFY rank <= 30
    """


def _backtest_sql(item_sets: str, holdout: str) -> str:
    return f"""
    WITH lists AS ({_recommendations_sql(item_sets)}), holdout AS ({holdout}),
        judged AS (SELECT user_id FROM lists INTERSECT SELECT user_id FROM holdout)
    SELECT *, coalesce(hits / nullif(recommended, 0), 0) AS "precision",
        coalesce(hits / nullif(actual, 0), 0) AS recall
    FROM (
        SELECT (SELECT count(*) FROM judged) AS users,
            (SELECT count(*) FROM lists JOIN judged USING (user_id)) AS recommended,
            (SELECT count(*) FROM holdout JOIN judged USING (user_id)) AS actual,
            (SELECT count(*) FROM lists JOIN holdout USING (user_id, item_id)) AS hits
    )
    """


USER_RATING_VECTORS = f"""
SELECT user_id, movie_id, first(rating ORDER BY ts DESC, rating DESC) FILTER (isfinite(rating)) AS rating,
    count(*) OVER (PARTITION BY user_id) AS set_size
FROM ({TRAINING_RATINGS})
GROUP BY user_id, movie_id
"""

USER_JACCARD = (
    f"SELECT * FROM ({_similarities_sql(_RATING_ITEM_SETS)}) WHERE user_a < user_b"
)

NEAREST_USERS = _nearest_neighbors_sql(_RATING_ITEM_SETS)

SIMILAR_USERS = f"""
SELECT user_a, user_b, shared, similarity
FROM ({_similarities_sql(_RATING_ITEM_SETS, "size >= 5")})
WHERE user_a < user_b AND similarity >= 0.5
"""

NEIGHBOR_RECOMMENDATIONS = f"""
SELECT user_id, rank, item_id AS movie_id, votes, own IS NOT NULL AS seen
FROM ({_recommendations_sql(_RATING_ITEM_SETS)}) LEFT JOIN (SELECT *, true AS own FROM ({_RATING_ITEM_SETS})) USING (user_id, item_id)
"""

JACCARD_CF_BACKTEST = _backtest_sql(_RATING_ITEM_SETS, _RATING_HOLDOUT)

# Exact equivalents of ``sketch_jaccard`` and ``sketch_cf_backtest``, using full item sets instead of sketches.
EXACT_JACCARD = (
    f"SELECT * FROM ({_similarities_sql(EVENT_ITEM_SETS)}) WHERE user_a < user_b"
)
EXACT_CF_BACKTEST = _backtest_sql(EVENT_ITEM_SETS, _EVENT_HOLDOUT)
