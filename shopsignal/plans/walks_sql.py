"""DuckDB SQL equivalents of the jobs in ``walks``."""

from shopsignal.plans.common_sql import TRAINING_RATINGS

_EDGE_ENDS = f"""
SELECT 'user' AS kind, user_id AS entity_id, 'movie' AS other_kind, movie_id AS other_id
FROM ({TRAINING_RATINGS})
UNION ALL
SELECT 'movie', movie_id, 'user', user_id FROM ({TRAINING_RATINGS})
"""

BIPARTITE_GRAPH = f"""
SELECT kind, entity_id, count(*) AS degree, count(DISTINCT other_id) AS neighbors
FROM ({_EDGE_ENDS})
GROUP BY ALL
"""

# The restart probability is applied through an extra self-loop on the root vertex.
_RANDOM_WALK_CTES = f"""
    root AS MATERIALIZED (SELECT max(user_id) AS user_id FROM ({TRAINING_RATINGS}) HAVING count(*) > 0),
    moves AS MATERIALIZED (
        SELECT *, 0.5::DOUBLE / count(*) OVER (PARTITION BY kind, entity_id) AS share, 0.0 AS restart
        FROM ({_EDGE_ENDS})
        UNION ALL
        SELECT 'user', user_id, 'user', user_id, 0, 0.5 FROM root
    ),
    walk(step, kind, entity_id, score) AS (
        SELECT 0, 'user', user_id, 1::DOUBLE FROM root
        UNION ALL
        SELECT step + 1, other_kind, other_id, sum(score * share + restart)
        FROM walk JOIN moves USING (kind, entity_id)
        WHERE step < 10
        GROUP BY step, other_kind, other_id
    )
"""

PERSONAL_RANK_SCORES = f"""
WITH RECURSIVE {_RANDOM_WALK_CTES}
SELECT kind, entity_id, coalesce(score, 0) AS score
FROM ({BIPARTITE_GRAPH}) LEFT JOIN (SELECT * FROM walk WHERE step = 10) USING (kind, entity_id)
"""

PERSONAL_RANK_TOP_MOVIES = f"""
WITH RECURSIVE {_RANDOM_WALK_CTES}, rated AS (SELECT movie_id FROM ({TRAINING_RATINGS}) JOIN root USING (user_id))
SELECT if(step = 1, 'rated', 'unrated') AS candidates,
    row_number() OVER (PARTITION BY step ORDER BY round(score, 12) DESC, entity_id)::INT AS rank,
    (SELECT user_id FROM root) AS user_id, entity_id AS movie_id, score
FROM walk
WHERE kind = 'movie' AND score > 0 AND (step = 1 OR step = 3 AND entity_id NOT IN (SELECT movie_id FROM rated))
QUALIFY rank <= 10
"""

# Exact scores of all unrated movies reachable in three steps: the candidates for ``personal_rank_all_users``.
THREE_STEP_SCORES = f"""
WITH moves AS (
    SELECT user_id, movie_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS to_movie,
        count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS to_user
    FROM ({TRAINING_RATINGS})
    GROUP BY user_id, movie_id
), peers AS (
    SELECT a.user_id, b.user_id AS peer, sum(a.to_movie * b.to_user) AS chance
    FROM moves AS a JOIN moves AS b USING (movie_id)
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT peers.user_id, movie_id, 0.125 * sum(chance * to_movie) AS score
    FROM peers JOIN moves ON moves.user_id = peer
    GROUP BY ALL
)
ANTI JOIN moves USING (user_id, movie_id)
"""
