"""DuckDB reference queries for the jobs in ``followers``."""

from shopsignal.plans.common_sql import parse_integer_sql

READ_EDGE_LIST = rf"""
SELECT {parse_integer_sql("f[1]")} AS src, {parse_integer_sql("f[2]")} AS dst
FROM (SELECT regexp_extract_all(line, '[^ \t]+') AS f FROM follower_lines)
WHERE src IS NOT NULL AND dst IS NOT NULL
"""

READ_VERTEX_NAMES = f"""
SELECT {parse_integer_sql("f[1]")} AS vertex_id, f[2] AS name
FROM (SELECT string_split(line, ',') AS f FROM account_lines)
WHERE vertex_id IS NOT NULL AND name != ''
"""

EDGE_TRANSITION_WEIGHTS = f"""
SELECT src, dst, count(*) AS edge_cnt, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS out_degree,
    1 / out_degree AS weight
FROM ({READ_EDGE_LIST})
GROUP BY src, dst
"""

_GRAPH_CTES = f"""
    links AS MATERIALIZED ({EDGE_TRANSITION_WEIGHTS}),
    vertices AS MATERIALIZED (SELECT src AS vertex_id FROM links UNION SELECT dst FROM links)
"""

PAGERANK_FIXED = f"""
WITH RECURSIVE {_GRAPH_CTES}, scores(step, vertex_id, score) AS (
    SELECT 0, vertex_id, 0.15::DOUBLE FROM vertices
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM scores
    JOIN (
        SELECT src, dst, edge_cnt * weight AS share FROM links
        UNION ALL
        SELECT vertex_id, vertex_id, 0 FROM vertices
    ) ON src = vertex_id
    WHERE step < 10
    GROUP BY step, dst
)
SELECT vertex_id, score FROM scores WHERE step = 10
"""

PAGERANK_CONVERGED = f"""
WITH RECURSIVE {_GRAPH_CTES}, gains(vertex_id, delta) AS (
    SELECT vertex_id, 0.15::DOUBLE FROM vertices
    UNION ALL
    SELECT dst, 0.85 * sum(delta * edge_cnt * weight)
    FROM gains JOIN links ON src = vertex_id
    WHERE delta > 0.0001
    GROUP BY dst
)
SELECT vertex_id, sum(delta) AS score FROM gains GROUP BY vertex_id
"""

FOLLOWER_PAGERANK_REPORT = f"""
SELECT vertex_id, name, score FROM ({READ_VERTEX_NAMES}) JOIN ({PAGERANK_CONVERGED}) USING (vertex_id)
"""
