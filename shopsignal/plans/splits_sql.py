"""DuckDB reference queries for the jobs in ``splits``."""

from shopsignal.plans.common_sql import RATING_CUTOFF
from shopsignal.sources.tables_sql import SCAN_BEHAVIOR_LOG, VALID_RATINGS

SPLIT_AT_TIME = f"""
SELECT if(ts < DATE '2014-12-18', 'before', 'after') AS side, *
FROM ({SCAN_BEHAVIOR_LOG})
WHERE ts != DATE '2014-12-18'
"""

SPLIT_BY_RANGES = f"""
SELECT range_name, log.*
FROM ({SCAN_BEHAVIOR_LOG}) AS log
JOIN (VALUES
    ('train_history', DATE '2014-11-18', DATE '2014-12-03'),
    ('train_labels', DATE '2014-12-03', DATE '2014-12-04'),
    ('score_history', DATE '2014-12-01', DATE '2014-12-18'),
    ('holdout', DATE '2014-12-18', DATE '2014-12-19')
) AS ranges(range_name, opens, closes) ON ts > opens AND ts < closes
"""

_RATINGS_WITH_CUTOFF = f"SELECT *, ({RATING_CUTOFF}) AS cut FROM ({VALID_RATINGS})"

SPLIT_BY_TIME_RATIO = f"""
SELECT if(ts < cut, 'train', 'holdout') AS side, * EXCLUDE (cut) FROM ({_RATINGS_WITH_CUTOFF}) WHERE ts != cut
"""

SPLIT_PROFILE = f"""
SELECT min(ts) AS first_ts, max(ts) AS last_ts, max(cut) AS cut_ts,
    count(*) FILTER (ts < cut) AS train_rows,
    count(*) FILTER (ts = cut) AS cut_rows,
    count(*) FILTER (ts > cut) AS holdout_rows,
    count(*) AS rating_rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM ({_RATINGS_WITH_CUTOFF})
"""
