"""DuckDB reference queries for the jobs in ``datasets``."""

from shopsignal.plans.common_sql import (
    CATALOG_HISTORY,
    CATALOG_TRUTH,
    HOLDOUT_DAY,
    dates,
    history,
    catalog_events_sql,
    purchases,
)
from shopsignal.plans.features_sql import pair_features_sql, user_features_sql
from shopsignal.sources.tables_sql import VALID_EVENTS


def _user_examples_sql(split_name: str, snapshots: str, history_days: int) -> str:
    return f"""
    SELECT '{split_name}' AS dataset, as_of, user_id, coalesce(bought, 0) AS label, * EXCLUDE (as_of, user_id, bought)
    FROM ({user_features_sql(history(VALID_EVENTS, snapshots, history_days))})
    LEFT JOIN (SELECT DISTINCT as_of, user_id, 1 AS bought FROM ({purchases(VALID_EVENTS, snapshots)}))
        USING (as_of, user_id)
    """


BUILD_USER_DATASET = f"""
({_user_examples_sql("train", dates("2014-12-03", "2014-12-13"), 15)})
UNION ALL
({_user_examples_sql("score", HOLDOUT_DAY, 17)})
"""

_TRAINING_HISTORY = history(VALID_EVENTS, dates("2014-12-03"), 15)
_TRAINING_LABELS = f"""
SELECT DISTINCT user_id, item_id, 1 AS bought FROM ({purchases(VALID_EVENTS, dates("2014-12-03"))})
"""


def affinity_pair_dataset_sql(
    events: str, training_date: str, scoring_date: str
) -> str:
    """Return SQL equivalent to ``build_pair_dataset`` for these events and dates, using raw affinity as the rating."""
    labels = f"SELECT DISTINCT user_id, item_id, 1 AS bought FROM ({purchases(events, dates(training_date))})"
    return f"""
    SELECT 'train' AS dataset, as_of, user_id, item_id, coalesce(bought, 0) AS label,
        * EXCLUDE (as_of, user_id, item_id, bought)
    FROM ({pair_features_sql(history(events, dates(training_date), 15))}) LEFT JOIN ({labels}) USING (user_id, item_id)
    UNION ALL
    SELECT 'score', as_of, user_id, item_id, NULL, * EXCLUDE (as_of, user_id, item_id)
    FROM ({pair_features_sql(history(catalog_events_sql(events), dates(scoring_date), 17))})
    """


AFFINITY_PAIR_DATASET = affinity_pair_dataset_sql(
    VALID_EVENTS, "2014-12-03", "2014-12-18"
)

FEATURE_SET_ROUND_TRIP = f"""
WITH examples AS (
    SELECT if(bought = 1, 'positive', 'negative') AS dataset, user_id, item_id, behavior_type
    FROM ({_TRAINING_HISTORY}) LEFT JOIN ({_TRAINING_LABELS}) USING (user_id, item_id)
    UNION ALL
    SELECT 'score', user_id, item_id, behavior_type FROM ({CATALOG_HISTORY})
)
SELECT dataset, count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL) AS row_count, 165 AS width,
    count(*) FILTER (behavior_type = 1) AS history_views
FROM (VALUES ('positive'), ('negative'), ('score')) AS parts(dataset) LEFT JOIN examples USING (dataset)
GROUP BY dataset
UNION ALL
SELECT 'catalog', count(DISTINCT item_id), 0, 0 FROM item_catalog
UNION ALL
SELECT 'truth', count(*), 0, 0 FROM ({CATALOG_TRUTH})
"""
