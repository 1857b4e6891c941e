"""DuckDB reference query for the ``summaries`` output, fully recomputed from raw events."""

from shopsignal.plans.datasets_sql import affinity_pair_dataset_sql
from shopsignal.plans.ingest_sql import LOGGED_AND_DELIVERED_EVENTS

NEXT_DAY_PAIR_DATASET = affinity_pair_dataset_sql(
    LOGGED_AND_DELIVERED_EVENTS, "2014-12-04", "2014-12-19"
)
