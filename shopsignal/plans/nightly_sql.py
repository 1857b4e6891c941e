"""DuckDB reference queries for the parts of ``nightly`` that can be expressed in plain SQL."""

from shopsignal.plans.common_sql import (
    affinities_sql,
    dates,
    history,
    catalog_events_sql,
)
from shopsignal.plans.ingest_sql import LOGGED_AND_DELIVERED_EVENTS

_HISTORY = history(
    catalog_events_sql(LOGGED_AND_DELIVERED_EVENTS), dates("2014-12-20"), 17
)

# The second nightly submission with the ``never_bought`` filter, assuming the model predicts every pair positive.
BEST_NEVER_BOUGHT_PAIRS = f"""
SELECT as_of, (row_number() OVER (ORDER BY round(affinity, 9) DESC, user_id, item_id))::INT AS rank,
    user_id, item_id, affinity AS rating, count(*) OVER () AS screened, screened AS candidates
FROM ({affinities_sql(_HISTORY)}) ANTI JOIN (FROM ({_HISTORY}) WHERE behavior_type = 4) USING (user_id, item_id)
QUALIFY rank <= 600
"""
