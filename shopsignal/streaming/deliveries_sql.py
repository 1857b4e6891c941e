"""DuckDB reference query for the output table of the ``deliveries`` job."""

from shopsignal.plans.ingest_sql import DELIVERED_EVENTS

DELIVERED_CATALOG_EVENTS = f"""
SELECT * FROM ({DELIVERED_EVENTS}) WHERE item_id IN (SELECT item_id FROM item_catalog)
"""
