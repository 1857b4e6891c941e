"""Operators for the catalog of items eligible for prediction. It has one row per outlet, so item ids are not unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import ITEM_KEYS
from shopsignal.functions.numbers import hash_bucket
from shopsignal.functions.parsing import null_if_empty
from shopsignal.operators.joins import lookup_join, union_all


def get_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null ``item_id`` values in the catalog."""
    return catalog.filter(F.isnotnull("item_id")).select("item_id").distinct()


def restrict_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to rows whose item is in the catalog.

    For results keyed by item, aggregate before filtering. A large catalog is then joined to only the
    aggregated rows, and Spark pushes the semi join down to the scan if the catalog can be broadcast.
    """
    return lookup_join(df, get_catalog_ids(catalog), ITEM_KEYS, "left_semi")


def restrict_stream_to_catalog(
    events: DataFrame,
    catalog: DataFrame,
    max_broadcast_rows: int = 5_000_000,
    num_salts: int = 32,
) -> DataFrame:
    """Filter a stream to catalog items before a stateful operator, where Spark does not handle skew automatically.

    Broadcast the catalog if it has at most ``max_broadcast_rows`` rows. Otherwise, salt the join ``num_salts`` ways.
    """
    if catalog.count() <= max_broadcast_rows:
        return events.join(
            F.broadcast(catalog.select("item_id")), "item_id", "left_semi"
        ).select(*events.columns)
    salted_catalog = get_catalog_ids(catalog).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_events = events.withColumn("salt", hash_bucket(num_salts, "user_id", "ts"))
    return salted_events.join(salted_catalog, ["item_id", "salt"], "left_semi").select(
        *events.columns
    )


def flag_catalog_items(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add an ``in_catalog`` column indicating whether each row's item is in the catalog."""
    catalog_items = get_catalog_ids(catalog).withColumn("listed", F.lit(True))
    return lookup_join(df, catalog_items, ITEM_KEYS, "left").select(
        *df.columns, F.isnotnull("listed").alias("in_catalog")
    )


def summarize_outlets(catalog: DataFrame) -> DataFrame:
    """Return each item's row count, distinct geohash count and category (null if its non-null categories conflict)."""
    category = F.min("item_category")
    return (
        catalog.filter(F.isnotnull("item_id"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct(null_if_empty(F.col("item_geohash"))).alias("geohashes"),
            F.when(category == F.max("item_category"), category).alias("item_category"),
        )
    )


def count_geohash_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count event-outlet combinations that share an item, and those that also share a geohash.

    ``matches`` have equal geohashes and ``missing_matches`` have both null or both empty. Counts are computed as
    products of group sizes to avoid a join explosion for popular items with many outlets.
    """
    locations = union_all(
        events.selectExpr("item_id", "user_geohash AS place", "true AS is_event"),
        catalog.selectExpr("item_id", "item_geohash AS place", "false AS is_event"),
    )
    geohash_counts = (
        locations.filter(F.isnotnull("item_id"))
        .groupBy("item_id", "place")
        .agg(
            F.count_if("is_event").alias("events"),
            F.count_if(~F.col("is_event")).alias("outlets"),
        )
    )
    match_count = F.col("events") * F.col("outlets")
    has_geohash = F.col("place") != ""
    agg_exprs = {
        "combinations": F.sum("events") * F.sum("outlets"),
        "matches": F.sum(F.when(has_geohash, match_count).otherwise(0)),
        "missing_matches": F.sum(F.when(has_geohash, 0).otherwise(match_count)),
    }
    item_counts = geohash_counts.groupBy("item_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return item_counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in agg_exprs)
    )
