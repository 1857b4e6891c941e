"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

A single bucket may contain a third of the corpus, so its pairs are never enumerated. These steps avoid that without
losing any matches:

1. Documents with identical shingle sets are collapsed into one *node*.
2. In each of its buckets, a node is compared with the *pivot*, the node with the smallest id. This connects most nodes.
3. Nodes in buckets that still span multiple components are unresolved. Those with too many unique shingles to reach
   the threshold, such as pages that only share a footer, are pruned.
4. Two remaining nodes can only match if they share one of their rarest shingles (the prefix filter of Chaudhuri et
   al.), so pages built from the same template are paired by their distinctive content. Among the nodes containing such
   a shingle, those outside the largest component are compared with the others, and each pair at most once.

Comparisons run in tiles of bounded size, and each tile returns only a spanning forest of its matches.
"""

import logging
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.numbers import hash_bucket
from shopsignal.llm.batches import map_texts
from shopsignal.llm.components import connected_components
from shopsignal.llm.documents import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    deduplicate_documents,
    select_with_keys,
    find_duplicate_keys,
)
from shopsignal.llm.minhash import (
    band_buckets,
    circulant_signature,
    intersection_sizes,
    shingle_sets,
    spanning_forest_edges,
)
from shopsignal.operators.joins import lookup_join, union_all
from shopsignal.session import get_shuffle_partitions
from shopsignal.workspace import delete_materialized, materialize, measured

logger = logging.getLogger(__name__)

# Approximate number of shingles per tile side. Each set counts as at least 256, which also bounds the number of sets.
TILE_SHINGLES = 250_000
# Tiles shrink to avoid idle tasks, down to this many sets per side.
_MIN_TILE_SETS = 32

_FILTER_ARRAY_COLUMNS = ("traits", "earlier_groups")
_HASH_LIST_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "n_shingles": pa.int64(), "buckets": _HASH_LIST_TYPE}
)


def find_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Annotate each row with its near-duplicate group. Options are passed to ``find_duplicate_groups``.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the row's connected component) and ``kept``
    (whether the row has that id). A null id is used as the component id, and marked as kept, only if the component
    has no other id. Duplicate rows all get the same result. Column name conflicts and empty inputs are handled as
    in the rest of the package.
    """
    texts = deduplicate_documents(
        documents.select("doc_id", "text"), find_duplicate_keys(documents)
    )
    groups = find_duplicate_groups(texts, **options).drop("leads")
    return join_on_document_keys(documents, groups).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Return the row with the smallest id from each ``find_duplicate_groups`` group, unchanged.

    Null ids sort last, and ties between texts with the same id are broken by text hash. Duplicate rows are reduced
    to one. A text with no words forms its own group.
    """
    documents = deduplicate_documents(documents, find_duplicate_keys(documents))
    near_duplicate_keys = (
        find_duplicate_groups(documents, **options)
        .filter("NOT leads")
        .select(*DOCUMENT_KEYS)
    )
    return join_on_document_keys(
        documents, materialize(near_duplicate_keys), "left_anti"
    )


def find_duplicate_groups(
    documents: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    bands: int = 40,
    band_rows: int = 4,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster the output of ``deduplicate_documents`` into near-duplicate groups.

    Returns the document keys, ``n_shingles``, ``component_id`` and ``leads`` (true for the group's representative).

    A text's shingles are its distinct n-grams of ``shingle_words`` words, after splitting on ASCII whitespace and
    lowercasing A-Z. A shorter text is a single shingle; a null text or one with no words has an empty set and matches
    nothing. Two texts match if their full shingle sets have a Jaccard similarity of at least ``min_percent``. With the
    default bands, a pair at exactly 75% shares no bucket with a probability of one in four million, and more similar
    pairs are missed far less often.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, shingle_words)
        buckets = band_buckets(
            np.array(
                [circulant_signature(hashes, bands * band_rows) for hashes in hash_sets]
            ),
            bands,
        )
        return pa.array(
            zip(map(xxhash.xxh3_128_digest, hash_sets), map(len, hash_sets), buckets),
            _SKETCH_TYPE,
        )

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets(texts, shingle_words)],
            _HASH_LIST_TYPE,
        )

    sketches = select_with_keys(
        documents,
        map_texts(compute_sketches, _SKETCH_TYPE, F.col("text")).alias("sketch"),
    )
    sketches = materialize(
        sketches.select(
            F.monotonically_increasing_id().alias("node"), *DOCUMENT_KEYS, "sketch.*"
        )
    )
    first_node = F.min(F.struct("node", *DOCUMENT_KEYS, "n_shingles", "buckets")).alias(
        "first"
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_node)
        .select("digest", "first.*")
    )

    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    pivots = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    bucket_members = materialize(
        lookup_join(node_buckets, pivots.filter("size > 1").drop("size"), ["bucket"])
    )
    candidates = nodes.join(bucket_members.select("node").distinct(), "node").select(
        "node", *DOCUMENT_KEYS
    )
    texts = join_on_document_keys(
        documents.select("doc_id", "text"), candidates, "inner"
    )
    node_shingles = materialize(
        texts.select(
            "node",
            map_texts(compute_shingles, _HASH_LIST_TYPE, F.col("text")).alias(
                "shingles"
            ),
        )
    )
    components = _cluster_candidates(
        bucket_members, node_shingles, min_percent, tile_shingles
    )
    delete_materialized(bucket_members, node_shingles)

    assignments = sketches.withColumnRenamed("node", "own")
    digest_components = nodes.select("digest", "node").join(components, "node", "left")
    assignments = lookup_join(
        assignments, digest_components, ["digest"], "left"
    ).withColumn("component", F.coalesce("component", "node", "own"))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEYS)
    assignments = lookup_join(
        assignments,
        assignments.groupBy("component").agg(F.min(sort_key).alias("leader")),
        ["component"],
    )
    is_representative = (sort_key == F.col("leader")).alias("leads")
    return assignments.select(
        *DOCUMENT_KEYS,
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        is_representative,
    )


def _cluster_candidates(
    bucket_members: DataFrame,
    node_shingles: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Return the connected components formed by all verified matches between nodes that share a bucket."""
    pivot_groups = bucket_members.selectExpr(
        "pivot AS group", "node", "n_shingles", "node = pivot AS probes"
    ).distinct()
    noop_filters = (
        "false AS outsider",
        "array(0L) AS traits",
        "cast(array() AS array<long>) AS earlier_groups",
    )
    pivot_groups = pivot_groups.selectExpr("*", "node AS name", *noop_filters)
    components = _verify_candidate_pairs(
        pivot_groups, node_shingles, min_percent, tile_shingles
    )

    non_pivots = lookup_join(
        bucket_members.filter("node != pivot"), components, ["node"], "left"
    )
    non_pivots = non_pivots.withColumn(
        "component", F.coalesce("component", "node")
    ).drop("pivot")
    bucket_stats = non_pivots.groupBy("bucket").agg(
        F.min("n_shingles").alias("fewest"), _has_multiple_components().alias("divided")
    )
    unresolved = lookup_join(non_pivots, bucket_stats.filter("divided"), ["bucket"])
    unresolved = materialize(
        unresolved.groupBy("node", "component", "n_shingles").agg(
            F.min("fewest").alias("fewest")
        )
    )
    eligible_nodes, (has_unresolved_pairs,) = measured(
        materialize,
        _prune_by_max_overlap(unresolved, node_shingles, min_percent),
        _has_multiple_components(),
    )
    if has_unresolved_pairs:
        # Recheck the buckets, since pruning may have left some with a single component.
        eligible_members = non_pivots.join(eligible_nodes, "node", "left_semi")
        bucket_stats = (
            eligible_members.groupBy("bucket")
            .agg(_has_multiple_components().alias("divided"))
            .filter("divided")
        )
        candidate_nodes = materialize(
            eligible_nodes.join(
                lookup_join(eligible_members, bucket_stats, ["bucket"])
                .select("node")
                .distinct(),
                "node",
            )
        )
        node_shingles = materialize(
            node_shingles.join(candidate_nodes.select("node"), "node")
        )
        prefix_groups = _group_by_rare_shingles(
            candidate_nodes, node_shingles, min_percent
        )
        candidates = union_all(
            prefix_groups.filter("outsider").withColumn("probes", F.lit(True)),
            prefix_groups,
        ).fillna({"probes": False})
        merged = _verify_candidate_pairs(
            candidates.withColumnRenamed("component", "name"),
            node_shingles,
            min_percent,
            tile_shingles,
        )
        remapped = lookup_join(
            components, merged.toDF("component", "merged"), ["component"], "left"
        )
        components = remapped.selectExpr(
            "node", "coalesce(merged, component) AS component"
        ).union(merged)
        delete_materialized(candidate_nodes, node_shingles, prefix_groups)
    delete_materialized(unresolved, eligible_nodes)
    return components


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _can_meet_threshold(max_overlap: Column, min_percent: int) -> Column:
    """Check whether sharing ``max_overlap`` of ``n_shingles`` could match a set of at least ``fewest`` shingles."""
    min_union_size = (
        F.col("n_shingles") - max_overlap + F.greatest("fewest", max_overlap)
    )
    return 100 * max_overlap >= min_percent * min_union_size


def _prune_by_max_overlap(
    unresolved: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Drop nodes that cannot reach the threshold, given that shingles unique to one node never add to an overlap."""
    postings = node_shingles.join(unresolved.select("node"), "node").select(
        "node", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_stats.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    node_stats = lookup_join(unresolved, unique_counts, ["node"], "left")
    return node_stats.filter(
        _can_meet_threshold(F.expr("n_shingles - nvl(private, 0)"), min_percent)
    ).drop("private")


def _group_by_rare_shingles(
    nodes: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Apply the prefix filter and return one row per node and candidate ``group``, with its ``earlier_groups``.

    With shingles sorted rarest first, two sets have no overlap before their first common shingle, so they can only
    match if enough shingles follow it in both. Shingles whose nodes have the same largest component form one group,
    keyed by that component, and nodes outside the component are flagged as ``outsider``. ``traits`` lists a node's
    rare shingles, collapsing those that occur in exactly the same nodes, such as the shingles of one paragraph.
    """
    postings = node_shingles.join(nodes, "node").select(
        *nodes.columns, F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_components().alias("divided")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter("divided"), ["shingle"]
    )
    remaining_count = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    rare_postings = shared_postings.withColumn("remaining", remaining_count).filter(
        _can_meet_threshold(F.col("remaining"), min_percent)
    )
    rare_postings = materialize(
        rare_postings.select("shingle", "node", "component", "n_shingles")
    )

    largest_component = F.min_by(
        "component", F.struct(-F.col("count"), "component")
    ).alias("group")
    component_stats = rare_postings.groupBy("shingle", "component").agg(
        *map(F.expr, ("count(*) count", "bit_xor(xxhash64(node)) id"))
    )
    groups = component_stats.groupBy("shingle").agg(
        largest_component,
        F.bit_xor("id").alias("trait"),
        _has_multiple_components().alias("divided"),
    )
    node_groups = lookup_join(
        rare_postings, groups.filter("divided"), ["shingle"]
    ).groupBy("node", "component", "n_shingles")
    node_groups = node_groups.agg(
        F.expr("sort_array(collect_set(group)) AS groups"),
        F.collect_set("trait").alias("traits"),
    )
    node_groups = node_groups.selectExpr(
        "*", "posexplode(groups) AS (place, group)"
    ).selectExpr(
        "* EXCEPT (groups, place)",
        "component != group AS outsider",
        "slice(groups, 1, place) AS earlier_groups",
    )
    node_groups = materialize(node_groups)
    delete_materialized(rare_postings)
    return node_groups


def _verify_candidate_pairs(
    candidates: DataFrame,
    node_shingles: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Compare the ``probes`` nodes of each ``group`` with the rest, and return connected components over ``name``.

    Both sides are hash-partitioned into blocks, and each pair of blocks is a tile. A node pair is skipped if both have
    the same ``name``, their set sizes differ too much, they share no ``traits``, or they were already paired in one of
    their ``earlier_groups``. An ``outsider`` appears on both sides, so two of them are compared in one direction only.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["probes"].to_numpy()
        sides = tile.filter(is_probe), tile.filter(~is_probe)
        vertex_ids, outsider_flags = (
            [side[column].to_numpy() for side in sides]
            for column in ("name", "outsider")
        )
        array_columns = "shingles", *_FILTER_ARRAY_COLUMNS
        shingles, rare_shingles, earlier_groups = (
            [side[column].combine_chunks() for side in sides]
            for column in array_columns
        )
        sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in shingles]
        pair_mask = np.where(
            outsider_flags[1],
            np.less.outer(*vertex_ids),
            np.not_equal.outer(*vertex_ids),
        )
        pair_mask &= 100 * np.minimum.outer(*sizes) >= min_percent * np.maximum.outer(
            *sizes
        )
        pair_mask &= intersection_sizes(*rare_shingles, pair_mask) > 0
        pair_mask &= intersection_sizes(*earlier_groups, pair_mask) == 0
        overlap = intersection_sizes(*shingles, pair_mask)
        edges = spanning_forest_edges(
            pair_mask
            & (100 * overlap >= min_percent * (np.add.outer(*sizes) - overlap))
        )
        return pa.table(
            {
                "one": [vertex_ids[0][edges[0]]],
                "other": [vertex_ids[1][edges[1]]],
                "pairs": [pair_mask.sum()],
            }
        )

    def build_load_aggregates(side: str, condition: str) -> list[Column]:
        aggregates = {"sets": "count(*)", "load": "sum(greatest(n_shingles, 256))"}
        return [
            F.expr(f"{aggregate} FILTER (WHERE {condition}) AS {side}_{name}")
            for name, aggregate in aggregates.items()
        ]

    num_partitions = get_shuffle_partitions(candidates.sparkSession)
    group_stats = candidates.groupBy("group").agg(
        *build_load_aggregates("down", "probes"),
        *build_load_aggregates("across", "NOT probes"),
    )
    workload_metrics = (
        F.expr(
            f"nvl(sum(double(down_sets) {operator} across_sets), 0) / {num_partitions}"
        )
        for operator in "*+"
    )
    group_stats, (pairs_per_task, sets_per_task) = measured(
        materialize,
        group_stats.filter("least(down_sets, across_sets) > 0"),
        *workload_metrics,
    )
    sets_per_side = math.ceil(
        max(_MIN_TILE_SETS, math.sqrt(pairs_per_task), sets_per_task)
    )
    block_count_sql = "int(ceil(greatest({0}_load / {1}, {0}_sets / {2}))) AS {0}"
    grid_sizes = group_stats.selectExpr(
        "group",
        *(
            block_count_sql.format(side, tile_shingles, sets_per_side)
            for side in ("down", "across")
        ),
    )

    block_id = hash_bucket(F.expr("if(probes, down, across)"), "node")
    opposite_block_id = F.expr("explode(sequence(0, if(probes, across, down) - 1))")
    replicated = lookup_join(candidates, grid_sizes, ["group"]).withColumns(
        {"own": block_id, "facing": opposite_block_id}
    )
    tile_expr = "if(probes, array(own, facing), array(facing, own)) AS tile"
    tile_assignments = replicated.selectExpr(
        "group", tile_expr, "probes", "node", "name", "outsider", *_FILTER_ARRAY_COLUMNS
    )
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    tiles = (
        lookup_join(tile_assignments, node_shingles, ["node"])
        .repartition(num_partitions, "group", "tile")
        .groupBy("group", "tile")
    )
    matches = tiles.applyInArrow(
        compare_tile, "one array<long>, other array<long>, pairs long"
    )
    matches, (pair_count,) = measured(
        materialize, matches, F.expr("nvl(sum(pairs), 0)")
    )
    logger.info("compared %d pairs of shingle sets", pair_count)
    components = connected_components(
        matches.selectExpr("inline(arrays_zip(one, other))")
    )
    delete_materialized(group_stats, matches)
    return components
