"""Deep gradient-boosted trees and random forests for large training sets.

Spark ML shuffles a histogram from every partition for every node, and most nodes of a deep tree hold only a handful
of examples. Here, distributed histograms are used only for the *top tree* (``crowns`` holds one per tree): the few
nodes that are too large for one task. The examples below it are shuffled once, and each *subtree* is then grown
locally in a single task (as in PLANET, Panda et al., 2009).

Binning, splitting, pruning, loss and voting follow Spark ML. Random sampling differs, and ties between splits resolve
to the first split, whereas in Spark ML they depend on floating-point rounding.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignal.functions.numbers import uniform
from shopsignal.operators.forests import broadcast_trees, sum_leaves
from shopsignal.operators.joins import union_all
from shopsignal.operators.tree_tasks import (
    Grower,
    Node,
    best_splits,
    compressed,
    even_thresholds,
)
from shopsignal.session import (
    SHUFFLE_CLEANUP,
    create_isolated_session,
    bind_to_session,
    choose_partition_count,
)
from shopsignal.sources.schemas import VECTOR_COLUMN
from shopsignal.workspace import checkpoint, materialize

SUBTREE_ROWS = 250_000

_TopTrees = Mapping[int, Sequence[Node]]
_Histograms = dict[tuple[int, int], np.ndarray]

_NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "feature": pa.int32(),
        "bin": pa.int32(),
        "value": pa.float64(),
        "to_left": pa.int32(),
        "to_right": pa.int32(),
    }
)
_BLOCK_SCHEMA = "block long, examples binary, signs binary, margins binary"
_HISTOGRAM_SCHEMA = "key long, sums binary"
# The top tree sums targets in fixed point, so its histograms are exact in any order and can be subtracted.
# With this many fractional bits, the sums of a block still fit in a double.
_TARGET_BITS = 35
# If a level's per-partition histograms exceed this size, they are merged on the executors before being collected.
_MAX_COLLECT_BYTES = 32 << 20
# Maximum examples times candidate features. Bounds a subtree's training time, as ``SUBTREE_ROWS`` bounds its memory.
_SUBTREE_CELLS = 16_000_000
# A boosting round waits for its largest subtree, so split it into this many subtrees unless they are already cheap.
_ROUND_SUBTREES, _QUICK_CELLS = 12, 4_000_000
# As in Spark ML, bin thresholds are estimated from a sample of at least this size. Trees are fitted to all examples.
_BINNING_SAMPLE_ROWS = 10_000
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BLOCK_ROWS = 20_000
# A node id is its subtree root's index in the top tree, followed by this many bits for its index within the subtree.
_SUBTREE_BITS = 32


def fit_boosted_trees(
    estimator: GBTClassifier,
    df: DataFrame,
    num_rows: int,
    subtree_rows: int = SUBTREE_ROWS,
) -> DataFrame:
    """Fit boosted trees to all ``num_rows`` rows with logistic loss and return their nodes for ``load_forest``.

    A task holds at most ``subtree_rows`` rows at a time. This limit does not affect the fitted trees.
    """
    grower, blocks = _prepare_training_blocks(estimator, df, num_rows)
    subtree_rows = min(
        subtree_rows, max(num_rows // _ROUND_SUBTREES, _QUICK_CELLS // grower.tried)
    )
    tree_dfs = []
    for tree_id in range(estimator.getMaxIter()):
        if tree_dfs:
            blocks = _with_residuals(grower, blocks, tree_dfs[-1])
        value = F.col("value") * F.when(
            F.col("feature") < 0, estimator.getStepSize() if tree_id else 1
        ).otherwise(1)
        nodes = bind_to_session(
            _grow_trees(grower, blocks, num_rows, [tree_id], subtree_rows),
            df.sparkSession,
        )
        tree_dfs.append(nodes.withColumns({"grove": F.lit(tree_id), "value": value}))
    return union_all(*tree_dfs)


def fit_bagged_trees(
    estimator: RandomForestClassifier,
    df: DataFrame,
    num_rows: int,
    trees_per_group: int,
    subtree_rows: int = SUBTREE_ROWS,
) -> DataFrame:
    """Fit a random forest and return its nodes for ``load_forest``.

    All trees are grown together. The ``grove`` column assigns them to groups of ``trees_per_group``.
    """
    nodes = _grow_trees(
        *_prepare_training_blocks(estimator, df, num_rows),
        num_rows,
        range(estimator.getNumTrees()),
        subtree_rows,
    )
    return bind_to_session(
        nodes.selectExpr("*", f"int(tree DIV {trees_per_group}) AS grove"),
        df.sparkSession,
    )


def _prepare_training_blocks(
    estimator: GBTClassifier | RandomForestClassifier, df: DataFrame, num_rows: int
) -> tuple[Grower, DataFrame]:
    """Return a ``Grower`` configured from the estimator, and the rows binned and packed into blocks.

    Labels are encoded as -1 or +1 in ``signs`` and also serve as the initial targets.
    """
    spark = df.sparkSession
    max_bins = estimator.getMaxBins()
    seed = estimator.getSeed()
    indexed_df = bind_to_session(
        df, create_isolated_session(spark, {_ARROW_BATCH_SIZE_KEY: _BLOCK_ROWS})
    ).select(
        F.monotonically_increasing_id().alias("number"),
        "label",
        vector_to_array(VECTOR_COLUMN).alias("vector"),
    )
    sample = indexed_df.where(
        uniform("number", F.lit(seed)) * num_rows
        < max(_BINNING_SAMPLE_ROWS, max_bins**2)
    ).toArrow()
    features = (
        sample["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
        .T
    )
    is_forest = isinstance(estimator, RandomForestClassifier)
    features_per_node = (
        math.ceil(math.sqrt(len(features)))
        if is_forest and estimator.getNumTrees() > 1
        else len(features)
    )
    thresholds = np.array([even_thresholds(feature, max_bins) for feature in features])
    grower = Grower(
        thresholds, estimator.getMaxDepth(), features_per_node, is_forest, seed % 2**64
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (2 * batch["label"].to_numpy() - 1).astype(np.int8)
            examples = compressed(
                grower.pack(
                    batch["vector"].flatten().to_numpy().reshape(len(batch), -1), signs
                )
            )
            arrays = {
                "examples": [examples],
                "signs": [signs.tobytes()],
                "margins": [np.zeros(len(batch)).tobytes()],
            }
            yield pa.record_batch({"block": batch["number"][:1], **arrays})

    # Blocks are large, so send them to the Python workers one per Arrow batch.
    training_session = create_isolated_session(
        spark,
        {
            _ARROW_BATCH_SIZE_KEY: 1,
            SHUFFLE_CLEANUP: True,
            "spark.sql.adaptive.enabled": False,
        },
    )
    return grower, bind_to_session(
        checkpoint(indexed_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA)), training_session
    )


def _with_residuals(grower: Grower, blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a tree's predictions to each block's ``margins`` and set the targets to the negative gradient of the loss."""
    tree_broadcast = broadcast_trees(
        nodes.withColumn("value", F.expr("if(feature < 0, value, bin)"))
    )

    def update_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            examples = grower.unpack(block["examples"])
            bins = examples["bins"]
            signs = np.frombuffer(block["signs"], np.int8)
            leaf_values = sum_leaves(
                bins.ravel(),
                np.arange(len(bins)) * bins.shape[1],
                *tree_broadcast.value,
            )
            margins = np.frombuffer(block["margins"]) + leaf_values
            examples["target"] = 4 * signs / (1 + np.exp(2 * signs * margins))
            block |= {
                "examples": compressed(examples.tobytes()),
                "margins": margins.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])

    updated_blocks = checkpoint(blocks.mapInArrow(update_residuals, _BLOCK_SCHEMA))
    tree_broadcast.unpersist()
    return updated_blocks


def _grow_trees(
    grower: Grower,
    blocks: DataFrame,
    num_rows: int,
    tree_ids: Sequence[int],
    subtree_rows: int,
) -> DataFrame:
    """Fit the given trees to the blocks' targets and return their nodes. Runs one Spark job per top-tree level."""
    max_subtree_size = min(subtree_rows, _SUBTREE_CELLS // grower.tried, num_rows // 2)
    crowns = {tree_id: [Node(0, num_rows)] for tree_id in tree_ids}
    subtree_roots = []
    frontier = [(tree_id, 0) for tree_id in tree_ids]
    parent_hists = {}
    unit = 0.5 ** min(_TARGET_BITS, 60 - num_rows.bit_length())
    partitions = blocks.rdd.getNumPartitions()
    aggregate_fn = partial(
        _aggregate_histograms,
        grower,
        blocks.select("block", "examples"),
        partitions,
        unit,
        crowns,
    )
    while frontier:
        level_hists, parent_hists, children = (
            _compute_level_histograms(aggregate_fn, crowns, frontier, parent_hists),
            {},
            [],
        )
        for (tree_id, idx), hist in level_hists.items():
            best_split = best_splits(
                np.stack([hist[0], hist[1] * unit]), grower.candidates(tree_id, idx)
            )
            feature, split_bin, size, total, left_size, left_total = (
                field.item() for field in best_split
            )
            top_tree, node = crowns[tree_id], crowns[tree_id][idx]
            node.mean = total / size
            if feature < 0 or node.depth == grower.depth:
                continue
            node.feature, node.bin, node.left = feature, split_bin, len(top_tree)
            child_stats = (left_size, left_total), (
                size - left_size,
                total - left_total,
            )
            top_tree += [
                Node(node.depth + 1, weight, target_sum / weight)
                for weight, target_sum in child_stats
            ]
            if grower.subtracts:
                parent_hists[tree_id, node.left] = hist
            if node.depth + 1 < grower.depth:
                children += [(tree_id, node.left), (tree_id, node.left + 1)]
        subtree_roots += [
            (tree_id, idx)
            for tree_id, idx in children
            if crowns[tree_id][idx].size <= max_subtree_size
        ]
        frontier = [
            (tree_id, idx)
            for tree_id, idx in children
            if crowns[tree_id][idx].size > max_subtree_size
        ]
    if not subtree_roots:
        return blocks.sparkSession.createDataFrame(
            _build_top_tree_nodes(grower, crowns, {})
        )
    subtrees = materialize(_grow_subtrees(grower, blocks, crowns, subtree_roots))
    subtree_sizes = (
        subtrees.groupBy("tree", F.shiftright("node", _SUBTREE_BITS)).count().collect()
    )
    top_nodes = _build_top_tree_nodes(
        grower, crowns, {(tree_id, idx): size for tree_id, idx, size in subtree_sizes}
    )
    return subtrees.union(blocks.sparkSession.createDataFrame(top_nodes))


def _compute_level_histograms(
    aggregate_fn: Callable[[Sequence[tuple[int, int]]], _Histograms],
    crowns: _TopTrees,
    nodes: Sequence[tuple[int, int]],
    parent_hists: _Histograms,
) -> _Histograms:
    """Compute the histograms of ``nodes``, using histogram subtraction where the parent's is available.

    ``parent_hists`` is keyed by left child. Only the smaller sibling is aggregated, and the larger is derived from it.
    Class imbalance makes most splits uneven, so this skips most examples.
    """
    requested, derived = set(nodes), {}
    for (tree_id, left), parent_hist in parent_hists.items():
        left_is_smaller = crowns[tree_id][left].size <= crowns[tree_id][left + 1].size
        smaller, larger = (left, left + 1) if left_is_smaller else (left + 1, left)
        if (tree_id, larger) in requested:
            derived[tree_id, larger] = (tree_id, smaller), parent_hist
    hists = aggregate_fn(
        sorted(
            requested.difference(derived).union(
                sibling for sibling, _ in derived.values()
            )
        )
    )
    hists |= {
        node: parent_hist - hists[sibling]
        for node, (sibling, parent_hist) in derived.items()
    }
    return {node: hists[node] for node in nodes}


def _aggregate_histograms(
    grower: Grower,
    blocks: DataFrame,
    partitions: int,
    unit: float,
    crowns: _TopTrees,
    nodes: Sequence[tuple[int, int]],
) -> _Histograms:
    """Aggregate the histograms of ``nodes`` over all blocks, with targets quantized to multiples of ``unit``."""
    keys, crowns = {node: key for key, node in enumerate(nodes)}, {
        tree_id: crowns[tree_id] for tree_id, _ in nodes
    }
    shape = 2, 1, grower.tried, grower.thresholds.shape[1] + 1

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_hists = defaultdict(int)
        for node, examples in grower.route_batches(batches, crowns, keys):
            examples["target"] = np.rint(examples["target"] / unit)
            hist = grower.histograms(
                examples, np.zeros(len(examples), int), grower.candidates(*node)
            )
            partition_hists[keys[node]] += hist.astype(np.int64)
        if partition_hists:
            yield pa.record_batch(
                {
                    "key": list(partition_hists),
                    "sums": [hist.tobytes() for hist in partition_hists.values()],
                }
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        hist = sum(
            np.frombuffer(hist_bytes, np.int64)
            for hist_bytes in partials["sums"].to_pylist()
        )
        return pa.table({"key": partials["key"][:1], "sums": [hist.tobytes()]})

    partials_df = blocks.mapInArrow(compute_partials, _HISTOGRAM_SCHEMA)
    hists = {node: np.zeros(shape, np.int64) for node in nodes}
    if partitions * sum(hist.nbytes for hist in hists.values()) > _MAX_COLLECT_BYTES:
        partials_df = (
            partials_df.repartition(len(nodes) // 32 + 1, "key")
            .groupBy("key")
            .applyInArrow(merge_partials, _HISTOGRAM_SCHEMA)
        )
    for key, hist_bytes in partials_df.collect():
        hists[nodes[key]] += np.frombuffer(hist_bytes, np.int64).reshape(shape)
    return hists


def _grow_subtrees(
    grower: Grower,
    blocks: DataFrame,
    crowns: _TopTrees,
    roots: Sequence[tuple[int, int]],
) -> DataFrame:
    """Shuffle examples by subtree root, grow each subtree in one task, and return all nodes including the ``roots``."""
    sizes = {(tree_id, idx): crowns[tree_id][idx].size for tree_id, idx in roots}
    roots = sorted(roots, key=sizes.get, reverse=True)
    keys = {root: key for key, root in enumerate(roots)}

    def route_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for root, examples in grower.route_batches(batches, crowns, keys):
            yield pa.record_batch(
                {
                    "key": pa.array([keys[root]], pa.int32()),
                    "examples": [examples.tobytes()],
                }
            )

    def grow_subtree(chunks: pa.Table) -> pa.Table:
        tree_id, idx = roots[chunks["key"][0].as_py()]
        # Sort the chunks so that the sums do not depend on shuffle order.
        examples = np.frombuffer(
            b"".join(sorted(chunks["examples"].to_pylist())), grower.example
        )
        *splits, to_left = grower.subtree(
            tree_id, idx, crowns[tree_id][idx].depth, examples
        )
        node_ids = (idx << _SUBTREE_BITS) + np.arange(len(to_left))
        return pa.table(
            [np.full(len(node_ids), tree_id), node_ids, *splits, to_left, to_left + 1],
            schema=_NODE_SCHEMA,
        )

    num_tasks = min(
        len(roots),
        choose_partition_count(
            blocks.sparkSession, int(sum(sizes.values())), 5_000, SUBTREE_ROWS
        ),
    )
    chunks_df = blocks.select("block", "examples").mapInArrow(
        route_examples, "key int, examples binary"
    )
    return (
        chunks_df.repartitionById(num_tasks, "key")
        .groupBy("key")
        .applyInArrow(grow_subtree, from_arrow_schema(_NODE_SCHEMA))
    )


def _build_top_tree_nodes(
    grower: Grower, crowns: _TopTrees, subtree_sizes: Mapping[tuple[int, int], int]
) -> pa.Table:
    """Build the table of nodes outside the subtrees. Child offsets account for any subtrees stored in between."""
    nodes = []
    for tree_id, top_tree in crowns.items():
        sizes = [subtree_sizes.get((tree_id, idx), 1) for idx in range(len(top_tree))]
        if grower.forest:
            _prune(top_tree, sizes)
        offsets = np.cumsum([0, *sizes])
        for idx, node in enumerate(top_tree):
            if node.feature >= 0:
                fields = grower.thresholds[node.feature, node.bin], *(
                    offsets[node.left : node.left + 2] - offsets[idx]
                )
                nodes.append(
                    (tree_id, idx << _SUBTREE_BITS, node.feature, node.bin, *fields)
                )
            elif (tree_id, idx) not in subtree_sizes:
                nodes.append((tree_id, idx << _SUBTREE_BITS, -1, 0, node.mean, 0, 0))
    return pa.table(list(map(list, zip(*nodes, strict=True))), schema=_NODE_SCHEMA)


def _prune(top_tree: Sequence[Node], sizes: Sequence[int]) -> None:
    """Collapse each node whose children are leaves of the same class. ``sizes`` holds each subtree's node count."""
    for node in reversed([node for node in top_tree if node.feature >= 0]):
        left, right = top_tree[node.left : node.left + 2]
        both_leaves = (
            max(left.feature, right.feature) < 0
            and max(sizes[node.left : node.left + 2]) == 1
        )
        if both_leaves and (left.mean > 0) == (right.mean > 0):
            node.feature = -1
