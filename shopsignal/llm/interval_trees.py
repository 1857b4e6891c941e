"""Merkle trees as DataFrames, with each node keyed by the interval of leaf ranks it covers.

A node has a ``tree`` id, that tree's leaf count (``size``), a ``level`` (0 for leaves), the half-open rank interval
[``lo``, ``hi``) and a ``digest``. The intervals are nested, so no parent or child pointers are needed:

- A node's parent is the node one level up whose interval contains its own. A level's intervals start at multiples of
  a power of the fan-out, so the range join becomes an equi-join on that bucket, with few children per join key.
- A node's siblings are the parent's ``children`` that fall outside its own interval.

Only digests and ranks are shuffled, and even a tree holding a third of all leaves does not cause partition skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import union_all
from shopsignal.workspace import materialize

NODE_KEYS = ("tree", "size", "lo", "hi")

# A Merkle proof has one step per level, from leaf to root, holding the left and right sibling digests.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"

_CHILDREN_TYPE = "array<struct<lo: bigint, hi: bigint, digest: string>>"


@dataclass(frozen=True)
class MerkleForest:
    """The ``nodes`` of a set of Merkle trees. ``height`` is the root level of the tallest tree."""

    nodes: DataFrame
    fan_out: int
    height: int

    def level(self, level: int) -> DataFrame:
        """Return the nodes at the given level."""
        return self.nodes.filter(F.col("level") == level)

    def roots(self) -> DataFrame:
        """Return the root node of each tree. In a single-leaf tree, the leaf is the root."""
        return self.nodes.filter("lo = 0 AND hi = size")


def hash_digests(digests: Column) -> Column:
    """Concatenate an array of hex digests and return the SHA-256 of the result."""
    return F.sha2(F.concat_ws("", digests), 256)


def build_merkle_forest(
    leaves: DataFrame, fan_out: int, max_tree_size: int
) -> MerkleForest:
    """Build trees bottom-up by hashing groups of ``fan_out`` adjacent nodes into parents. The last group may be smaller.

    ``leaves`` must be materialized and have ``tree``, ``size``, ``lo`` (the leaf rank) and ``digest``; extra columns
    are allowed. ``max_tree_size`` is an upper bound on the number of leaves per tree.
    """
    if fan_out < 2:
        raise ValueError(f"a parent needs room for at least 2 children, not {fan_out}")
    levels = [
        leaves.withColumns(
            {"hi": F.col("lo") + 1, "children": F.lit(None).cast(_CHILDREN_TYPE)}
        )
    ]
    while fan_out ** (len(levels) - 1) < max_tree_size:
        sibling_groups = (
            levels[-1]
            .filter("hi - lo < size")
            .groupBy("tree", "size", _bucket("lo", fan_out ** len(levels)))
        )
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias(
            "children"
        )
        parents = sibling_groups.agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), children
        ).select(*NODE_KEYS, "children")
        levels.append(
            materialize(
                parents.withColumn("digest", hash_digests(F.col("children.digest")))
            )
        )
    nodes = union_all(
        *(nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels))
    )
    return MerkleForest(nodes, fan_out, len(levels) - 1)


def attach_proofs(
    leaves: DataFrame, forest: MerkleForest, roots: DataFrame
) -> DataFrame:
    """Add the Merkle ``proof`` and the root's extra columns to each leaf row (keyed by ``NODE_KEYS``), or nulls if unmatched.

    ``roots`` must have ``NODE_KEYS``, ``level`` and their own ``proof``, which is empty unless they are leaves of
    another tree. Proofs are propagated top-down one level at a time, so leaf proofs are never shuffled.
    """
    inherited_cols = roots.drop(*NODE_KEYS, "level", "proof").columns
    seed_roots = roots.withColumn("children", F.lit(None).cast(_CHILDREN_TYPE))
    ancestors = []
    for level in range(forest.height, -1, -1):
        nodes = forest.level(level).select(*NODE_KEYS, "children") if level else leaves
        parents = union_all(
            seed_roots.filter(F.col("level") == level).drop("level"), *ancestors
        )
        ancestors = [
            _propagate_proofs(
                nodes, parents, forest.fan_out ** (level + 1), inherited_cols
            )
        ]
    return ancestors[0]


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof. It matches the tree's root only if the leaf is unmodified."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: hash_digests(
            F.concat(step.before, F.array(digest), step.after)
        ),
    )


def proof_siblings(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered bottom-up and left to right."""
    return F.flatten(F.transform(proof, lambda step: F.concat(step.before, step.after)))


def _propagate_proofs(
    nodes: DataFrame, parents: DataFrame, bucket_size: int, inherited_cols: list[str]
) -> DataFrame:
    """Join each node to its parent and prepend the node's sibling digests to the parent's proof."""
    same_bucket = F.expr("tree <=> parent.tree") & (
        _bucket("lo", bucket_size) == _bucket("parent.lo", bucket_size)
    )
    within_parent = F.expr("parent.lo <= lo AND hi <= parent.hi")
    left_siblings = F.filter(
        "parent.children", lambda child: child.hi <= F.col("lo")
    ).digest.alias("before")
    right_siblings = F.filter(
        "parent.children", lambda child: child.lo >= F.col("hi")
    ).digest.alias("after")
    extended_proof = F.concat(
        F.array(F.struct(left_siblings, right_siblings)), "parent.proof"
    )
    proof = F.when(F.isnull("parent.children"), F.col("parent.proof")).otherwise(
        extended_proof
    )
    joined = nodes.join(
        parents.select(F.struct("*").alias("parent")),
        same_bucket & within_parent,
        "left",
    )
    return joined.select(
        *nodes.columns,
        *(f"parent.{name}" for name in inherited_cols),
        proof.alias("proof"),
    )


def _bucket(rank_col: str, bucket_size: int) -> Column:
    return F.expr(f"{rank_col} DIV {bucket_size}")
