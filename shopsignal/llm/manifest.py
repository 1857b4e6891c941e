"""A Merkle manifest: one digest that commits to a whole dataset, and a short inclusion proof for each document.

The documents of a source are the leaves of a hash tree whose root is the source's *subroot*. The subroots are the
leaves of a second tree, whose root identifies the dataset. Any document can be verified against a trusted root
without reading the others, and changing one source does not affect the other subroots.

Nulls have a dedicated encoding, so they hash differently from empty strings. Null sources and null ids sort
first. Rows with the same id are ordered by digest, and each duplicate row gets its own leaf. Texts are hashed in
full. Columns other than the hashed fields are ignored and not returned. An empty table has no root.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.interval_trees import (
    NODE_KEYS,
    PROOF_TYPE,
    MerkleForest,
    attach_proofs,
    compute_root_from_proof,
    build_merkle_forest,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ranking import with_position
from shopsignal.sources.schemas import SchemaError
from shopsignal.sources.versions import new_version, iter_published_versions
from shopsignal.workspace import delete_materialized, materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16


@dataclass(frozen=True)
class Manifest:
    """One tree of ``documents`` per source, the tree of ``sources``, and the ``fields`` hashed into each leaf."""

    documents: MerkleForest
    sources: MerkleForest
    fields: tuple[str, ...]

    def root(self) -> str | None:
        """Return the digest of the whole dataset, or None if it is empty."""
        root_row = self.sources.roots().select("digest").first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``documents`` count, ``subroot``, and inclusion ``proof`` up to the ``root``."""
        roots = self.sources.roots().selectExpr(
            *NODE_KEYS,
            "level",
            "digest AS root",
            f"CAST(array() AS {PROOF_TYPE}) AS proof",
        )
        leaves = self.sources.level(0).selectExpr(
            *NODE_KEYS, "source", "documents", "height", "digest AS subroot"
        )
        return attach_proofs(leaves, self.sources, roots).drop(*NODE_KEYS)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    documents: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Hash the documents and build both tiers of trees. Requires ``doc_id``, ``source`` and the ``fields`` columns.

    The texts are read once and never shuffled. Ranks come from one range-partitioned sort of the digests, which
    spreads a large source across tasks. The result does not depend on row order or partitioning.
    """
    hashed = materialize(
        documents.select(
            F.col("source").alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
        )
    )
    indexed, _ = with_position(hashed, ["tree", "doc_id", "digest"])
    tree_ranges = materialize(
        indexed.groupBy("tree").agg(
            F.min("position").alias("start"), F.count("*").alias("size")
        )
    )
    ranked = lookup_join(indexed, tree_ranges, ["tree"]).selectExpr(
        "tree", "size", "position - start AS lo", "digest", "doc_id"
    )
    document_forest = build_merkle_forest(
        materialize(ranked), fan_out, tree_ranges.agg(F.max("size")).first()[0] or 0
    )
    delete_materialized(hashed, tree_ranges)

    subroots = document_forest.roots().selectExpr(
        "tree AS source", "size AS documents", "level AS height", "digest"
    )
    subroots, n_sources = with_position(subroots, ["source"])
    leaves = subroots.selectExpr(
        "'' AS tree", f"{n_sources}L AS size", "position AS lo", "* EXCEPT (position)"
    )
    return Manifest(
        document_forest, build_merkle_forest(leaves, fan_out, n_sources), tuple(fields)
    )


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return each leaf's ``source``, ``rank`` within it, ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
    proofs = _with_proofs(
        manifest.documents.level(0).selectExpr(*NODE_KEYS, "doc_id", "digest AS leaf"),
        manifest,
    )
    return proofs.selectExpr(
        "tree AS source", "lo AS rank", "doc_id", "leaf", "subroot", "root", "proof"
    )


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row by recomputing the manifest root from the row's digest and the proof of its matching ``leaf``.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` (the recomputed root) and
    ``verified``. If several leaves share an id, the row matches the first with the same content, falling back to the
    first with that id. Rows whose id is not in the manifest get nulls and are not verified.
    """
    leaves = manifest.documents.level(0)
    first_leaf = F.min(F.struct(*NODE_KEYS, F.col("digest").alias("leaf")))
    df = documents.select("doc_id", leaf_digest(manifest.fields).alias("digest"))
    for join_keys, name in (
        (["doc_id", "digest"], "same_content"),
        (["doc_id"], "same_id"),
    ):
        df = lookup_join(
            df, leaves.groupBy(join_keys).agg(first_leaf.alias(name)), join_keys, "left"
        )
    df = df.select(
        "doc_id", "digest", F.coalesce("same_content", "same_id").alias("place")
    )
    proofs = _with_proofs(df.select("doc_id", "digest", "place.*"), manifest)
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof(F.col("digest"), F.col("proof"))
    ).drop("digest", *NODE_KEYS)
    return recomputed.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def store_manifest(manifest: Manifest, path: str) -> None:
    """Publish the manifest as the latest version under ``path``. Proofs are derived from the nodes, so are not stored."""
    spark = manifest.documents.nodes.sparkSession
    tiers = {"documents": manifest.documents, "sources": manifest.sources}
    metadata = {"fields": list(manifest.fields), "fan_out": manifest.documents.fan_out}
    metadata |= {f"{name}_height": forest.height for name, forest in tiers.items()}
    with new_version(spark, path) as version_path:
        for name, forest in tiers.items():
            forest.nodes.write.parquet(f"{version_path}/{name}")
        metadata_df = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in metadata.items())
        )
        metadata_df.write.parquet(f"{version_path}/description")


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the latest manifest under ``path``. Raises ``SchemaError`` if there is none."""
    version_path = next(iter_published_versions(spark, path), None)
    if version_path is None:
        raise SchemaError(f"{path} holds no manifest")
    metadata = spark.read.parquet(f"{version_path}/description").first()

    def load_forest(name: str) -> MerkleForest:
        return MerkleForest(
            spark.read.parquet(f"{version_path}/{name}"),
            metadata.fan_out,
            metadata[f"{name}_height"],
        )

    return Manifest(
        load_forest("documents"), load_forest("sources"), tuple(metadata.fields)
    )


def _with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    node_exprs = (
        "source AS tree",
        "documents AS size",
        "0L AS lo",
        "documents AS hi",
        "height AS level",
    )
    roots = materialize(
        manifest.subroots().selectExpr(*node_exprs, "subroot", "root", "proof")
    )
    return attach_proofs(leaves, manifest.documents, roots)
