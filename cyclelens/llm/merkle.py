"""Merkle manifest for a table: a root digest that commits to every row, plus a compact inclusion proof per row.

The rows of each source are the leaves of one tree, and the roots of those trees (subroots) are the leaves of a
top-level tree. Each level is built with a self-join: every node computes the sibling indices in its run (a group of
``arity`` consecutive nodes) and is equi-joined with those siblings. This yields the node's proof step, and the first
node of each run then emits the parent. Work is partitioned by run rather than by source, so it tolerates source skew.

Digests are lowercase hex SHA-256 strings. Parent digests are computed over the hex text, not the raw bytes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import quoted
from cyclelens.llm.batches import session_setting, materialize
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.storage import exists, read_text, scratch_folder, write_text
from cyclelens.sources.tables import store

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_EMPTY_PROOF_SQL = "cast(array() as array<struct<before: string, after: string>>)"
# Disabling this lets the join on run and index reuse the partitioning by run, so only the nodes are shuffled.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the digest of a row. Each field is encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    string_cols = (F.col(quoted(name)).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof. Return null if the leaf is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the digest of all siblings in a proof, concatenated from leaf to root and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _with_leaf_index(leaves: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each leaf's ``index`` in its ``tree`` and the tree's ``width``. A large tree spans many range partitions."""
    sorted_df = (
        store(leaves)
        .repartitionByRange("tree", *sort_cols)
        .sortWithinPartitions("tree", *sort_cols)
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "index": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("tree", "part").agg(
        F.max("index").alias("last"), F.count("*").alias("size")
    )
    window = Window.partitionBy("tree")
    offset = F.sum("size").over(window.orderBy("part")) - 1 - F.col("last")
    offsets = partition_stats.select(
        "tree", "part", offset.alias("shift"), F.sum("size").over(window).alias("width")
    )
    return (
        skew_aware_join(indexed, offsets, ["tree", "part"])
        .withColumn("index", F.expr("index + shift"))
        .drop("part", "shift")
    )


def _sibling_indices(arity: int) -> Column:
    index = F.col("index")
    if arity == 2:
        return F.array(index.bitwiseXOR(1))
    return F.array(
        *(F.col("run") * arity + (index + offset) % arity for offset in range(1, arity))
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's ``run`` and ``siblings``, the other digests in that run concatenated as bytes."""
    level = nodes.withColumn("run", F.expr(f"index div {arity}")).repartition(
        "tree", "run"
    )
    siblings = level.selectExpr(
        "tree",
        "run",
        "index as wanted",
        "named_struct('at', index, 'digest', digest) as other",
    )
    joined = level.withColumn("wanted", F.explode(_sibling_indices(arity))).join(
        siblings, ["tree", "run", "wanted"], "left"
    )
    sorted_digests = F.sort_array(F.collect_list("other"))["digest"]
    return joined.groupBy("run", *nodes.columns).agg(
        F.unhex(F.array_join(sorted_digests, "")).alias("siblings")
    )


def _proof_step(arity: int) -> Column:
    """Return a struct of the sibling digests before and after a node in its run."""
    siblings = F.lower(F.hex("siblings"))
    split_pos = (F.col("index") % arity * 64).cast("int")
    return F.struct(
        F.left(siblings, split_pos).alias("before"),
        F.substr(siblings, split_pos + 1).alias("after"),
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    """Build the parent level from the first node of each run. In a single-leaf tree, the leaf is the root."""
    parent_digest = F.sha2(F.concat("digest", _proof_step(arity)["after"]), 256)
    return level.filter(F.col("index") % arity == 0).select(
        "tree",
        F.col("run").alias("index"),
        F.expr(f"(width + {arity - 1}) div {arity}").alias("width"),
        F.when(F.col("width") > 1, parent_digest)
        .otherwise(F.col("digest"))
        .alias("digest"),
    )


def _build_levels(
    nodes: DataFrame, arity: int, folder: str
) -> tuple[list[DataFrame], DataFrame]:
    """Write the levels of all trees and return them along with each ``tree``'s root ``digest`` and ``height``."""
    levels, roots = [], []
    while not levels or not nodes.isEmpty():
        with session_setting(
            nodes.sparkSession, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
        ):
            levels.append(
                store(_with_siblings(nodes, arity), f"{folder}/level-{len(levels)}")
            )
        parents = _build_parent_level(levels[-1], arity)
        roots.append(
            parents.filter("width = 1").select(
                "tree", "digest", F.lit(len(levels)).alias("height")
            )
        )
        nodes = parents.filter("width > 1")
    return levels, reduce(DataFrame.union, roots)


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Propagate the columns of ``roots`` down to the leaves, prepending a step to ``proof`` at each level.

    The upper part of a proof is shuffled once per run; complete proofs are never shuffled.
    """
    nodes = None
    for height in range(len(levels), 0, -1):
        parents = (
            roots.filter(F.col("height") == height)
            .drop("height")
            .withColumn("run", F.lit(0).cast("long"))
        )
        if nodes is not None:
            parents = parents.union(
                nodes.withColumn("run", F.col("index")).select(parents.columns)
            )
        proof = F.when(
            F.col("width") > 1, F.concat(F.array(_proof_step(arity)), "proof")
        ).otherwise(F.col("proof"))
        nodes = (
            levels[height - 1].join(parents, ["tree", "run"]).withColumn("proof", proof)
        )
    return nodes


@dataclass(frozen=True)
class MerkleManifest:
    """The stored levels of the per-source trees and the top-level tree. ``root`` is None for an empty table."""

    root: str | None
    arity: int
    fields: Sequence[str]
    source_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        arity: int = 16,
        fields: Sequence[str] = DOCUMENT_FIELDS,
    ) -> MerkleManifest:
        """Hash the ``fields`` of every row and write the manifest to a new folder (a scratch folder by default).

        Within a ``source``, leaves are sorted by ``doc_id`` (nulls first), then by digest; each duplicate row gets its
        own leaf. Sources are sorted in byte order, nulls first. A partial last run is hashed like any other, even with
        only one node. Other columns are ignored. Each text is read once, in full, and only digests are shuffled.
        """
        if arity < 2 or not {"doc_id", "source"} <= set(fields):
            raise ValueError(
                "the arity must be at least 2, and the fields must include doc_id and source"
            )
        spark = docs.sparkSession
        folder = folder or scratch_folder(spark, "manifest")
        if exists(spark, f"{folder}/sources"):
            raise FileExistsError(f"{folder} holds a manifest already")
        tree_key = F.coalesce(
            F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
        )
        leaves = docs.select(
            tree_key.alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
        )
        source_levels, subroots = _build_levels(
            _with_leaf_index(leaves, "doc_id", "digest"), arity, f"{folder}/sources"
        )
        top_leaves = subroots.withColumnRenamed("tree", "member").withColumn(
            "tree", F.lit("")
        )
        top_levels, root_df = _build_levels(
            _with_leaf_index(top_leaves, "member"), arity, f"{folder}/top"
        )
        (root,) = root_df.select("digest").first() or (None,)
        heights = {"sources": len(source_levels), "top": len(top_levels)}
        metadata = {
            "root": root,
            "arity": arity,
            "fields": list(fields),
            "heights": heights,
        }
        write_text(spark, f"{folder}/manifest.json", json.dumps(metadata, indent=2))
        return cls(root, arity, list(fields), source_levels, top_levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MerkleManifest:
        """Load a fully written manifest from ``folder``."""
        metadata = json.loads(read_text(spark, f"{folder}/manifest.json"))
        levels = (
            [
                spark.read.parquet(f"{folder}/{subdir}/level-{height}")
                for height in range(metadata["heights"][subdir])
            ]
            for subdir in ("sources", "top")
        )
        return cls(metadata["root"], metadata["arity"], metadata["fields"], *levels)

    def proofs(self) -> DataFrame:
        """Return one row per leaf with ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists the sibling digests ``before`` and ``after`` the node at each level, from leaf to root.
        """
        return self._with_proofs(self.source_levels[0])

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the table against the manifest, returning ``proofs`` plus ``folded_root`` and ``verified``.

        Each root is recomputed from the identical row in the copy, falling back to a modified row with the same id (the
        smallest digest breaks ties). If neither exists, ``folded_root`` is null and ``verified`` is false.
        """
        leaves = self.source_levels[0]
        copy_digests = store(
            docs.select(
                F.col("doc_id").alias("copy_id"),
                leaf_digest(self.fields).alias("digest"),
            )
        )
        modified = (
            copy_digests.join(leaves, "digest", "left_anti")
            .groupBy("copy_id")
            .agg(F.min("digest").alias("found"))
        )
        unmatched = leaves.join(copy_digests, "digest", "left_anti").join(
            modified, F.expr("doc_id <=> copy_id"), "left"
        )
        changes = unmatched.select("tree", "index", F.struct("found").alias("change"))
        proofs_df = self._with_proofs(
            skew_aware_join(leaves, changes, ["tree", "index"], "left"), "change"
        )
        actual_leaf = F.when(F.col("change").isNull(), F.col("leaf")).otherwise(
            F.col("change.found")
        )
        recomputed = proofs_df.withColumn(
            "folded_root", compute_root_from_proof(actual_leaf, F.col("proof"))
        ).drop("change")
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that have no matching leaf in the manifest, i.e. added or modified rows."""
        manifest_digests = self.source_levels[0].select("digest").alias("manifest")
        return docs.join(
            manifest_digests,
            leaf_digest(self.fields) == F.col("manifest.digest"),
            "left_anti",
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        top_node = self.top_levels[-1].filter("index = 0")
        root_proof = top_node.selectExpr(
            "tree", f"{len(self.top_levels)} as height", f"{_EMPTY_PROOF_SQL} as proof"
        )
        top_leaves = _propagate_proofs(self.top_levels, root_proof, self.arity)
        subroots = store(
            top_leaves.selectExpr(
                "member as tree", "height", "digest as subroot", "proof"
            )
        )
        proofs_df = _propagate_proofs(
            [leaves, *self.source_levels[1:]], subroots, self.arity
        )
        source = F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("source")
        root = F.lit(self.root).cast("string").alias("root")
        return proofs_df.select(
            "doc_id",
            source,
            F.col("digest").alias("leaf"),
            "subroot",
            root,
            "proof",
            *extra_cols,
        )
