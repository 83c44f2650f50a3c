"""Tests for the Merkle manifest against a pure-Python reference implementation. All rows are synthetic."""

import hashlib
import random
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from cyclelens.llm.merkle import MerkleManifest, compute_root_from_proof
from cyclelens.llm.queries import audit_copy
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, arity):
    """Return the root and each leaf's inclusion proof: its left and right sibling digests at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for proof, pos in zip(proofs, positions):
            siblings, offset = sibling_groups[pos // arity], pos % arity
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, arity):
    """Return (row, leaf, subroot, root, proof) for every row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    ]
    subtrees = [
        build_reference_tree([hash_leaf(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, hash_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def run_audit(rows, modify_row):
    audit = []
    for row, leaf, subroot, root, proof in build_reference_manifest(rows, 16):
        node = hash_leaf(modify_row(row))
        for left, right in proof:
            node = digest(left, node, right)
        audit.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                digest(*map("".join, proof)),
                node,
                node == root,
            )
        )
    return audit


def make_edge_case_rows():
    """Build rows with source skew, full/partial/singleton sibling groups, and names whose UTF-8 and UTF-16 orders differ."""
    sizes = {
        "hot": 257,
        "full": 16,
        "one over": 17,
        "lone": 1,
        None: 3,
        "": 2,
        "Ａ": 1,
        "😀": 4,
        "Z": 1,
    }
    sources = [name for name, size in sizes.items() for _ in range(size)] + [
        f"site {i}" for i in range(8)
    ]
    ids = random.Random(1).sample(range(-500, 10**6), len(sources))
    rows = [
        (doc_id, source, "en", 7, f"Text é {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]
    null_cases = [
        (None, "hot", None, None, None),
        (None, None, None, None, None),
        (5, "full run", "-", 0, ""),
    ]
    return [
        *rows,
        *null_cases,
        rows[0],
        (rows[1][0], "hot", "de", 2**62, "long " * 200_000),
    ]


@pytest.mark.parametrize("arity", [2, 16])
def test_proofs_match_reference(spark, arity):
    rows = make_edge_case_rows()[240 if arity == 2 else 0 :]
    docs = with_clashing_columns(
        literal_table(spark, rows, SCHEMA).repartition(5),
        "tree",
        "index",
        "digest",
        "a.b",
    )
    proofs = MerkleManifest.build(docs, arity=arity).proofs().collect()
    expected = [
        (row[0], row[1], *digests, proof)
        for row, *digests, proof in build_reference_manifest(rows, arity)
    ]
    assert sorted(
        ((*row[:-1], list(map(tuple, row.proof))) for row in proofs), key=str
    ) == sorted(expected, key=str)


def test_source_spanning_many_range_partitions_is_indexed_without_broadcasts(
    spark, as_if_huge
):
    rows = [(doc_id, "only", "en", 1, "Aa") for doc_id in range(300)]
    docs = literal_table(spark, rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        audit = audit_copy(
            docs, docs.withColumn("text", F.expr("if(doc_id = 7, 'aa', text)"))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        audit, run_audit(rows, lambda row: (*row[:-1], "aa") if row[0] == 7 else row)
    )
    assert [row.doc_id for row in audit if not row.verified] == [7]


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [
        (doc_id, f"s{doc_id % 2}", "en", 1, f"t{doc_id}") for doc_id in range(9)
    ] + [(None, "s0", "en", 1, "x")]
    original = MerkleManifest.build(
        literal_table(spark, rows, SCHEMA), str(tmp_path), arity=3
    )
    manifest = MerkleManifest.load(spark, str(tmp_path))
    assert manifest.root == original.root == build_reference_manifest(rows, 3)[0][3]
    unlisted_rows = [
        (1, "s1", "de", 1, "t1"),
        (2, "moved", "en", 1, "t2"),
        (None, "s0", "en", 1, "y"),
        (99, *rows[0][1:]),
    ]
    copy_df = literal_table(spark, rows[3:9] + rows[3:4] + unlisted_rows, SCHEMA)
    results_by_id = {row.doc_id: row for row in manifest.verify(copy_df).collect()}
    assert {doc_id for doc_id, row in results_by_id.items() if not row.verified} == {
        0,
        1,
        2,
        None,
    }
    assert {
        doc_id for doc_id, row in results_by_id.items() if row.folded_root is None
    } == {0}
    assert_same_rows(
        manifest.unlisted(with_clashing_columns(copy_df, "digest"))
        .drop("digest")
        .collect(),
        unlisted_rows,
    )
    with pytest.raises(FileExistsError):
        MerkleManifest.build(copy_df, str(tmp_path))


def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark):
    docs = literal_table(spark, [(1, "s", None, 2, "é")], SCHEMA)
    row = (
        MerkleManifest.build(docs)
        .proofs()
        .withColumn("folded", compute_root_from_proof(F.col("leaf"), F.col("proof")))
        .first()
    )
    assert (
        row.leaf
        == row.subroot
        == row.root
        == row.folded
        == digest("1:1", "1:s", "-", "1:2", "2:é")
    )
    empty_manifest = MerkleManifest.build(docs.limit(0))
    assert empty_manifest.root is None and empty_manifest.verify(docs).collect() == []
