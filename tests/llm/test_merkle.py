"""Merkle manifests compared with trees built node by node in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quizstar.llm import merkle


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(level):
    """Root of a list of hashes and, per leaf, the siblings left and right of its path."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            paths[i].append(("".join(level[first:place]), "".join(level[place + 1:first + 8])))
            at[i] = place // 8
        level = [_hash("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


# One leaf, one full run, one more than a stored subtree, and several of these.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 8, "a": 9, "é": 1, "z": 513}, {"big": 4100, "B": 64, "b": 512}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    leaves = [(g, i if i else None, _hash(f"{g}{i}"), "kept") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(leaves, "lang string, doc_id long, hash string, proof_note string").repartition(5)
    manifest = merkle.write_manifest(table, "lang", "doc_id")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([h for group, _, h, _ in leaves if group == g]) for g in groups}
    root, tops = _tree([trees[g][0] for g in groups])
    assert manifest.root == root
    expected = {}
    for group, top in zip(groups, tops):
        for (_, doc_id, leaf, _), path in zip([x for x in leaves if x[0] == group], trees[group][1]):
            expected[group, doc_id] = (leaf, trees[group][0], path + top)
    proven = merkle.proofs(manifest).withColumn("folded", merkle.folded_root(F.col("hash"), F.col("proof"))).collect()
    assert {(r.lang, r.doc_id): (r.hash, r.subroot, [tuple(s) for s in r.proof]) for r in proven} == expected
    assert len(proven) == len(leaves) and {r.folded for r in proven} == {root} and {r.proof_note for r in proven} == {"kept"}


def test_no_rows_have_no_root(spark):
    manifest = merkle.write_manifest(spark.createDataFrame([], "lang string, doc_id long, hash string"), "lang", "doc_id")
    assert manifest.root is None and merkle.proofs(manifest).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    table = spark.createDataFrame([("a", 1, _hash("x"))] * 3 + [("a", 1, _hash("y"))], "lang string, doc_id long, hash string")
    manifest = merkle.write_manifest(table, "lang", "doc_id")
    assert manifest.root == _hash("".join(sorted([_hash("x")] * 3 + [_hash("y")])))
    assert merkle.proofs(manifest).count() == 4


def test_leaf_hash_tells_fields_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "é", None), ("-", "", 0)], "a string, b string, n int")
    got = [r[0] for r in rows.select(merkle.leaf_hash(F.col("a"), F.col("n"), F.col("b"))).collect()]
    assert got == [_hash(t) for t in ("2:ab1:11:c", "1:a1:12:bc", "--2:é", "1:-1:00:")]
