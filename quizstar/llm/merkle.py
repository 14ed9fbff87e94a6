"""Merkle manifest of a table: one tree per group, one tree over the groups' roots, and proofs.

Every eight consecutive nodes become one parent. Only every third level is stored, as rows of
whole aligned subtrees of up to 512 nodes. A proof needs the levels between too: they are
computed again from a subtree's stored nodes, give their siblings, and are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizstar.operators.keys import surrogate_keys
from quizstar.session import materialize

ARITY = 8
LEVELS = 3
SUBTREE = ARITY**LEVELS


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row's fields, each as its length in bytes and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return digest(F.concat(*parts))


def _joined(hashes: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(hashes, start, length), "")


def _parents(hashes: Column) -> Column:
    numbers = F.sequence(F.lit(0), F.call_function("div", F.size(hashes) - 1, F.lit(ARITY)).cast("int"))
    return F.transform(numbers, lambda i: digest(_joined(hashes, i * ARITY + 1, F.lit(ARITY))))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Add ``level0`` to ``level3``: each subtree's stored hashes and those that they give.

    A level of the tree that has one node in all is its root and has no parent.
    """
    found = subtrees.withColumn("level0", F.col("nodes.hash"))
    for i in range(LEVELS):
        several = F.col("size") > ARITY**i
        found = found.withColumn(f"level{i + 1}", F.when(several, _parents(F.col(f"level{i}"))).otherwise(F.col(f"level{i}")))
    return found


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of all trees, lowest first, and each ``tree``'s root as ``hash``.

    ``nodes`` has ``tree``, the place ``at`` in it from 0, the tree's ``size`` and ``hash``;
    other columns stay with the lowest level.
    """
    stored = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        others = [c for c in nodes.columns if c not in ("tree", "size", "at")]
        subtree = F.call_function("div", F.col("at"), F.lit(SUBTREE)).alias("subtree")
        members = F.sort_array(F.collect_list(F.struct("at", *others))).alias("nodes")
        stored.append(materialize(nodes.groupBy("tree", "size", subtree).agg(members), "merkle-level"))
        size = F.ceil(F.col("size") / SUBTREE).cast("long").alias("size")
        nodes = _with_levels(stored[-1]).select("tree", F.col("subtree").alias("at"), size, F.col(f"level{LEVELS}")[0].alias("hash"))
        largest = -(-largest // SUBTREE)
        if largest <= 1:
            return stored, nodes.select("tree", "hash")


def _step(i: int, place: Column) -> Column:
    """Siblings of the level-``i`` node above the node at ``place`` of a subtree; none for the root."""
    hashes = F.col(f"level{i}")
    at = F.call_function("div", place, F.lit(ARITY**i)).cast("int")
    before = at % ARITY
    siblings = F.struct(_joined(hashes, at - before + 1, before).alias("left"), _joined(hashes, at + 2, ARITY - 1 - before).alias("right"))
    return F.when(F.col("size") > ARITY**i, F.array(siblings)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def _descend(stored: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Proofs of the lowest stored nodes, from those of the roots (``tree``, ``proof`` and more columns)."""
    above = [c for c in proofs.columns if c not in ("tree", "proof")]
    proofs = proofs.withColumn("at", F.lit(0).cast("long"))
    for subtrees in reversed(stored):
        upper = proofs.select("tree", F.col("at").alias("subtree"), F.col("proof").alias("upper"), *above)
        steps = lambda place: F.concat(*[_step(i, place) for i in range(LEVELS)], F.col("upper"))
        proven = F.transform("nodes", lambda node, place: F.struct(node.alias("node"), steps(place).alias("proof")))
        rows = _with_levels(subtrees).join(upper, ["tree", "subtree"]).select("tree", *above, F.inline(proven))
        proofs = rows.select("tree", *above, "node.*", "proof")
    return proofs


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the groups' trees and of the tree over their roots, and its root."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def write_manifest(leaves: DataFrame, group: str, key: str) -> Manifest:
    """Store the trees over ``leaves``: hashes in the column ``hash``, one tree per ``group``.

    Leaves ascend by ``key``, equal keys by hash; groups by their UTF-8 bytes. Null comes
    first in both. Further columns stay with the leaves. A table without rows has no root.
    """
    leaves = materialize(leaves, "merkle-leaves")  # sorting reads its input twice: hashes, not texts
    first = [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first(), F.col("hash")]
    numbered, _ = surrogate_keys(leaves, "place", first, start=0)
    groups = materialize(numbered.groupBy(F.col(group).alias("member")).agg(
        F.min("place").alias("tree"), F.count("*").alias("size")), "merkle-groups")
    placed = numbered.join(groups, F.col(group).eqNullSafe(F.col("member")))
    stored, roots = _grow(placed.select("tree", "size", (F.col("place") - F.col("tree")).alias("at"), "hash",
                                        *[c for c in leaves.columns if c != "hash"]))
    ordered, count = surrogate_keys(roots, "at", ["tree"], start=0)
    top, root = _grow(ordered.select(F.lit(0).alias("tree"), F.lit(count).cast("long").alias("size"), "at", "hash",
                                     F.col("tree").alias("group_tree")))
    found = root.first()
    return Manifest(stored, top, found and found["hash"])


def proofs(manifest: Manifest) -> DataFrame:
    """Every leaf with ``subroot`` and ``proof``: for each level up to the root, the siblings' hashes
    joined, those to the ``left`` and those to the ``right``."""
    spark = manifest.top[0].sparkSession
    start = spark.range(1).select(F.lit(0).alias("tree"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    roots = _descend(manifest.top, start).select(F.col("group_tree").alias("tree"), F.col("hash").alias("subroot"), "proof")
    return _descend(manifest.groups, roots).drop("tree", "at")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda node, siblings: digest(F.concat(siblings["left"], node, siblings["right"])))
