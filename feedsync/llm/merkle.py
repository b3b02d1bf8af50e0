"""Manifest of a dataset: one hash for all rows, and for each row a short proof that it belongs to it.

Rows are the leaves of a tree of SHA-256 digests for each group (such as a language), and the groups' roots are the leaves of the
tree above.  Every level is one self-join: a node meets its siblings by their computed places, and the first node of each run of
siblings gives the parent.  Proofs are handed down from the root, so that all levels together handle two rows a leaf at most.

A digest covers hexadecimal text: that of its inputs, one after the other.  A run that is short of nodes, even of one, is
hashed as it is; a group of one row has the row's own digest as its root.

Defined results: rows that repeat an id follow one another by digest and are leaves each; a null id comes
first; an empty table has an empty manifest.  Columns that no digest names are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.llm.ranks import numbered
from feedsync.llm.text import settle

#: Columns that a row's digest covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: A proof: for each level, the digests before and after the node, as text.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings_of(proof: Column) -> Column:
    """All digests of a proof as one text, level by level."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with the digests before and after each within its run of siblings."""
    slot, siblings = F.col("place") % fanout, [f"sibling_{n}" for n in range(1, fanout)]
    joined = nodes
    for shift, name in enumerate(siblings, 1):
        at = F.expr("place ^ 1") if fanout == 2 else F.col("place") - slot + (slot + shift) % fanout
        others = nodes.select("tree", F.col("place").alias("at"), F.struct("place", "digest").alias(name))
        joined = joined.withColumn("at", at).join(others, ["tree", "at"], "left").drop("at")
    found = F.array_sort(F.array_compact(F.array(*siblings)))

    def text(chosen):
        return F.array_join(F.transform(F.filter(found, chosen), lambda s: s["digest"]), "")

    before, after = text(lambda s: s["place"] < F.col("place")), text(lambda s: s["place"] > F.col("place"))
    return joined.select("tree", "place", "size", "digest", before.alias("before"), after.alias("after"))


def grow(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Levels of the trees over ``leaves`` (tree, place, size, digest) from the leaves up, and the roots (tree, height, digest).

    ``size`` is the number of nodes of the tree on a level.
    """
    nodes, most = leaves, leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], []
    while True:
        roots.append(nodes.filter("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        if most <= 1:
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(settle(_with_siblings(nodes.filter("size > 1"), fanout), "level"))
        nodes = levels[-1].filter(F.col("place") % fanout == 0).select(
            "tree",
            F.floor(F.col("place") / fanout).alias("place"),
            F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        most = -(-most // fanout)


def hand_down(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Proofs of all leaves (tree, place, proof), given those of the trees' roots (tree, height, proof)."""

    def roots(height):
        return tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "proof")

    above = roots(len(levels))
    for height in reversed(range(len(levels))):
        parents = above.select("tree", F.col("place").alias("parent"), F.col("proof").alias("rest"))
        nodes = levels[height].withColumn("parent", F.floor(F.col("place") / fanout))
        proof = F.concat(F.array(F.struct("before", "after")), F.col("rest"))
        above = nodes.join(parents, ["tree", "parent"]).select("tree", "place", proof.alias("proof")).unionByName(roots(height))
    return above


def prove(rows: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """``rows`` with subroot, root and proof.

    ``rows`` has each row's digest in ``leaf``; all its columns are kept and should be few and small.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # null sorts first
    placed = settle(numbered(settle(rows.withColumn("tree", tree), "leaves"), "tree", [order, "leaf"]), "placed")
    levels, subroots = grow(placed.select("tree", "place", "size", F.col("leaf").alias("digest")), fanout)
    subroots = settle(subroots.withColumn("forest", F.lit("")), "subroots")
    ordered = settle(numbered(subroots, "forest", ["tree"]), "subroots")
    upper, root = grow(ordered.select(F.col("forest").alias("tree"), "place", "size", "digest"), fanout)
    proofs = hand_down(upper, root.select("tree", "height", F.array().cast(PROOF).alias("proof")), fanout)
    trees = ordered.join(proofs.withColumnRenamed("tree", "forest"), ["forest", "place"]).join(
        root.select(F.col("tree").alias("forest"), F.col("digest").alias("root")), "forest"
    )
    trees = settle(trees.select("tree", "height", F.col("digest").alias("subroot"), "root", "proof"), "trees")
    proofs = hand_down(levels, trees, fanout)
    kept = placed.join(proofs, ["tree", "place"]).join(trees.select("tree", "subroot", "root"), "tree")
    return kept.select(*rows.columns, "subroot", "root", "proof")


def dataset_manifest(docs: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """One row per row of ``docs``: its ``order`` and ``group`` columns, leaf, subroot, root and proof.

    A row is unchanged if ``folded(leaf_digest(*COVERED), proof)`` still gives the root.
    """
    return prove(docs.select(order, group, leaf_digest(*COVERED).alias("leaf")), group, order, fanout)
