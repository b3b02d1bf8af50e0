import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedsync.llm.merkle import COVERED, dataset_manifest, folded, leaf_digest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COVERED))


def build(nodes, fanout):
    """Root of a list of digests, and for each the digests beside its ancestors, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for path, n, leaf in zip(paths, at, range(len(at)), strict=True):
            run, slot = runs[n // fanout], n % fanout
            path.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[leaf] = n // fanout
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf_of(row)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [build([leaf for *_, leaf in sorted(groups[lang])], fanout) for lang in langs]
    root, upper = build([subroot for subroot, _ in trees], fanout)
    out = []
    for lang, (subroot, paths), rest in zip(langs, trees, upper, strict=True):
        for (has_id, i, leaf), path in zip(sorted(groups[lang]), paths, strict=True):
            out.append((i if has_id else None, lang, leaf, subroot, root, path + rest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_plain_tree(spark, fanout):
    rng = random.Random(fanout)
    langs = ["en"] * 20 + ["de", None, "é", "z", "", "-"]
    rows = [(i, rng.choice(("a", None)), rng.choice(langs), rng.choice((i, None)), "x" * (i % 5) + "é\n") for i in range(150)]
    rows += [rows[0], rows[0], (None, None, "en", None, None), (999, "s", "alone", 0, "y" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("tree", F.lit(1))
    got = dataset_manifest(docs, fanout=fanout).collect()
    found = [(r.doc_id, r.lang, r.leaf, r.subroot, r.root, [(p.before, p.after) for p in r.proof]) for r in got]
    assert sorted(found, key=repr) == expected(docs.collect(), fanout)


def test_a_changed_row_no_longer_leads_to_the_root(docs):
    table = docs([(i, f"text {i}") for i in range(11)])
    manifest = dataset_manifest(table).select("doc_id", "root", "proof")
    found = table.withColumn("text", F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text")))
    checked = found.join(manifest, "doc_id").filter(folded(leaf_digest(*COVERED), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in checked.collect()] == [4]


def test_empty_table(docs):
    assert dataset_manifest(docs([])).collect() == []
