import hashlib
import random
import re

from feedsync.llm.exact_dedup import copies, drop_copies


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_match_brute_force(docs):
    rng = random.Random(1)
    texts = ["a b", "ab", "a  b", "x y", "xy", "", None, " \n", "é\tè", "éè", "long " * 3000]
    rows = [(i, rng.choice(texts)) for i in range(200)]
    groups = {}
    for i, text in rows:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), i))
    got = {r.doc_id: tuple(r) for r in copies(docs(rows)).collect()}
    assert len(got) == 200
    for i, text in rows:
        same = groups[squeeze(text)]
        keep = min(same)[1]
        assert got[i] == (i, keep, len(same), i == keep, hashlib.sha256(squeeze(text).encode()).hexdigest())


def test_drop_copies_keeps_columns_and_one_of_repeated_rows(docs, spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab  "), (None, "c"), (None, "c"), (1, "other"), (3, None), (4, "")]
    table = docs(rows).withColumnRenamed("source", "_row_key").withColumnRenamed("lang", "hash")
    left = drop_copies(table)
    assert left.columns == table.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "ab  "), (0, "c"), (1, "other"), (3, "")]


def test_empty_table(docs):
    assert copies(docs([])).collect() == [] == drop_copies(docs([])).collect()
