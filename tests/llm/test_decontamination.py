import random
import re

from feedsync.llm import decontamination
from feedsync.llm.decontamination import contamination, drop_contaminated, remove_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        own = words(body)
        for a in range(max(1, len(own) - size + 1) if own else 0):
            window = own[a : a + size]
            for b in range(len(doc) - len(window) + 1):
                if doc[b : b + len(window)] == window:
                    hit |= {*range(b, b + len(window))}
                    found.add(item)
    return len(doc), sorted(hit), sorted(found - {None})


def test_hits_match_brute_force(docs, spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: rng.choice(("a", "b", "Ünd", "c3", "the", "É", "zz"))
    text = lambda n: "".join(word() + rng.choice((" ", ", ", "\n", "-")) for _ in range(n))
    items = [(str(i), text(rng.choice((1, 3, 5, 9)) + 4 * (i > 2))) for i in range(12)] + [("3", "x y"), (None, "q r s"), ("9", None)]
    rows = [(i, text(rng.randrange(60))) for i in range(60)] + [(70, None), (71, ""), (72, "q R  s")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: brute_force(t, items, 5) for i, t in rows}
    for block in (10**9, 60):  # all items at once, and in several blocks
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = {r.doc_id: (r.found.n_words, r.found.hits, r.found.items) for r in contamination(docs(rows), benchmark, 5).collect()}
        assert got == expected


def test_contaminated_documents_go(docs, spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id int, text string")
    table = docs([(1, "so ONE two, three four five six seven eight nine ten."), (2, "one two three"), (3, None)]).withColumnRenamed("lang", "found")
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]
    assert drop_contaminated(table, benchmark.limit(0)).count() == 3


def test_passages_are_cut_out():
    assert remove_passages("Ab, c (d) e f.", [1, 2, 4]) == "Ab, ) e ."
    assert remove_passages("é b", []) == "é b"
