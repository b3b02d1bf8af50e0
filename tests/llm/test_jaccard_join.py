import random

import pytest

from feedsync.llm import jaccard_join
from feedsync.llm.jaccard_join import drop_near_duplicates, near_duplicates


def brute_force(rows, words, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows(seed):
    """Families of edited copies, quoted passages, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: "w" + str(int(rng.paretovariate(0.7)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t", "one", "one two", "ONE  two", "one two"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice((4, 12, 40, 150)))] + passage * rng.choice((0, 0, 1))
        for _ in range(rng.choice((1, 2, 6))):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 4))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice(("", "\n")).join([" ".join(copy), ""]))
    rng.shuffle(texts)
    return [(i * 7 + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1_000_000), (5, 80, 400)])
def test_components_match_brute_force(docs, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = made_up_rows(words)
    got = near_duplicates(docs(rows), words, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, words, percent)


def test_one_document_of_each_component_stays(docs):
    text = " ".join(f"word{i}" for i in range(100))
    table = docs([(5, text), (2, text + " end"), (9, "short"), (4, None), (None, text), (8, None)])
    assert {r.doc_id for r in drop_near_duplicates(table).collect()} == {2, 9, 4, 8}


def test_another_text_under_the_id_of_a_near_copy_stays(docs):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text), (2, text + " end"), (2, "a text of its own"), (None, "without an id"), (3, text + " more"), (3, None)]
    kept = {(r.doc_id, r.text) for r in drop_near_duplicates(docs(rows)).collect()}
    assert kept == {rows[0], rows[2], rows[3], rows[5]}


def test_empty_table(docs):
    assert near_duplicates(docs([])).collect() == []
