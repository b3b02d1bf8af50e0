import math
import random

import numpy as np
import pytest

from feedsync.llm import masked_lm
from feedsync.llm.masked_lm import CELLS, CLASSES, OUTSIDE, WINDOW, Network, log_chances, pseudo_likelihood, start_parameters, train, word_hash


def test_words_in_their_places_are_likelier(docs):
    rng = random.Random(1)
    # A tiny language: article, adjective, noun, verb, in this order.
    parts = [["the", "a"], ["red", "old", "big"], ["dog", "cat", "sun"], ["runs", "sits"]]
    text = lambda: " ".join(rng.choice(p) for _ in range(40) for p in parts)
    rows = [(i, text()) for i in range(400)]
    for i in range(400, 440):
        words = text().split()
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, " "), (502, "the"), (503, "zzz " * 20_000)]
    rows += [(i, " ".join(text() for _ in range(10))) for i in range(1000, 1300)]
    got = {r.doc_id: r for r in pseudo_likelihood(docs(rows).coalesce(1)).collect()}
    assert len(got) == len(rows)
    assert (got[500].log_likelihood, got[500].mean_log_likelihood, got[501].n_words) == (0, None, 0)
    assert got[503].n_words == 20_000 and math.isfinite(got[503].log_likelihood)
    means = lambda ids: sorted(got[i].mean_log_likelihood for i in ids)
    assert means(range(400))[10] > means(range(400, 440))[-1]
    # Knowing the neighbours, only the choice within a part of speech is left.
    assert means(range(400))[200] > -1.3
    assert got[0].log_likelihood == pytest.approx(got[0].mean_log_likelihood * 160)


def trained(texts):
    return train(start_parameters(np.full(CLASSES * CELLS, 5.0)), iter(texts))[0]


def test_chances_match_a_naive_computation():
    rng = np.random.default_rng(2)
    text = rng.integers(0, OUTSIDE, 5000)
    text[[700, 701]] = OUTSIDE
    flat = trained([text])
    network, got = Network.of(flat.astype(float)), log_chances(flat, text)
    cell = lambda i: text[i] if 0 <= i < len(text) else OUTSIDE
    for i in (0, 1, 699, 702, 4095, 4096, 4500, 4999):
        hidden = sum(network.inputs[n][cell(i + d)] for n, d in enumerate(WINDOW))
        kind, place = divmod(text[i], CELLS)
        share = lambda scores, at: scores[at] - math.log(sum(math.exp(s) for s in scores))
        expected = share(hidden @ network.classes + network.class_bias, kind) + share(hidden @ network.cells[kind] + network.cell_bias[kind], place)
        assert got[i] == pytest.approx(expected, abs=1e-4)
    assert got[700] == 0


def test_training_follows_the_slope(monkeypatch):
    rng = np.random.default_rng(3)
    text, start = rng.integers(0, OUTSIDE, 200), start_parameters(np.full(CLASSES * CELLS, 5.0))
    rate = masked_lm.RATE / masked_lm.BATCH**0.5 / 200**0.5
    moved, step = train(start, iter([text]))[0] - start, 0.05
    largest = np.argsort(-np.abs(moved))[:: len(moved) // 40][:12]
    for at in largest:
        sides = [start.copy(), start.copy()]
        sides[0][at] -= step
        sides[1][at] += step
        low, high = (log_chances(side, text).sum() for side in sides)
        assert moved[at] == pytest.approx(rate * (high - low) / (2 * step), rel=0.05, abs=3e-5)


def test_words_of_one_class_are_told_apart(docs):
    rng = random.Random(4)
    # "red" is always followed by "dog" and "old" by "cat".
    text = lambda: " ".join(rng.choice(("red dog", "old cat")) for _ in range(60))
    texts = [text() for _ in range(600)]
    swapped = texts[0].replace("dog", "-").replace("cat", "dog").replace("-", "cat")
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(docs([*enumerate(texts), (1000, swapped)]).coalesce(1)).collect()}
    assert got[0] > got[1000] + 60


def test_joined_counts_give_the_same_scores(docs, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    rows = [(i % 90, " ".join(rng.choices(words, range(900, 0, -1), k=200))) for i in range(100)] + [(None, "w199 w199"), (7, None)]
    scores = lambda: sorted((tuple(r) for r in pseudo_likelihood(docs(rows).coalesce(1)).collect()), key=str)
    whole = scores()
    monkeypatch.setattr(masked_lm, "FREQUENT", 0.0008)  # about 570 words: all that have cells of their own
    joined = scores()
    assert [r[:2] for r in joined] == [r[:2] for r in whole]
    assert [r[2] for r in joined] == pytest.approx([r[2] for r in whole])


def test_hashes_keep_endings_and_fit_a_long():
    found = [word_hash(f"{i}ing".encode()) for i in range(1000)]
    assert len({*found}) == 1000 and len({h & 255 for h in found}) == 1
    assert all(-(1 << 63) <= h < 1 << 63 for h in found)


def test_empty_table(docs):
    assert pseudo_likelihood(docs([])).collect() == []
