import random
from zlib import crc32

import pytest

from feedsync.llm.quality_classifier import BUCKETS, SLICE, document_quality, drop_low_quality, quality_model, score, slices, word_parts, words_of
from tests.conftest import data_dir


def test_learns_what_marks_a_label(docs, spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(400)]
    noisy = lambda bad: " ".join(w + ("$$" if bad and rng.random() < 0.5 else "") for w in rng.choices(words, k=60))
    rows = [(i, noisy(i % 2 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, label int")
    model = quality_model(docs(rows), labels)
    odd = [(1000, None), (1001, ""), (1002, "x" * 200_000)]
    got = {r.doc_id: r.score for r in score(docs(rows + odd).withColumnRenamed("lang", "score"), model).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i % 2 == 1) for i in range(400, 600)]
    assert sum(right) >= 190


def test_long_words_are_judged_whole():
    rng = random.Random(7)
    for size in (SLICE, SLICE + 1, 2 * SLICE - 2, 2 * SLICE - 1, 2 * SLICE, 1000):
        word = bytes(rng.choices(range(97, 123), k=size))
        marked = b"<" + word + b">"
        whole = sorted(crc32(marked[i : i + n]) % BUCKETS for n in (3, 4) for i in range(len(marked) - n + 1))
        assert sorted(part for piece in slices(word) for part in word_parts(piece)[1:]) == whole
    assert len(words_of(b"short " + b"x" * 100 * SLICE)) == 101


def test_texts_without_spaces_are_told_apart_by_their_ends(docs, spark):
    rng = random.Random(8)
    letters = ["天地玄黃宇宙洪荒", "日月盈昃辰宿列張"]
    rows = [(i, "同" * 30 + "".join(rng.choices(letters[i % 2], k=300))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in score(docs(rows), quality_model(docs(rows), labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)) >= 95


def test_held_out_quality(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").select("quality", "score", "predicted").collect()
    bad, good = ([r for r in rows if r.quality == q] for q in (0, 1))
    assert sum(r.predicted == 0 for r in bad) > 0.9 * len(bad)
    assert sum(r.predicted == 1 for r in good) > 0.95 * len(good)


@pytest.mark.parametrize("extra", ["score", "other"])
def test_columns_stay(spark, extra):
    folder = data_dir("sf0.001")
    table = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", extra)
    left = drop_low_quality(table, folder)
    assert left.columns == table.columns
    assert 0 < left.count() <= table.count()
