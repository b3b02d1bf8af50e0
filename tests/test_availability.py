"""The availability model beats the majority-class guess on URLs it did not see."""

import os

from pyspark.sql import functions as F

from feedsync.operators.availability import labelled_examples, score, train
from feedsync.sources.tables import SyncTables
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    if not os.path.isdir(folder):
        folder = data_dir("sf0.01")
    t = SyncTables(spark, folder)
    ex = labelled_examples(t.runs, t.origin).withColumn("fold", F.abs(F.hash("url")) % 2)
    model = train(ex.filter("fold = 0"))
    test = score(ex.filter("fold = 1"), model)
    rows = test.select("available", "p_available").collect()
    assert rows
    accuracy = sum((r.p_available >= 0.5) == r.available for r in rows) / len(rows)
    share = sum(r.available for r in rows) / len(rows)
    assert accuracy >= max(share, 1 - share)
