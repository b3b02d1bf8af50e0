"""Listing in rounds, dealing by size, and object keys that survive a file system."""

import os
import random

from feedsync.sources import filetree
from feedsync.sources.filetree import list_tree, spread
from feedsync.sources.objectstore import ObjectStore


def test_a_tree_is_listed_by_several_tasks_in_rounds(spark, tmp_path, monkeypatch):
    rng, expected = random.Random(7), {}
    for n in range(120):
        path = "/".join(f"d{rng.randrange(3)}" for _ in range(rng.randrange(6))) + f"/file {n}.é"
        path = path.lstrip("/")
        os.makedirs(os.path.dirname(tmp_path / path), exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * n)
        expected[path] = n
    os.makedirs(tmp_path / "empty")
    for entries in (20_000, 5):
        monkeypatch.setattr(filetree, "ENTRIES_A_ROUND", entries)
        listed = list_tree(spark, str(tmp_path))
        assert {r.rel_path: r.length for r in listed.collect()} == expected
        rounds = len({f.split("/listing-")[1].split("/")[1] for f in listed.inputFiles()})
        assert rounds == 1 if entries > 5 else rounds > 2
    assert list_tree(spark, str(tmp_path / "nowhere")).count() == 0


def test_files_are_dealt_out_by_size(spark):
    rng = random.Random(8)
    sizes = [rng.randrange(100) for _ in range(500)] + [10_000] * 3 + [None]
    rows = spark.createDataFrame([(f"f{i}", n) for i, n in enumerate(sizes)], "rel_path string, length long").coalesce(1)
    tasks = [sum(r.length or 0 for r in part) for part in spread(rows, 8).rdd.glom().collect()]
    assert len(tasks) == 8 and sum(tasks) == sum(n or 0 for n in sizes)
    assert max(tasks) <= sum(tasks) / 8 + 10_000


def test_keys_are_read_back_as_they_were(spark, tmp_path):
    keys = ["data//x", "data/x", "a b+c%2F", "é/%", "/lead", "trail/", "%"]
    store = ObjectStore(str(tmp_path))
    store.put_bytes(spark.createDataFrame([("b", k, b"1", None) for k in keys], "bucket string, s3_key string, body binary, content_type string")).count()
    assert sorted(r.s3_key for r in store.list_objects(spark, ["b", "none"]).collect()) == sorted(keys)
