"""One file that can't be handled fails alone (obstructions are made up for the tests)."""

import os

from pyspark.sql import functions as F

from feedsync.functions.keyed import facts_for_keys
from feedsync.plans.workspace import Workspace
from tests.fixtures import  run, url


def test_only_wanted_files_are_hashed(spark):
    hashed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_and_measure(body):
        hashed.add(1)
        return len(body)

    table = spark.range(10_000).select(F.concat(F.lit("p"), "id").alias("rel_path"), F.lit(b"abc").alias("body"))
    wanted = spark.createDataFrame([("p77",), ("p77",), ("elsewhere",), (None,)], "rel_path string")
    facts = facts_for_keys(table, wanted, "rel_path", [count_and_measure("body").alias("length")])
    assert [tuple(r) for r in facts.collect()] == [("p77", 3)]
    assert hashed.value == 1


def test_unchanged_files_are_not_hashed_again(spark, tmp_path):
    ws = Workspace.create(spark, str(tmp_path / "ws"))
    for name in ("a", "b"):
        with open(f"{ws.landing_root}/{name}", "w") as f:
            f.write(name)
        os.utime(f.name, (1_700_000_000, 1_700_000_000))
    digests = lambda writer: {r.rel_path: r.checksum for r in ws.listed_digests(ws.landing_listing(), writer).collect()}
    hashed = lambda writer: {r.rel_path for r in spark.read.parquet(f"{ws.digests_path}/w={writer}").collect()}
    first = digests("one")
    with open(f"{ws.landing_root}/b", "w") as f:
        f.write("c")
    second = digests("two")
    assert (hashed("one"), hashed("two")) == ({"a", "b"}, {"b"})
    assert second["a"] == first["a"] and second["b"] != first["b"]
    assert digests("three") == second and hashed("three") == {"b"}  # modified just before it was hashed
