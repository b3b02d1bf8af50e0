"""Runs with the same patterns, root and overwriting share one publish plan."""

import pytest
from pyspark.sql import functions as F

from feedsync.operators import selection, volume
from feedsync.sources.tables import SyncTables
from tests.conftest import data_dir


def _summary(t, runs):
    return selection.publish_summary(runs, t.landing, t.upload_log)


def _volume(t, runs):
    return volume.transfer_volume(runs, t.missing_lines, t.fetch_log, t.landing, t.upload_log, t.origin)


@pytest.mark.parametrize("module, query", [(selection, _summary), (volume, _volume)])
def test_equal_runs_share_a_plan(spark, monkeypatch, module, query):
    t = SyncTables(spark, data_dir("sf0.01"))
    one = t.runs.filter("run_id = 2")
    many = one.drop("run_id").crossJoin(spark.range(100, 170).withColumnRenamed("id", "run_id")).select(*one.columns)
    (expected,) = query(t, one).drop("run_id").collect()
    planned, plan = [], module.publish_plan_full
    monkeypatch.setattr(module, "publish_plan_full", lambda runs, *args: planned.append(runs.count()) or plan(runs, *args))
    rows = query(t, many.withColumn("prefix", F.col("run_id").cast("string"))).collect()
    assert sorted(r.run_id for r in rows) == list(range(100, 170)) and planned == [3]
    assert all(r[1:] == tuple(expected) for r in rows)
