"""Buckets after copies and deletions, from an inventory of their objects."""

from pyspark.sql import functions as F

from feedsync import jobs
from feedsync.plans import jobs as effects
from feedsync.plans.objects import delete_orphans
from feedsync.plans.workspace import Workspace
from feedsync.sources.tables import SyncTables
from tests.conftest import data_dir
from tests.fixtures import SCHEMAS, T0


def test_object_delete_removes_exactly_the_orphans(spark):
    folder = data_dir("sf0.01")
    got = {r.s3_key for r in effects.object_delete(spark, folder).collect()}
    t_objects = spark.read.parquet(f"{folder}/bucket_objects.parquet").filter("bucket = 'trip-archive'")
    orphans = {r.s3_key for r in jobs.orphan_objects(spark, folder).filter("bucket = 'trip-archive'").collect()}
    assert got == {r.s3_key for r in t_objects.collect()} - orphans


def test_publish_files_listing(spark):
    folder = data_dir("sf0.01")
    t = SyncTables(spark, folder)
    run = t.runs.filter(F.size(F.coalesce("include", F.array(F.lit("x")))) > 0).orderBy("run_id").limit(1)
    rid = run.first()["run_id"]
    got = {r.s3_key: r.size for r in effects.publish_files(spark, folder, run_id=rid).collect()}
    plan = jobs.publish_plan(spark, folder).filter(f"run_id = {rid} and status = 'uploaded'")
    sizes = {r.rel_path: r.length for r in jobs.publish_selection(spark, folder).filter(f"run_id = {rid}").collect()}
    keys = {r.rel_path: r.s3_key for r in jobs.object_key(spark, folder).filter(f"run_id = {rid}").collect()}
    bucket = run.first()["bucket"]
    before = {r.s3_key: r.size for r in t.bucket.filter(F.col("bucket") == bucket).collect()}
    expected = dict(before)
    for r in plan.collect():
        expected[keys[r.rel_path]] = sizes[r.rel_path]
    assert got == expected


def test_deleted_orphans_leave_the_store(spark):
    # Objects and ledger rows made up for the test.
    ws = Workspace.create(spark)
    keys = ["data/kept", "data/orphan", "other/free"]
    stored = [("trip-archive", k, b"xy", None) for k in keys] + [("second", "data/orphan", b"xy", None)]
    ws.objects.put_bytes(spark.createDataFrame(stored, "bucket string, s3_key string, body binary, content_type string")).count()
    inventory = spark.createDataFrame([(b, k, 2, "e", None, T0) for b, k, *_ in stored] + [("trip-archive", "data/gone", 9, "e", None, T0)],
                                      SCHEMAS["bucket_objects"])
    ledger = spark.createDataFrame([("/srv/kept", "data/kept", "c", T0)], SCHEMAS["upload_ledger_log"])
    left = delete_orphans(ws, inventory, "trip-archive", ledger)
    assert sorted(map(tuple, left.collect())) == [("data/kept", 2), ("other/free", 2)]
    still = ws.objects.list_objects(spark, ["trip-archive", "second"]).select("bucket", "s3_key").collect()
    assert sorted(map(tuple, still)) == [("second", "data/orphan"), ("trip-archive", "data/kept"), ("trip-archive", "other/free")]
