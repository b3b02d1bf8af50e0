"""Maintenance of destination buckets, working from an inventory listing of their objects.

Listing a large bucket takes hours, so stores publish inventories of it as tables.  What
was copied or deleted since is laid over the inventory instead of listing everything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.objects import distinct_objects, orphan_objects
from feedsync.plans.workspace import Workspace


def bucket_after_publish(ws: Workspace, run_key: str, inventory: DataFrame, bucket: str) -> DataFrame:
    """s3_key and size of every object in the bucket once the publish ``run_key`` has copied its files.

    A copied file replaces the object that had its key; a failed copy leaves it as it was.
    """
    copies = ws.object_writes(run_key)
    copied = copies.filter(F.col("error").isNull() & (F.col("bucket") == bucket)).groupBy("s3_key").agg(F.max("size").alias("size"))
    before = distinct_objects(inventory.filter(F.col("bucket") == bucket)).select("s3_key", "size")
    return before.join(copied, "s3_key", "left_anti").unionByName(copied)


def delete_orphans(ws: Workspace, inventory: DataFrame, bucket: str, upload_log: DataFrame, run_key: str = "delete-orphans") -> DataFrame:
    """Delete every object under 'data/' that no upload-ledger row names (any root).

    The deleted keys are logged to ``runs/<run_key>/deleted``; deleting an absent key is a
    success, so a replay is harmless.  Returns what remains (s3_key, size).
    """
    objects = inventory.filter(F.col("bucket") == bucket)
    log_path = f"{ws.run_path(run_key)}/deleted"
    orphan_objects(objects, upload_log).select("bucket", "s3_key", "size").write.mode("overwrite").parquet(log_path)
    orphans = ws.spark.read.parquet(log_path)
    ws.objects.delete_objects(orphans).write.mode("overwrite").parquet(f"{ws.run_path(run_key)}/delete-results")
    return distinct_objects(objects).join(orphans, "s3_key", "left_anti").select("s3_key", "size")
