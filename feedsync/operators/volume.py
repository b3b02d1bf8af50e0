"""How much each run would move: requests and bytes from the origin, into the landing
tree and out to the destination, before anything runs (capacity planning)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.fetching import fetch_outcomes_full
from feedsync.operators.selection import for_each_alike, publish_plan_full, runs_planned_alike

VOLUME_COLUMNS = ["fetch_requests", "fetch_bytes", "landed_bytes", "publish_files", "publish_bytes"]


def transfer_volume(runs, missing_lines, fetch_log, landing, upload_log, origin) -> DataFrame:
    """Per run, each alone against the given state: fetch_requests (entries fetched),
    fetch_bytes (bytes of the 200 answers), landed_bytes (bytes written as new or changed
    files), publish_files and publish_bytes (files the publish step would upload).
    Runs that move nothing get zeros."""
    out = fetch_outcomes_full(runs, missing_lines, fetch_log, landing, upload_log, origin)
    fetched = out.groupBy("run_id").agg(
        F.count_if(F.col("decision") == "fetch").alias("fetch_requests"),
        F.sum(F.when(F.col("decision") == "fetch", F.col("length"))).alias("fetch_bytes"),
        F.sum(F.when(F.col("outcome").isin("new", "changed"), F.col("length"))).alias("landed_bytes"),
    )
    alike = runs_planned_alike(runs)
    plan = publish_plan_full(alike, landing, upload_log).filter(F.col("status") == "uploaded")
    totals = plan.groupBy("run_id").agg(F.count(F.lit(1)).alias("publish_files"), F.sum("length").alias("publish_bytes"))
    published = for_each_alike(totals, alike)
    zero = F.lit(0).cast("long")
    return (
        runs.select("run_id")
        .join(fetched, "run_id", "left")
        .join(published, "run_id", "left")
        .select("run_id", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in VOLUME_COLUMNS])
    )
