"""Effectful jobs over a fresh workspace loaded from exported state tables.

Each job takes (spark, folder[, run_id]) where ``folder`` holds the state tables, loads
them into a new workspace under the session's shared folder, runs the job there and
returns what it stored, read back from storage.  Of the landing files, only those that
the job replaces, copies or deletes are written to the workspace.  ``run_id`` defaults to the smallest
run id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.functions.content import content_type_col
from feedsync.functions.json_docs import parse_error_line
from feedsync.operators import fetch_planning as _fp
from feedsync.operators import fetching as _fetching
from feedsync.operators.catalog import entry_naming
from feedsync.operators.cleanup import damaged_answers
from feedsync.operators.error_log import RECORD_COLUMNS, iso_instant
from feedsync.operators.ledgers import DEFAULT_AS_OF, current_publish_ledger, publish_ledger_for_runs, upload_rows_under
from feedsync.operators.objects import DATA_PREFIX, DEFAULT_BUCKET
from feedsync.plans.ingest import INGEST_COLUMNS, ingest, landing_failures
from feedsync.plans.ingest_runs import given_manifests, ingest_runs
from feedsync.plans.objects import bucket_after_publish, delete_orphans
from feedsync.plans.publish import PUBLISH_COLUMNS, publish, publish_failures
from feedsync.plans.workspace import PARTS, Workspace, run_clock
from feedsync.session import new_work_dir
from feedsync.sources.origin import TableOrigin
from feedsync.sources.tables import SyncTables


def loaded_workspace(spark: SparkSession, folder: str, *parts: str) -> tuple[SyncTables, Workspace]:
    """A new workspace that holds the folder's state tables, or only the ``parts`` named."""
    t = SyncTables(spark, folder)
    parts = parts or PARTS
    ws = Workspace.create(spark).import_tables(t, parts=tuple(p for p in parts if p != "landing"))
    return t, ws.attach_landing(t.landing) if "landing" in parts else ws


def pick_run(t: SyncTables, run_id: int | None) -> DataFrame:
    if run_id is None:
        run_id = t.runs.agg(F.min("run_id")).first()[0]
    return t.runs.filter(F.col("run_id") == F.lit(run_id))


def landing_facts(ws: Workspace) -> DataFrame:
    """The landing tree as stored: rel_path, length, checksum (read back from storage)."""
    return ws.landing_digests(ws.landing_listing())


# --- ingest -----------------------------------------------------------------------------

def ingest_run(spark, folder, run_id=None) -> DataFrame:
    """One ingest of a run: plan, fetch, land and record; one row per catalog entry."""
    t, ws = loaded_workspace(spark, folder)
    return ingest(ws, pick_run(t, run_id), TableOrigin(t.origin)).outcomes.select(*INGEST_COLUMNS)


def ingest_run_by_id(spark, folder) -> DataFrame:
    """One ingest of every run, each on its own copy of the given state; one row per run and catalog entry."""
    t = SyncTables(spark, folder)
    published = publish_ledger_for_runs(t.upload_log, t.runs).select("data_root", "rel_path")
    outcomes = ingest_runs(t, t.runs, published, TableOrigin(t.origin), new_work_dir(spark, "ingest-runs"))
    return outcomes.select("run_id", *INGEST_COLUMNS)


def ingest_given_manifest(spark, folder) -> DataFrame:
    """Like ``ingest_run_by_id``, with the latest push manifest of each run's data root in place of the upload ledger.

    Published files that the manifest doesn't name are fetched again.  A run with an invalid manifest gives no rows.
    """
    t = SyncTables(spark, folder)
    runs, published = given_manifests(t.runs, t.state_docs)
    outcomes = ingest_runs(t, runs, published, TableOrigin(t.origin), new_work_dir(spark, "ingest-manifest"))
    return outcomes.select("run_id", *INGEST_COLUMNS)


def land_files(spark, folder, run_id=None) -> DataFrame:
    """The landing tree after one run's ingest."""
    t, ws = loaded_workspace(spark, folder)
    ingest(ws, pick_run(t, run_id), TableOrigin(t.origin))
    return landing_facts(ws)


def fetch_ledger_upsert(spark, folder, run_id=None) -> DataFrame:
    """The fetch ledger after one run's ingest: url, checksum."""
    t, ws = loaded_workspace(spark, folder)
    ingest(ws, pick_run(t, run_id), TableOrigin(t.origin))
    return ws.fetch_ledger().select("url", "checksum")


def error_log(spark, folder, run_id=None) -> DataFrame:
    """The error records one run's ingest appended, read back from the JSON Lines log."""
    t, ws = loaded_workspace(spark, folder)
    res = ingest(ws, pick_run(t, run_id), TableOrigin(t.origin))
    recs = spark.read.schema("timestamp string, type string, url string, detail string").json(
        f"{ws.errors_path}/w={res.run_key}"
    )
    return recs.select("url", "type", "detail", F.to_timestamp("timestamp").alias("logged_at"))


def fetch_ledger_reset(spark, folder, reset_at=DEFAULT_AS_OF) -> DataFrame:
    """The fetch ledger after recording a full-mode reset at ``reset_at``."""
    t, ws = loaded_workspace(spark, folder, "fetch_log")
    ws.record_reset(reset_at if isinstance(reset_at, datetime) else datetime.fromisoformat(reset_at), "reset")
    return ws.fetch_ledger().select("url", "checksum")


def known_missing_add(spark, folder) -> DataFrame:
    """The known-missing set after adding every URL the fetch pass found missing (404)."""
    t, ws = loaded_workspace(spark, folder, "missing_lines")
    answers = _fetching.fetch_files(t.runs, t.missing_lines, t.fetch_log, t.landing, t.upload_log, t.origin)
    not_found = answers.filter(F.col("http_status") == 404).select("url")
    ws.write_known_missing(ws.known_missing().unionByName(not_found), "add-404")
    return ws.known_missing()


def fetch_files(spark, folder) -> DataFrame:
    """Fetch every URL any run plans to fetch, staging the bytes on shared storage.

    Each URL is fetched once however many runs plan it; a failed URL is a row, not a
    failed job.  Returns url, http_status, failure, length and checksum of each answer.
    """
    t = SyncTables(spark, folder)
    plan = _fp.fetch_plan(t.runs, t.missing_lines, t.fetch_log, t.landing, t.upload_log)
    staged = TableOrigin(t.origin).fetch(plan.filter(F.col("decision") == "fetch").select("url"), new_work_dir(spark, "fetch-staging"))
    return staged.select("url", "http_status", "failure", "length", "checksum")


def download_quarantine(spark, folder) -> DataFrame:
    """Successful answers whose body was cut short or isn't a Parquet file.

    Their bodies are written to a quarantine table with the reason, so that they can be looked at.
    """
    path = new_work_dir(spark, "download-quarantine")
    damaged_answers(SyncTables(spark, folder).origin).write.parquet(path)
    return spark.read.parquet(path).select("url", "error_type", "expected", "received")


def known_missing_forget(spark, folder) -> DataFrame:
    """Forget known-missing URLs the origin now serves (status 200) and persist the set."""
    t, ws = loaded_workspace(spark, folder, "missing_lines")
    served = t.origin.filter(F.col("http_status") == 200).select("url")
    ws.write_known_missing(ws.known_missing().join(served, "url", "left_anti"), "forget-served")
    return ws.known_missing()


def stale_ledger(spark, folder) -> DataFrame:
    """Entries in the ledger whose file is gone; '' is recorded for them unless current."""
    t, ws = loaded_workspace(spark, folder, "fetch_log")
    stale = _fp.stale_ledger(t.runs, t.fetch_log, t.landing, t.missing_lines)
    path = f"{ws.run_path('stale-markers')}/stale"
    stale.write.mode("overwrite").parquet(path)
    stale = spark.read.parquet(path)
    current = ws.fetch_ledger()
    marks = stale.select("url").distinct().join(current.filter(F.col("checksum") == ""), "url", "left_anti")
    clock = run_clock(previous=ws.last_write())
    ws.append_fetch_log(marks.select("url", F.lit("").alias("checksum"), F.lit(clock).cast("timestamp").alias("saved_at")), "stale-markers")
    ws.note_write(clock)
    return stale


def error_log_scan(spark, folder) -> DataFrame:
    """Typed records of the raw error-log lines; lines that do not parse are written to a
    quarantine table with their entry_id and reason."""
    t = SyncTables(spark, folder)
    base = new_work_dir(spark, "error-log-scan")
    parsed = t.error_lines.select(
        "entry_id", "log_file", "line_no", "line", parse_error_line(F.col("line")).alias("r")
    ).withColumn("logged_at", iso_instant(F.col("r.timestamp")))
    parsed.write.mode("overwrite").parquet(f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    good = F.col("r.ok") & F.col("logged_at").isNotNull()
    reason = F.when(~F.col("r.ok"), F.lit("unparseable")).otherwise(F.lit("bad_timestamp"))
    parsed.filter(~good).select("entry_id", "log_file", "line_no", "line", reason.alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{base}/quarantine")
    return parsed.filter(good).select(
        "entry_id", "log_file", "line_no", "logged_at",
        F.col("r.type").alias("type"), F.col("r.url").alias("url"), F.col("r.detail").alias("detail"),
    ).select(*RECORD_COLUMNS)


def ledger_compact(spark, folder) -> DataFrame:
    """Compact the fetch-ledger log into one current row per url and read it back."""
    t, ws = loaded_workspace(spark, folder, "fetch_log")
    return ws.compact_fetch_ledger()


# --- publish ----------------------------------------------------------------------------

def publish_run(spark, folder, run_id=None) -> DataFrame:
    """One publish of a run: select, hash, compare, copy, record and delete if enabled."""
    t, ws = loaded_workspace(spark, folder, "landing", "fetch_log", "upload_log")
    return publish(ws, pick_run(t, run_id)).outcomes.select(*PUBLISH_COLUMNS)


def publish_ledger_upsert(spark, folder, run_id=None) -> DataFrame:
    """The run's upload ledger (under its data_root) after one publish."""
    t, ws = loaded_workspace(spark, folder, "landing", "fetch_log", "upload_log")
    run = pick_run(t, run_id)
    publish(ws, run)
    root = run.first()["data_root"]
    return current_publish_ledger(upload_rows_under(ws.upload_log(), root), keys=("rel_path",)).select(
        "rel_path", "s3_key", "checksum"
    )


def delete_published(spark, folder, run_id=None) -> DataFrame:
    """The landing tree (rel_path) after one publish and its deletions."""
    t, ws = loaded_workspace(spark, folder, "landing", "fetch_log", "upload_log")
    publish(ws, pick_run(t, run_id))
    return ws.landing_listing().select("rel_path")


def publish_files(spark, folder, run_id=None) -> DataFrame:
    """The listing of the run's bucket (s3_key, size) after one publish copied its files."""
    t, ws = loaded_workspace(spark, folder, "landing", "fetch_log", "upload_log")
    run = pick_run(t, run_id)
    return bucket_after_publish(ws, publish(ws, run).run_key, t.bucket, run.first()["bucket"])


def object_delete(spark, folder, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """The bucket's objects (s3_key, size) after deleting those under 'data/' that no ledger row names."""
    t, ws = loaded_workspace(spark, folder, "upload_log")
    return delete_orphans(ws, t.bucket, bucket, t.upload_log)


def object_put(spark, folder) -> DataFrame:
    """Store every landing file as an object under 'data/' with its content type."""
    t, ws = loaded_workspace(spark, folder, "upload_log")
    bucket = DEFAULT_BUCKET
    rows = t.landing.select(
        F.lit(bucket).alias("bucket"),
        F.concat(F.lit(DATA_PREFIX), F.col("rel_path")).alias("s3_key"),
        "body",
        content_type_col(F.col("rel_path")).alias("content_type"),
    )
    ws.log_object_writes(ws.objects.put_bytes(rows), "object-put")
    return ws.stored_objects([bucket]).select("s3_key", "size", "content_type")


# --- sync ----------------------------------------------------------------------------------

def sync(ws: Workspace, run: DataFrame, origin, run_key: str, ledger_root: str | None = None):
    """The entry point: ingest, then publish with deletion, even if some fetches failed."""
    ing = ingest(ws, run, origin, run_key=f"{run_key}-ingest", ledger_root=ledger_root)
    pub = publish(ws, run, run_key=f"{run_key}-publish", delete_sources=True, ledger_root=ledger_root)
    return ing, pub


def file_failures(ws: Workspace, run_key: str) -> DataFrame:
    """Every file that the sync ``run_key`` couldn't land, hash or copy: rel_path, step, reason."""
    return landing_failures(ws, f"{run_key}-ingest").unionByName(publish_failures(ws, f"{run_key}-publish"))


def sync_run(spark, folder, run_id=None) -> DataFrame:
    t, ws = loaded_workspace(spark, folder)
    run = pick_run(t, run_id)
    rid = run.first()["run_id"]
    _, pub = sync(ws, run, TableOrigin(t.origin), f"sync-{rid}")
    return pub.outcomes.select(*PUBLISH_COLUMNS)


def run_history_replay(spark, folder, root: str = "/srv/landing") -> DataFrame:
    """Replay every run in start order, each on the state the previous runs left.

    All runs share one landing tree and one publish ledger rooted at ``root``.  Returns
    per distinct catalog url: final ledger checksum, known-missing, landed, published.
    """
    t, ws = loaded_workspace(spark, folder)
    order = [r["run_id"] for r in t.runs.orderBy("started_at", "run_id").select("run_id").collect()]
    origin = TableOrigin(t.origin)
    for i, rid in enumerate(order):
        sync(ws, t.runs.filter(F.col("run_id") == F.lit(rid)), origin, f"replay-{i:05d}-{rid}", ledger_root=root)
    entries = entry_naming(t.runs).select("url", "rel_path").distinct()
    ledger = ws.fetch_ledger().select("url", F.col("checksum").alias("ledger_checksum"), F.lit(True).alias("_in"))
    km = ws.known_missing().withColumn("known_missing", F.lit(True))
    landed = ws.landing_listing().select("rel_path", F.lit(True).alias("landed"))
    published = upload_rows_under(ws.upload_log(), root).select("rel_path").distinct().withColumn("published", F.lit(True))
    out = entries.join(ledger, "url", "left").join(km, "url", "left").join(landed, "rel_path", "left").join(
        published, "rel_path", "left"
    )
    # A url whose catalog entries map to several rel_paths is landed/published if any is.
    return out.groupBy("url").agg(
        F.first("ledger_checksum", ignorenulls=True).alias("ledger_checksum"),
        F.coalesce(F.max("known_missing"), F.lit(False)).alias("known_missing"),
        F.coalesce(F.max("landed"), F.lit(False)).alias("landed"),
        F.coalesce(F.max("published"), F.lit(False)).alias("published"),
    )


__all__ = [
    "fetch_files", "download_quarantine", "known_missing_forget", "stale_ledger", "error_log_scan", "ingest_run", "ingest_run_by_id", "ingest_given_manifest", "land_files", "fetch_ledger_upsert", "error_log", "fetch_ledger_reset", "known_missing_add",
    "ledger_compact", "publish_run", "publish_ledger_upsert", "delete_published", "publish_files", "object_delete", "object_put", "sync_run",
    "run_history_replay",
]
