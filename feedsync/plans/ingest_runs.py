"""Ingest of many runs at once, each on its own copy of the same state.

All runs share one plan: every table carries a ``run_id``, so the number of Spark jobs doesn't grow with the runs, and an
origin file is fetched once however many runs ask for it.  The given state is never copied as a whole.  What a run changes lies
over it, under ``root``::

    landing/<run_id>/     files that the run landed, with the backups of those they replaced
    fetch_ledger          run_id, url, checksum, saved_at: checksums and stale markers that the run recorded
    known_missing         run_id, url: what the run found missing
    errors                run_id, timestamp, type, url, detail
    outcomes, summary     one row per run and catalog entry, and per run
    config_problems       run_id, problems

A run whose files, ledger or list have no row here sees the given state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.content import sha256_hex
from feedsync.functions.keyed import facts_for_keys, rows_near_keys
from feedsync.operators.catalog import entry_naming
from feedsync.operators.fetch_planning import annotate_entries, decide
from feedsync.operators.fetching import outcomes_from_plan, summarize_fetch
from feedsync.operators.known_missing import known_missing_set
from feedsync.operators.ledgers import current_fetch_ledger
from feedsync.operators.runs import run_config_check
from feedsync.operators.state_docs import PUSH_MANIFEST, manifest_scan, state_doc_quarantine
from feedsync.plans.landing import after_landing, land_files
from feedsync.plans.workspace import run_clock
from feedsync.sources.filetree import place_files, spread, stage_bodies
from feedsync.sources.tables import SyncTables


def latest_manifests(state_docs: DataFrame) -> DataFrame:
    """The push manifest that counts for each data root: the one captured last, then that with the greatest doc_id."""
    docs = state_docs.filter(F.col("kind") == PUSH_MANIFEST)
    last = docs.groupBy("data_root").agg(F.max(F.struct("captured_at", "doc_id")).alias("last")).select(F.col("last.doc_id").alias("doc_id"))
    return docs.join(last, "doc_id", "left_semi")


def given_manifests(runs: DataFrame, state_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs whose manifest can be loaded, and what it names as published (data_root, rel_path).

    A run without a manifest has an empty one.  A run with an invalid one is left out before anything changes.
    """
    docs = latest_manifests(state_docs)
    invalid = docs.join(state_doc_quarantine(docs), "doc_id", "left_semi").select("data_root")
    roots = docs.select("doc_id", "data_root")
    return runs.join(invalid, "data_root", "left_anti").select(*runs.columns), manifest_scan(docs).join(roots, "doc_id").select("data_root", "rel_path")


def ingest_runs(tables: SyncTables, runs: DataFrame, published: DataFrame, origin, root: str) -> DataFrame:
    """Plan, fetch, land and record every run of ``runs``; returns the outcomes.

    ``published`` (data_root, rel_path) says which files count as published.
    """
    spark = tables.spark

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    stored(run_config_check(runs), "config_problems")
    started = run_clock(previous=tables.fetch_log.agg(F.max("saved_at")).first()[0])
    ledger = current_fetch_ledger(tables.fetch_log)
    paths = tables.landing.select("rel_path")
    plan = stored(decide(annotate_entries(entry_naming(runs), known_missing_set(tables.missing_lines), ledger, paths, published)), "plan")

    wanted = plan.filter("decision = 'fetch'")
    answers = origin.fetch(wanted.select("url"), f"{root}/staged")
    served = wanted.join(answers.filter("http_status = 200").select("url"), "url", "left_semi")
    disk = facts_for_keys(tables.landing, served, "rel_path", [sha256_hex(F.col("body")).alias("disk_checksum")])
    planned = stored(outcomes_from_plan(plan, answers, disk), "planned")

    landed = stored(_land(tables.landing, planned, answers, f"{root}/landing", root), "landed")
    outcomes = stored(after_landing(planned, landed, ["run_id", "rel_path"]), "outcomes")
    _record(outcomes, ledger, started, stored)
    stored(summarize_fetch(outcomes, runs), "summary")
    return outcomes


def _land(landing: DataFrame, planned: DataFrame, answers: DataFrame, tree: str, root: str) -> DataFrame:
    """Land each run's new and changed files in its own tree: run_id, rel_path, error."""
    changed = planned.filter("outcome = 'changed'")
    old = stage_bodies(rows_near_keys(landing, changed, "rel_path").select("rel_path", "modified_at", F.coalesce("body", F.lit(b"")).alias("body")),
                       "rel_path", f"{root}/replaced")
    in_tree = F.concat(F.col("run_id").cast("string"), F.lit("/"), F.col("rel_path"))
    # The files that a run replaces are laid in its tree first, so that landing backs them up.
    before = changed.select("run_id", "rel_path").join(old, "rel_path").select(in_tree.alias("rel_path"), "staged_path", "modified_at")
    place_files(spread(before), tree).write.mode("overwrite").parquet(f"{root}/laid")
    fetched = planned.filter(F.col("outcome").isin("new", "changed")).join(answers.select("url", "staged_path"), "url")
    done = land_files(fetched.select(in_tree.alias("rel_path"), "outcome", "checksum", "length", "staged_path"), tree)
    run_id = F.substring_index("rel_path", "/", 1)
    return done.select(run_id.cast("long").alias("run_id"), F.expr("substring(rel_path, length(substring_index(rel_path, '/', 1)) + 2)").alias("rel_path"), "action", "error")


def _record(outcomes: DataFrame, ledger: DataFrame, started, stored) -> None:
    """Write each run's ledger rows, missing URLs and errors."""
    served = F.col("outcome").isin("new", "changed", "unchanged")
    writes = outcomes.filter(served | F.col("stale")).select("run_id", "url", "full", F.when(served, F.col("checksum")).otherwise("").alias("checksum"))
    current = ledger.select("url", F.struct("checksum").alias("now"))
    # A full run starts from an empty ledger, so all its checksums are news.
    news = F.col("full") | F.col("now").isNull() | ~F.col("now.checksum").eqNullSafe(F.col("checksum"))
    saved_at = F.lit(started + timedelta(microseconds=1)).cast("timestamp").alias("saved_at")
    stored(writes.join(current, "url", "left").filter(news).select("run_id", "url", "checksum", saved_at), "fetch_ledger")
    stored(outcomes.filter("outcome = 'missing_file'").select("run_id", "url"), "known_missing")
    failed = outcomes.filter("status = 'failed'")
    stored(failed.select("run_id", F.lit(started.isoformat()).alias("timestamp"), F.col("outcome").alias("type"), "url", "detail"), "errors")
