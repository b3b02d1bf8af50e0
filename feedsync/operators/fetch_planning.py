"""Fetch planning: which catalog entries must be fetched, and why each other one is skipped.

All lookups are equi-joins of the (run-config sized) catalog against state tables that
hold one row per key, written as left joins with presence flags so skipped rows
survive to be counted.  Catalyst picks broadcast or sort-merge per side size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.catalog import entry_naming
from feedsync.operators.known_missing import known_missing_set
from feedsync.operators.ledgers import current_fetch_ledger, publish_ledger_for_runs

PLAN_COLUMNS = ["run_id", "seq", "data_type", "year", "month", "url", "rel_path", "decision", "stale"]


def _flag(df: DataFrame, keys, name: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn(name, F.lit(True))


def annotate_entries(
    entries: DataFrame,
    known_missing: DataFrame,
    ledger: DataFrame,
    landing_paths: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Add presence flags: is_known_missing, in_ledger (false for full-mode runs),
    ledger_checksum, on_disk and published.

    ``entries`` needs run_id, url, rel_path, data_root and full; ``ledger`` is the
    current fetch ledger (url, checksum); ``published`` has data_root and rel_path.
    """
    led = ledger.select("url", F.col("checksum").alias("_ledger_checksum"), F.lit(True).alias("_in_ledger"))
    out = (
        entries.join(_flag(known_missing, ["url"], "_km"), "url", "left")
        .join(led, "url", "left")
        .join(_flag(landing_paths, ["rel_path"], "_disk"), "rel_path", "left")
        .join(_flag(published, ["data_root", "rel_path"], "_pub"), ["data_root", "rel_path"], "left")
    )
    in_ledger = F.coalesce(F.col("_in_ledger"), F.lit(False)) & ~F.col("full")
    return (
        out.withColumn("is_known_missing", F.coalesce(F.col("_km"), F.lit(False)))
        .withColumn("in_ledger", in_ledger)
        .withColumn("ledger_checksum", F.when(in_ledger, F.col("_ledger_checksum")))
        .withColumn("on_disk", F.coalesce(F.col("_disk"), F.lit(False)))
        .withColumn("published", F.coalesce(F.col("_pub"), F.lit(False)))
        .drop("_km", "_in_ledger", "_ledger_checksum", "_disk", "_pub")
    )


def decide(annotated: DataFrame) -> DataFrame:
    """The decision table, first match wins: known_missing, already_landed,
    already_published, else fetch.  stale = in the ledger but not on disk."""
    km, led, disk, pub = (F.col(c) for c in ("is_known_missing", "in_ledger", "on_disk", "published"))
    decision = (
        F.when(km, F.lit("known_missing"))
        .when(led & disk, F.lit("already_landed"))
        .when(pub, F.lit("already_published"))
        .otherwise(F.lit("fetch"))
    )
    return annotated.withColumn("decision", decision).withColumn("stale", ~km & led & ~disk)


def plan_inputs(runs: DataFrame, missing_lines: DataFrame, fetch_log: DataFrame, landing: DataFrame, upload_log: DataFrame):
    entries = entry_naming(runs)
    return (
        entries,
        known_missing_set(missing_lines),
        current_fetch_ledger(fetch_log),
        landing.select("rel_path"),
        publish_ledger_for_runs(upload_log, runs),
    )


def fetch_plan_full(runs, missing_lines, fetch_log, landing, upload_log) -> DataFrame:
    """Every run's catalog entry with flags, decision and stale (all columns kept)."""
    return decide(annotate_entries(*plan_inputs(runs, missing_lines, fetch_log, landing, upload_log)))


def fetch_plan(runs, missing_lines, fetch_log, landing, upload_log) -> DataFrame:
    return fetch_plan_full(runs, missing_lines, fetch_log, landing, upload_log).select(*PLAN_COLUMNS)


def skip_known_missing(runs: DataFrame, missing_lines: DataFrame) -> DataFrame:
    entries = entry_naming(runs)
    return entries.join(known_missing_set(missing_lines), "url", "left_anti").select("run_id", "seq", "url")


def ledger_lookup(runs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Each entry's current fetch-ledger value; '' is a value, not absence."""
    entries = entry_naming(runs)
    led = current_fetch_ledger(fetch_log).select("url", "checksum", F.lit(True).alias("_in"))
    return entries.join(led, "url", "left").select(
        "run_id", "seq", "url", F.coalesce(F.col("_in"), F.lit(False)).alias("in_ledger"), "checksum"
    )


def skip_landed(runs: DataFrame, fetch_log: DataFrame, landing: DataFrame) -> DataFrame:
    """Entries that are not both in the ledger and on disk (checksums not compared)."""
    entries = entry_naming(runs)
    landed = (
        entries.join(current_fetch_ledger(fetch_log).select("url"), "url", "left_semi")
        .join(landing.select("rel_path"), "rel_path", "left_semi")
        .select("run_id", "seq")
    )
    return entries.join(landed, ["run_id", "seq"], "left_anti").select("run_id", "seq", "url", "rel_path")


def stale_ledger(runs: DataFrame, fetch_log: DataFrame, landing: DataFrame, missing_lines: DataFrame) -> DataFrame:
    """Entries in the ledger whose file is gone: they get the '' stale marker."""
    entries = entry_naming(runs)
    led = current_fetch_ledger(fetch_log).select("url", F.col("checksum").alias("prior_checksum"))
    return (
        entries.join(known_missing_set(missing_lines), "url", "left_anti")
        .join(led, "url")
        .join(landing.select("rel_path"), "rel_path", "left_anti")
        .select("run_id", "seq", "url", "prior_checksum", F.lit("").alias("checksum"))
    )


def skip_published(runs: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Entries whose rel_path is not in the publish ledger under the run's data_root."""
    entries = entry_naming(runs)
    pub = publish_ledger_for_runs(upload_log, runs).select("data_root", "rel_path")
    return entries.join(pub, ["data_root", "rel_path"], "left_anti").select("run_id", "seq", "url", "rel_path")
