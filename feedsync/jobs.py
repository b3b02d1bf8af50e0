"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the sync state tables (see ``feedsync.sources.tables``).  Jobs that
need parameters take them as keyword arguments with the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsync.operators import approx as _approx
from feedsync.operators import availability as _availability
from feedsync.operators import catalog as _catalog
from feedsync.operators import cleanup as _cleanup
from feedsync.operators import coverage as _coverage
from feedsync.operators import error_log as _errors
from feedsync.operators import episodes as _episodes
from feedsync.operators import fetch_planning as _fp
from feedsync.operators import fetching as _fetching
from feedsync.operators import known_missing as _km
from feedsync.operators import landing as _landing
from feedsync.operators import ledgers as _ledgers
from feedsync.operators import objects as _objects
from feedsync.operators import runs as _runs
from feedsync.operators import selection as _selection
from feedsync.operators import state_docs as _state_docs
from feedsync.operators import volume as _volume
from feedsync.operators.catalog import CATALOG_COLUMNS, NAMED_COLUMNS
from feedsync.sources.tables import SyncTables


def _t(spark: SparkSession, folder: str) -> SyncTables:
    return SyncTables(spark, folder)


# --- catalog -------------------------------------------------------------------------

def catalog_generate(spark, folder) -> DataFrame:
    return _catalog.catalog_generate(_t(spark, folder).runs).select(*CATALOG_COLUMNS)


def catalog_limit(spark, folder) -> DataFrame:
    return _catalog.catalog_limit(_t(spark, folder).runs).select(*CATALOG_COLUMNS)


def entry_naming(spark, folder) -> DataFrame:
    return _catalog.entry_naming(_t(spark, folder).runs).select(*NAMED_COLUMNS)


def run_config_check(spark, folder) -> DataFrame:
    return _runs.run_config_check(_t(spark, folder).runs)


# --- known-missing set ---------------------------------------------------------------

def known_missing_scan(spark, folder) -> DataFrame:
    return _km.known_missing_scan(_t(spark, folder).missing_lines)


def known_missing_forget(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _km.known_missing_forget(_km.known_missing_set(t.missing_lines), t.origin)


# --- fetch ledger ----------------------------------------------------------------------

def ledger_compact(spark, folder) -> DataFrame:
    return _ledgers.ledger_compact(_t(spark, folder).fetch_log)


def fetch_ledger_as_of(spark, folder, as_of=_ledgers.DEFAULT_AS_OF) -> DataFrame:
    return _ledgers.fetch_ledger_as_of(_t(spark, folder).fetch_log, as_of)


def revision_history(spark, folder) -> DataFrame:
    return _ledgers.revision_history(_t(spark, folder).fetch_log)


def checksum_audit(spark, folder) -> DataFrame:
    return _ledgers.checksum_audit(_t(spark, folder).fetch_log)


def publish_ledger_as_of(spark, folder, as_of=_ledgers.DEFAULT_AS_OF, root="/srv/landing") -> DataFrame:
    return _ledgers.publish_ledger_as_of(_t(spark, folder).upload_log, as_of, root)


# --- fetch planning ---------------------------------------------------------------------

def skip_known_missing(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fp.skip_known_missing(t.runs, t.missing_lines)


def ledger_lookup(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fp.ledger_lookup(t.runs, t.fetch_log)


def skip_landed(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fp.skip_landed(t.runs, t.fetch_log, t.landing)


def stale_ledger(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fp.stale_ledger(t.runs, t.fetch_log, t.landing, t.missing_lines)


def skip_published(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fp.skip_published(t.runs, t.upload_log)


def fetch_plan(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fp.fetch_plan(t.runs, t.missing_lines, t.fetch_log, t.landing, t.upload_log)


# --- fetching ----------------------------------------------------------------------------

def _fetch_args(t: SyncTables):
    return (t.runs, t.missing_lines, t.fetch_log, t.landing, t.upload_log, t.origin)


def fetch_files(spark, folder) -> DataFrame:
    return _fetching.fetch_files(*_fetch_args(_t(spark, folder)))


def error_classify(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _fetching.error_classify(t.runs, t.origin)


def content_change(spark, folder) -> DataFrame:
    return _fetching.content_change(*_fetch_args(_t(spark, folder)))


def fetch_outcomes(spark, folder) -> DataFrame:
    return _fetching.fetch_outcomes(*_fetch_args(_t(spark, folder)))


def fetch_summary(spark, folder) -> DataFrame:
    return _fetching.fetch_summary(*_fetch_args(_t(spark, folder)))


# --- landing tree ------------------------------------------------------------------------

def file_inventory(spark, folder) -> DataFrame:
    return _landing.file_inventory(_t(spark, folder).landing)


def file_checksum(spark, folder) -> DataFrame:
    return _landing.file_checksum(_t(spark, folder).landing)


def content_type(spark, folder) -> DataFrame:
    return _landing.content_type(_t(spark, folder).landing)


def stale_temp_files(spark, folder) -> DataFrame:
    return _landing.stale_temp_files(_t(spark, folder).landing)


def storage_by_type(spark, folder) -> DataFrame:
    return _landing.storage_by_type(_t(spark, folder).landing)


def duplicate_content(spark, folder) -> DataFrame:
    return _landing.duplicate_content(_t(spark, folder).landing)


def month_gaps(spark, folder) -> DataFrame:
    return _landing.month_gaps(_t(spark, folder).landing)


def unmatched_landing_files(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _landing.unmatched_landing_files(t.landing, t.runs)


def landing_verify(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _landing.landing_verify(t.fetch_log, t.landing)


# --- publishing plan ---------------------------------------------------------------------

def glob_include(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _selection.glob_include(t.runs, t.landing)


def glob_exclude(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _selection.glob_exclude(t.runs, t.landing)


def publish_selection(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _selection.publish_selection(t.runs, t.landing)


def object_key(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _selection.object_key(t.runs, t.landing)


def publish_plan(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _selection.publish_plan(t.runs, t.landing, t.upload_log)


def publish_summary(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _selection.publish_summary(t.runs, t.landing, t.upload_log)


# --- buckets -----------------------------------------------------------------------------

def object_list(spark, folder, bucket=_objects.DEFAULT_BUCKET, prefix="data", sub_prefix="") -> DataFrame:
    return _objects.object_list(_t(spark, folder).bucket, bucket, prefix, sub_prefix)


def object_stat(spark, folder, bucket=_objects.DEFAULT_BUCKET) -> DataFrame:
    t = _t(spark, folder)
    return _objects.object_stat(t.upload_log, t.bucket, bucket)


def orphan_objects(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _objects.orphan_objects(t.bucket, t.upload_log)


def object_prefix_rollup(spark, folder) -> DataFrame:
    return _objects.object_prefix_rollup(_t(spark, folder).bucket)


def publish_reconcile(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _objects.publish_reconcile(t.upload_log, t.bucket, t.landing)


# --- state documents ---------------------------------------------------------------------

def fetch_ledger_scan(spark, folder) -> DataFrame:
    return _state_docs.fetch_ledger_scan(_t(spark, folder).state_docs)


def manifest_scan(spark, folder) -> DataFrame:
    return _state_docs.manifest_scan(_t(spark, folder).state_docs)


def publish_ledger_scan(spark, folder) -> DataFrame:
    return _state_docs.publish_ledger_scan(_t(spark, folder).state_docs)


def state_doc_quarantine(spark, folder) -> DataFrame:
    return _state_docs.state_doc_quarantine(_t(spark, folder).state_docs)


# --- error log ---------------------------------------------------------------------------

def _records(t: SyncTables) -> DataFrame:
    return _errors.error_log_scan(t.error_lines)


def error_log_scan(spark, folder) -> DataFrame:
    return _records(_t(spark, folder))


def error_log_dedupe(spark, folder) -> DataFrame:
    return _errors.error_log_dedupe(_records(_t(spark, folder)))


def errors_by_feed(spark, folder) -> DataFrame:
    return _errors.errors_by_feed(_records(_t(spark, folder)))


def error_counts_daily(spark, folder) -> DataFrame:
    return _errors.error_counts_daily(_records(_t(spark, folder)))


def persistent_failures(spark, folder) -> DataFrame:
    return _errors.persistent_failures(_records(_t(spark, folder)))


def retry_backlog(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _errors.retry_backlog(_records(t), t.fetch_log, t.missing_lines)


def distinct_failing_urls_approx(spark, folder) -> DataFrame:
    return _approx.distinct_failing_urls_approx(_records(_t(spark, folder)))


def error_heavy_hitters_approx(spark, folder) -> DataFrame:
    return _approx.error_heavy_hitters_approx(_records(_t(spark, folder)))


def file_size_quantiles_approx(spark, folder) -> DataFrame:
    return _approx.file_size_quantiles_approx(_t(spark, folder).landing)


# --- coverage ----------------------------------------------------------------------------

def feed_coverage(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _coverage.feed_coverage(t.runs, t.origin, t.landing, t.upload_log, t.missing_lines)


def latest_month_per_type(spark, folder) -> DataFrame:
    return _coverage.latest_month_per_type(_t(spark, folder).origin)


def availability_model(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _availability.availability_model(t.runs, t.origin, _records(t))


def transfer_volume(spark, folder) -> DataFrame:
    return _volume.transfer_volume(*_fetch_args(_t(spark, folder)))


def origin_revisions(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _coverage.origin_revisions(t.landing, t.origin)


def failure_episodes(spark, folder) -> DataFrame:
    """How long each URL kept failing before a fetch succeeded; open failures have no ``recovered_at``."""
    t = _t(spark, folder)
    return _episodes.failure_episodes(_records(t), t.fetch_log)


def orphan_landing_cleanup(spark, folder) -> DataFrame:
    """Leftover partial downloads that no run's planned fetch will clear."""
    return _cleanup.orphan_landing_cleanup(fetch_plan(spark, folder), _t(spark, folder).landing)
