"""Streaming jobs over the state tables: each table is read as a stream, drained with an
availableNow trigger into sinks under a fresh folder of the shared folder, and the
resulting current state is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from feedsync.operators.known_missing import known_missing_set
from feedsync.operators.ledgers import current_publish_ledger, upload_rows_under
from feedsync.session import new_work_dir, prepare_session
from feedsync.sources.objectstore import ObjectStore
from feedsync.sources.tables import SyncTables
from feedsync.streaming import streams as S


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_work_dir(spark, label)
    return f"{base}/sink", f"{base}/checkpoint"


def error_stream_known_missing(spark, folder) -> DataFrame:
    """The known-missing set kept current from the error log read as a stream."""
    prepare_session(spark)
    sink, ckpt = _dirs(spark, "stream-known-missing")
    lines = S.table_stream(spark, folder, "error_lines")
    S.run_to_end(S.known_missing_stream(lines, sink, ckpt))
    initial = known_missing_set(SyncTables(spark, folder).missing_lines)
    return S.known_missing_current(spark, initial, sink)


def error_stream_counts(spark, folder) -> DataFrame:
    """Errors per UTC hour and type, counted continuously from the error log stream."""
    prepare_session(spark)
    sink, ckpt = _dirs(spark, "stream-error-counts")
    S.run_to_end(S.error_counts_stream(S.table_stream(spark, folder, "error_lines"), sink, ckpt))
    return S.error_counts_current(spark, sink)


def fetch_ledger_stream_current(spark, folder) -> DataFrame:
    """url -> checksum kept current from the fetch-ledger log read as a stream."""
    prepare_session(spark)
    sink, ckpt = _dirs(spark, "stream-fetch-ledger")
    log = S.table_stream(spark, folder, "fetch_ledger_log")
    S.run_to_end(S.latest_per_key_stream(log, "url", ["saved_at", "checksum"], [], sink, ckpt))
    cur = S.latest_per_key_current(spark, sink, "url", ["saved_at", "checksum"], [], "url string, saved_at timestamp, checksum string")
    return cur.select("url", "checksum", "saved_at")


def upload_ledger_stream_current(spark, folder) -> DataFrame:
    """local_path -> upload kept current from the upload-ledger log read as a stream."""
    prepare_session(spark)
    sink, ckpt = _dirs(spark, "stream-upload-ledger")
    log = S.table_stream(spark, folder, "upload_ledger_log")
    order, values = ["recorded_at", "checksum", "s3_key"], []
    S.run_to_end(S.latest_per_key_stream(log, "local_path", order, values, sink, ckpt))
    cur = S.latest_per_key_current(
        spark, sink, "local_path", order, values, "local_path string, recorded_at timestamp, checksum string, s3_key string"
    )
    return cur.select("local_path", "s3_key", "checksum", "recorded_at")


def landing_stream_publish(spark, folder, root: str = "/srv/landing", bucket: str = "trip-archive", prefix: str = "data") -> DataFrame:
    """Publish landing files as they arrive and return the upload ledger afterwards."""
    prepare_session(spark)
    base = new_work_dir(spark, "stream-landing-publish")
    t = SyncTables(spark, folder)
    initial = current_publish_ledger(upload_rows_under(t.upload_log, root), keys=("rel_path",))
    initial_path = f"{base}/initial-ledger"
    initial.select("rel_path", "s3_key", "checksum").write.mode("overwrite").parquet(initial_path)
    initial = spark.read.parquet(initial_path)
    files = S.table_stream(spark, folder, "landing_files")
    q = S.landing_publish_stream(files, initial, ObjectStore(f"{base}/objects"), bucket, prefix, f"{base}/sink", f"{base}/checkpoint")
    S.run_to_end(q)
    return S.landing_ledger_current(spark, initial, f"{base}/sink")


