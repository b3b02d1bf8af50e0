"""Small state tables written by the tests themselves (all content made up for the tests)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

SCHEMAS = {
    "sync_runs": "run_id long, started_at timestamp, data_root string, types array<string>, from_year int, "
    "to_year int, max_entries int, mode string, include array<string>, exclude array<string>, overwrite boolean, "
    "delete_after_upload boolean, bucket string, prefix string",
    "origin_files": "url string, http_status int, failure string, body binary, content_length long, last_modified timestamp",
    "landing_files": "rel_path string, body binary, modified_at timestamp",
    "fetch_ledger_log": "url string, checksum string, saved_at timestamp",
    "upload_ledger_log": "local_path string, s3_key string, checksum string, recorded_at timestamp",
    "bucket_objects": "bucket string, s3_key string, size long, etag string, content_type string, last_modified timestamp",
    "missing_lines": "line_id long, line string",
    "state_docs": "doc_id long, kind string, data_root string, captured_at timestamp, body string",
    "error_lines": "entry_id long, log_file string, line_no long, line string",
}

BASE = "https://cdn.tripfeeds.example/trip-data/"
T0 = datetime(2025, 6, 1, tzinfo=timezone.utc)


def url(t: str, y: int, m: int) -> str:
    return f"{BASE}{t}_tripdata_{y}-{m:02d}.parquet"


def rel(t: str, y: int, m: int) -> str:
    return f"{t}/{t}_tripdata_{y}-{m:02d}.parquet"


def run(run_id=1, types=("yellow",), from_year=2024, to_year=2024, max_entries=None, mode="incremental",
        include=None, exclude=None, overwrite=False, delete_after_upload=False, data_root="/srv/landing",
        bucket="trip-archive", prefix="data", started_at=T0):
    return (run_id, started_at, data_root, list(types) if types is not None else None, from_year, to_year,
            max_entries, mode, include, exclude, overwrite, delete_after_upload, bucket, prefix)


def write_tables(spark, folder: str, **rows) -> str:
    """Write every table (empty unless given) as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
