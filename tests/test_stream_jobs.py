"""The registered streaming jobs, drained over the real tables, equal the batch answers."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedsync import jobs
from feedsync.functions.globs import trailing_segments_regex
from feedsync.operators.ledgers import current_publish_ledger, upload_rows_under
from feedsync.streaming import jobs as stream_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    f = data_dir("sf0.01")
    if not os.path.isdir(f):
        pytest.skip("no sf0.01 tables")
    return f


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_error_streams(spark, folder):
    recs = jobs.error_log_scan(spark, folder)
    hourly = recs.groupBy(F.date_trunc("hour", "logged_at").alias("window_start"), "type").agg(F.count("*").alias("errors"))
    cols = ["window_start", "type", "errors"]
    assert rows(stream_jobs.error_stream_counts(spark, folder), cols) == rows(hourly, cols)
    lines = spark.read.parquet(os.path.join(folder, "missing_lines.parquet"))
    expected = lines.filter(F.col("line").startswith("http")).select(F.col("line").alias("url")).union(
        recs.filter("type = 'missing_file'").select("url")
    ).distinct()
    assert rows(stream_jobs.error_stream_known_missing(spark, folder), ["url"]) == rows(expected, ["url"])


def test_ledger_streams(spark, folder):
    cols = ["url", "checksum", "saved_at"]
    assert rows(stream_jobs.fetch_ledger_stream_current(spark, folder), cols) == rows(jobs.ledger_compact(spark, folder), cols)
    log = spark.read.parquet(os.path.join(folder, "upload_ledger_log.parquet"))
    latest = log.groupBy("local_path").agg(F.max(F.struct("recorded_at", "checksum", "s3_key")).alias("m")).select(
        "local_path", "m.s3_key", "m.checksum", "m.recorded_at"
    )
    cols = ["local_path", "s3_key", "checksum", "recorded_at"]
    assert rows(stream_jobs.upload_ledger_stream_current(spark, folder), cols) == rows(latest, cols)


def test_landing_stream_publish(spark, folder):
    import hashlib
    import re

    landing = pq.read_table(os.path.join(folder, "landing_files.parquet")).to_pylist()
    log = spark.read.parquet(os.path.join(folder, "upload_ledger_log.parquet"))
    initial = {r.rel_path: (r.s3_key, r.checksum) for r in
               current_publish_ledger(upload_rows_under(log, "/srv/landing"), keys=("rel_path",)).collect()}
    rx = re.compile(trailing_segments_regex("*.parquet").replace(r"\z", r"\Z"))
    expected = dict(initial)
    for f in landing:
        p = f["rel_path"]
        if not rx.search(p) or p.rsplit("/", 1)[-1] == ".upload_state.json":
            continue
        digest = hashlib.sha256(f["body"]).hexdigest()
        if initial.get(p, (None, None))[1] != digest:
            expected[p] = ("data/" + p, digest)
    got = {r.rel_path: (r.s3_key, r.checksum) for r in stream_jobs.landing_stream_publish(spark, folder).collect()}
    assert got == expected
