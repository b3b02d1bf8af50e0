"""Streaming jobs: a stream stopped part way and restarted gives the batch answer, with
nothing lost and nothing counted twice (all log lines made up for the tests)."""

import json
import os
from datetime import datetime, timedelta, timezone
from feedsync.operators.ledgers import current_fetch_ledger
from feedsync.sources.objectstore import ObjectStore
from feedsync.streaming import streams as S

BASE = "https://cdn.tripfeeds.example/trip-data/"
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _line(i):
    kind = ["missing_file", "http_error", "network_error"][i % 3]
    ts = (T0 + timedelta(minutes=37 * i)).isoformat()
    if i % 11 == 5:
        return '{"timestamp": "' + ts + '", "type": "trunc'  # a truncated line
    return json.dumps({"timestamp": ts, "type": kind, "url": f"{BASE}u{i % 7}.parquet", "detail": "d"})


def _write_part(spark, table_dir, part, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, f"part={part}"))


def _error_parts(spark, tmp_path, parts):
    folder = str(tmp_path / "tables")
    table = os.path.join(folder, "error_lines.parquet")
    for p in parts:
        rows = [(i, "errors/download_errors.log", i + 1, _line(i)) for i in range(p * 40, p * 40 + 40)]
        rows += rows[:3]  # repeated lines count each time
        rows = [(n,) + r[1:] for n, r in enumerate(rows, start=p * 1000)]
        _write_part(spark, table, p, rows, "entry_id long, log_file string, line_no long, line string")
    return folder


def _stream(spark, folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def test_ledger_view_ignores_rows_stored_out_of_time_order(spark, tmp_path):
    folder = str(tmp_path / "tables")
    table = os.path.join(folder, "fetch_ledger_log.parquet")
    schema = "url string, checksum string, saved_at timestamp"
    newer = [("u1", "b" * 64, T0 + timedelta(days=2)), ("u2", "", T0), ("u2", None, T0), ("u3", "c", T0)]
    older = [("u1", "a" * 64, T0), ("u2", "z", T0 - timedelta(days=1)), ("u3", "c", T0)]
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    order, cols = ["saved_at", "checksum"], "url string, saved_at timestamp, checksum string"
    _write_part(spark, table, 0, newer, schema)
    S.run_to_end(S.latest_per_key_stream(_stream(spark, folder, "fetch_ledger_log"), "url", order, [], sink, ckpt))
    _write_part(spark, table, 1, older, schema)
    S.run_to_end(S.latest_per_key_stream(_stream(spark, folder, "fetch_ledger_log"), "url", order, [], sink, ckpt))
    got = {r.url: (r.checksum, r.saved_at) for r in S.latest_per_key_current(spark, sink, "url", order, [], cols).collect()}
    log = spark.createDataFrame(newer + older, schema)
    exp = {r.url: (r.checksum, r.saved_at) for r in current_fetch_ledger(log).collect()}
    assert got == exp and got["u2"][0] == ""


def test_landing_stream_publishes_once(spark, tmp_path):
    folder = str(tmp_path / "tables")
    table = os.path.join(folder, "landing_files.parquet")
    schema = "rel_path string, body binary, modified_at timestamp"
    first = [("yellow/a.parquet", b"a", T0), ("yellow/b.csv", b"b", T0), (".upload_state.json", b"{}", T0)]
    second = [("green/c.parquet", b"c", T0), ("green/d.parquet", b"same", T0)]
    import hashlib

    initial = spark.createDataFrame([("green/d.parquet", "data/green/d.parquet", hashlib.sha256(b"same").hexdigest())],
                                    "rel_path string, s3_key string, checksum string")
    store = ObjectStore(str(tmp_path / "objects"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _write_part(spark, table, 0, first, schema)
    S.run_to_end(S.landing_publish_stream(_stream(spark, folder, "landing_files"), initial, store, "b", "data", sink, ckpt))
    _write_part(spark, table, 1, second, schema)
    S.run_to_end(S.landing_publish_stream(_stream(spark, folder, "landing_files"), initial, store, "b", "data", sink, ckpt))
    got = {r.rel_path: r.s3_key for r in S.landing_ledger_current(spark, initial, sink).collect()}
    assert got == {"yellow/a.parquet": "data/yellow/a.parquet", "green/c.parquet": "data/green/c.parquet",
                   "green/d.parquet": "data/green/d.parquet"}
    stored = {r.s3_key for r in store.list_objects(spark, ["b"]).collect()}
    assert stored == {"data/yellow/a.parquet", "data/green/c.parquet"}
