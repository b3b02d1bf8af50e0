"""Strict reading of error logs, state documents and the known-missing file, checked
against straightforward Python over small hand-built rows (all made up for the tests)."""

import json
from datetime import datetime, timezone
from feedsync.operators.known_missing import known_missing_scan

URL = "https://cdn.tripfeeds.example/trip-data/yellow_tripdata_2026-12.parquet"

ERROR_LINES = [
    json.dumps({"timestamp": "2026-07-07T07:22:22.449578+00:00", "type": "http_error", "url": URL, "detail": "HTTP 403"}),
    json.dumps({"timestamp": "2026-07-07T07:22:22+00:00", "type": "missing_file", "url": URL, "detail": "HTTP 404"}),
    json.dumps({"timestamp": "2026-07-07T09:22:22.5+02:00", "type": "unknown", "url": URL, "detail": "x", "host": "h"}),
    json.dumps({"timestamp": "2026-07-07T07:22:22Z", "type": "network_error", "url": URL, "detail": "ReadTimeout"}),
    json.dumps({"timestamp": "2026-07-07T07:22:22", "type": "http_error", "url": URL, "detail": "no offset"}),
    json.dumps({"timestamp": "yesterday", "type": "http_error", "url": URL, "detail": "bad time"}),
    json.dumps({"timestamp": "2026-07-07T07:22:22+00:00", "type": "http_error", "url": URL}),
    json.dumps({"timestamp": "2026-07-07T07:22:22+00:00", "type": 5, "url": URL, "detail": "d"}),
    '{"timestamp": "2026-07-07T07:22:22+00:00", "type": "http_error", "url": "' + URL + '", "det',
    "",
    "   ",
    "{'timestamp': '2026-07-07T07:22:22+00:00', 'type': 'a', 'url': 'u', 'detail': 'd'}",
    json.dumps({"timestamp": "2026-07-07T07:22:22+00:00", "type": "a", "url": "u", "detail": "d"}) + " trailing",
    json.dumps({"timestamp": "2026-07-07T07:22:22+00:00", "type": "a", "url": "ü", "detail": "détail " * 500}),
    "[1, 2]",
    "null",
]


def _expected_records(lines):
    out = []
    for i, line in enumerate(lines):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not all(isinstance(obj.get(k), str) for k in ("timestamp", "type", "url", "detail")):
            continue
        try:
            ts = datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00"))
        except ValueError:
            continue
        if ts.tzinfo is None:
            continue
        out.append((i, ts.astimezone(timezone.utc).replace(tzinfo=None), obj["type"], obj["url"], obj["detail"]))
    return sorted(out)


STATE_DOCS = [
    ("download_state", json.dumps({"checksums": {"u1": "abc123", "u2": "d" * 64, "u3": 7, "u4": None}})),
    ("download_state", '{"checksums": {"u1": "first", "u1": "last"}}'),
    ("download_state", json.dumps({"other": {}})),
    ("download_state", json.dumps({"checksums": ["u1"]})),
    ("download_state", "{'checksums': {}}"),
    ("download_state", '{"checksums": {"u": "x"}} junk'),
    ("download_state", '{"checksums": {"u": "x"'),
    ("download_state", None),
    ("download_state", "[]"),
    ("push_manifest", json.dumps({"yellow/a.parquet": {"s3_key": "data/yellow/a.parquet", "checksum": "c1"},
                                  "green/b.parquet": "plain string"})),
    ("push_manifest", "{}"),
    ("push_manifest", '"text"'),
    ("push_manifest", "42"),
    ("push_manifest", "true"),
    ("push_manifest", '{"a": {"s3_key": "k1"}, "a": {"s3_key": "k2", "checksum": "c"}}'),
    ("upload_state", json.dumps({"/srv/landing/yellow/a.parquet": {"s3_key": "data/yellow/a.parquet", "checksum": "c"},
                                 "/other/root/x.parquet": {"s3_key": "k", "checksum": "c2"}})),
    ("upload_state", "null"),
]


def _docs(spark):
    return spark.createDataFrame(
        [(i, kind, "/srv/landing", datetime(2026, 1, 1), body) for i, (kind, body) in enumerate(STATE_DOCS)],
        "doc_id long, kind string, data_root string, captured_at timestamp, body string",
    )


def _reason(kind, body):
    if body is None:
        return "unreadable"
    try:
        obj = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(obj, dict):
        return "not_object"
    if kind == "download_state" and not isinstance(obj.get("checksums"), dict):
        return "no_checksums"
    return None


MISSING_FILES = [
    ["  ", "", " https://x/a.parquet", "http://x/b.parquet\r", "# comment", "https://x/a.parquet", "HTTPS://X/C", "https://x/d.parquet  "],
    ["https://x/a.parquet", "", "https://x/a.parquet"],
    ["\t", " "],
    [],
    ["  http://x/only \t"],
]


def _scan(lines):
    text = "\n".join(lines).strip()
    return sorted({line for line in text.split("\n") if line.startswith("http")}) if text else []


def test_known_missing_scan_strips_whole_file(spark):
    for lines in MISSING_FILES:
        df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
        got = sorted(r.url for r in known_missing_scan(df).collect())
        assert got == _scan(lines), lines
