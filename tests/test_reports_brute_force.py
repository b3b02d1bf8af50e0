"""Error-log reports, state-document imports and the known-missing scan on the real
tables, compared with plain Python over the same rows."""

import json
import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.registry import job

SCALES = ["sf0.01", "odd"]
NAME = re.compile(r"(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def records(folder):
    out = []
    for row in table(folder, "error_lines"):
        try:
            obj = json.loads(row["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or not all(isinstance(obj.get(k), str) for k in ("timestamp", "type", "url", "detail")):
            continue
        try:
            ts = datetime.fromisoformat(obj["timestamp"])
        except ValueError:
            continue
        if ts.tzinfo is None or "T" not in obj["timestamp"]:
            continue
        out.append({**row, "logged_at": ts.astimezone(timezone.utc).replace(tzinfo=None), "type": obj["type"],
                    "url": obj["url"], "detail": obj["detail"]})
    return out


def folder_of(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", SCALES)
def test_error_reports(spark, scale):
    folder = folder_of(scale)
    recs = records(folder)
    got = {r.entry_id: (r.logged_at, r.type, r.url, r.detail) for r in job("error_log_scan")(spark, folder).collect()}
    assert got == {r["entry_id"]: (r["logged_at"], r["type"], r["url"], r["detail"]) for r in recs}

    dedupe = defaultdict(list)
    for r in recs:
        dedupe[(r["logged_at"], r["type"], r["url"], r["detail"])].append(r["entry_id"])
    got = {(r.logged_at, r.type, r.url, r.detail): (r.occurrences, r.first_entry_id) for r in job("error_log_dedupe")(spark, folder).collect()}
    assert got == {k: (len(v), min(v)) for k, v in dedupe.items()}

    def dtype(url):
        m = NAME.fullmatch(url.rsplit("/", 1)[-1])
        return m.group(1) if m else None

    feed = defaultdict(list)
    for r in recs:
        feed[(dtype(r["url"]), r["type"])].append(r["url"])
    got = {(r.data_type, r.type): (r.errors, r.urls) for r in job("errors_by_feed")(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in feed.items()}

    daily = defaultdict(list)
    for r in recs:
        daily[(r["logged_at"].date(), r["type"])].append(r["url"])
    got = {(r.day, r.type): (r.errors, r.urls) for r in job("error_counts_daily")(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in daily.items()}

    per_url = defaultdict(list)
    for r in recs:
        per_url[r["url"]].append(r)
    ranked = sorted(per_url, key=lambda u: (-len(per_url[u]), u))[:20]
    got = [(r.rank, r.url, r.errors, r.first_at, r.last_at) for r in job("persistent_failures")(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, u, len(per_url[u]), min(x["logged_at"] for x in per_url[u]), max(x["logged_at"] for x in per_url[u]))
                   for i, u in enumerate(ranked)]

    missing = {r["line"] for r in table(folder, "missing_lines") if r["line"].startswith("http")}
    good = defaultdict(list)
    for r in table(folder, "fetch_ledger_log"):
        if r["checksum"]:
            good[r["url"]].append(r["saved_at"].astimezone(timezone.utc).replace(tzinfo=None))
    backlog = {}
    for u, rs in per_url.items():
        last = max(x["logged_at"] for x in rs)
        last_type = max(x["type"] for x in rs if x["logged_at"] == last)
        if last_type in ("http_error", "network_error", "unknown") and u not in missing and not any(t >= last for t in good[u]):
            backlog[u] = (len(rs), last, last_type)
    got = {r.url: (r.errors, r.last_error_at, r.last_type) for r in job("retry_backlog")(spark, folder).collect()}
    assert got == backlog

    total = len(recs)
    shares = {u: len(v) / total for u, v in per_url.items()}
    got = {r.url: r.share for r in job("error_heavy_hitters_approx")(spark, folder).collect()}
    assert {u for u, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[u] >= 0.009 and abs(shares[u] - s) <= 0.001 for u, s in got.items())
    types = defaultdict(set)
    for r in recs:
        types[r["type"]].add(r["url"])
    got = {r.type: r.urls for r in job("distinct_failing_urls_approx")(spark, folder).collect()}
    assert set(got) == set(types) and all(abs(got[t] - len(u)) <= 0.05 * len(u) for t, u in types.items())


@pytest.mark.parametrize("scale", SCALES)
def test_state_documents_and_known_missing(spark, scale):
    folder = folder_of(scale)
    ledger, manifest, upload, bad = [], [], [], []
    for d in table(folder, "state_docs"):
        body, kind = d["body"], d["kind"]
        reason, obj = None, None
        if body is None:
            reason = "unreadable"
        else:
            try:
                obj = json.loads(body)
                if not isinstance(obj, dict):
                    reason = "not_object"
                elif kind == "download_state" and not isinstance(obj.get("checksums"), dict):
                    reason = "no_checksums"
            except ValueError:
                reason = "invalid_json"
        if reason:
            bad.append((d["doc_id"], kind, reason, kind == "push_manifest"))
            continue
        if kind == "download_state":
            ledger += [(d["doc_id"], k, v if isinstance(v, str) else None) for k, v in obj["checksums"].items()]
        elif kind in ("push_manifest", "upload_state"):
            for k, v in obj.items():
                s3 = v.get("s3_key") if isinstance(v, dict) and isinstance(v.get("s3_key"), str) else None
                ck = v.get("checksum") if isinstance(v, dict) and isinstance(v.get("checksum"), str) else None
                if kind == "upload_state":
                    root = d["data_root"] + "/"
                    upload.append((d["doc_id"], k[len(root):] if k.startswith(root) else k, s3, ck))
                else:
                    manifest.append((d["doc_id"], k, s3, ck))
    assert sorted(map(tuple, job("state_doc_quarantine")(spark, folder).collect())) == sorted(bad)
    assert sorted(map(tuple, job("fetch_ledger_scan")(spark, folder).collect())) == sorted(ledger)
    assert sorted(map(tuple, job("manifest_scan")(spark, folder).collect())) == sorted(manifest)
    assert sorted(map(tuple, job("publish_ledger_scan")(spark, folder).collect())) == sorted(upload)

    lines = [r["line"] for r in sorted(table(folder, "missing_lines"), key=lambda r: r["line_id"])]
    text = "\n".join(lines).strip()
    expected = sorted({x for x in text.split("\n") if x.startswith("http")}) if text else []
    assert sorted(r.url for r in job("known_missing_scan")(spark, folder).collect()) == expected
