"""run_history_replay against a plain-Python replay of the same runs over the same tables."""

import fnmatch
import hashlib
import os
from datetime import timezone
from pathlib import PurePosixPath

import pyarrow.parquet as pq

from feedsync.plans.jobs import run_history_replay
from tests.conftest import data_dir

BASE = "https://cdn.tripfeeds.example/trip-data/"
DEFAULTS = ["fhv", "fhvhv", "green", "yellow"]
NETWORK = {"ConnectionError", "ReadTimeout", "ConnectTimeout", "Timeout", "ChunkedEncodingError", "SSLError",
           "ProxyError", "TooManyRedirects"}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def catalog(run):
    types = sorted(set(t for t in run["types"] if t is not None)) if run["types"] else sorted(DEFAULTS)
    lo = run["from_year"] or 2009
    hi = run["to_year"] or run["started_at"].astimezone(timezone.utc).year
    entries = [(t, y, m) for t in types for y in range(lo, hi + 1) for m in range(1, 13)]
    n = run["max_entries"]
    if n:
        entries = entries[:1] if n < 0 else entries[:n]
    out = []
    for t, y, m in entries:
        name = f"{t}_tripdata_{y:04d}-{m:02d}.parquet"
        out.append((BASE + name, f"{t}/{name}"))
    return out


def latest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


def test_replay_matches_python(spark):
    folder = data_dir("sf0.01")
    runs = sorted(table(folder, "sync_runs"), key=lambda r: (r["started_at"], r["run_id"]))
    origin = {r["url"]: r for r in table(folder, "origin_files")}
    tree = {r["rel_path"]: r["body"] for r in table(folder, "landing_files")}
    led_rows = latest(table(folder, "fetch_ledger_log"), lambda r: r["url"],
                      lambda r: (r["saved_at"], r["checksum"] is not None, r["checksum"] or ""))
    ledger = {u: r["checksum"] for u, r in led_rows.items()}
    km = {r["line"] for r in table(folder, "missing_lines") if r["line"].startswith("http")}
    root = "/srv/landing/"
    up = [dict(r, rel=r["local_path"][len(root):]) for r in table(folder, "upload_ledger_log") if r["local_path"].startswith(root)]
    pub = {p: r["checksum"] for p, r in latest(up, lambda r: r["rel"], lambda r: (r["recorded_at"], r["checksum"])).items()}

    all_entries = {}
    for run in runs:
        entries = catalog(run)
        all_entries.update(dict(entries))
        if run["mode"] == "full":
            ledger = {}
        plan = []
        for url, rel in entries:
            in_ledger = url in ledger
            if url in km:
                decision = "known_missing"
            elif in_ledger and rel in tree:
                decision = "already_landed"
            elif rel in pub:
                decision = "already_published"
            else:
                decision = "fetch"
            plan.append((url, rel, decision, url not in km and in_ledger and rel not in tree))
        for url, rel, decision, stale in plan:
            if stale:
                ledger[url] = ""
            if decision != "fetch":
                continue
            tree.pop(rel + ".download.tmp", None)
            answer = origin.get(url)
            status = 404 if answer is None else answer["http_status"]
            if status == 200:
                body = answer["body"]
                if rel in tree and tree[rel] != body:
                    tree[rel + ".old"] = tree[rel]
                tree[rel] = body
                ledger[url] = hashlib.sha256(body).hexdigest()
            elif status == 404:
                km.add(url)
        include = ["*.parquet"] if run["include"] is None else run["include"]
        exclude = (run["exclude"] or []) + [".upload_state.json"]
        for path in sorted(tree):
            if not any(PurePosixPath(path).full_match("**/" + p) for p in include):
                continue
            name = path.rsplit("/", 1)[-1]
            if any(fnmatch.fnmatchcase(name, p) or fnmatch.fnmatchcase(path, p) for p in exclude):
                continue
            digest = hashlib.sha256(tree[path]).hexdigest()
            if not run["overwrite"] and pub.get(path) == digest:
                continue
            pub[path] = digest
            del tree[path]

    expected = {url: (ledger.get(url), url in km, rel in tree, rel in pub) for url, rel in all_entries.items()}
    got = {r.url: (r.ledger_checksum, r.known_missing, r.landed, r.published) for r in run_history_replay(spark, folder).collect()}
    assert got == expected
