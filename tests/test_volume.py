"""transfer_volume adds up exactly what the outcome and publish plans say each run moves."""

from collections import defaultdict

from feedsync import jobs
from feedsync.operators.fetching import fetch_outcomes_full
from feedsync.operators.selection import publish_plan_full
from feedsync.sources.tables import SyncTables
from tests.conftest import data_dir


def test_volume_is_the_sum_of_the_plans(spark):
    folder = data_dir("sf0.01")
    t = SyncTables(spark, folder)
    exp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in t.runs.collect():
        exp[r.run_id]
    for r in fetch_outcomes_full(t.runs, t.missing_lines, t.fetch_log, t.landing, t.upload_log, t.origin).collect():
        if r.decision == "fetch":
            exp[r.run_id][0] += 1
            exp[r.run_id][1] += r.length or 0
        if r.outcome in ("new", "changed"):
            exp[r.run_id][2] += r.length
    for r in publish_plan_full(t.runs, t.landing, t.upload_log).collect():
        if r.status == "uploaded":
            exp[r.run_id][3] += 1
            exp[r.run_id][4] += r.length
    got = {r.run_id: [r.fetch_requests, r.fetch_bytes, r.landed_bytes, r.publish_files, r.publish_bytes]
           for r in jobs.transfer_volume(spark, folder).collect()}
    assert got == dict(exp)
