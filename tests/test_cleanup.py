"""Leftovers that no planned fetch clears."""

from feedsync import jobs
from tests.fixtures import T0, rel, run, url, write_tables


def test_only_leftovers_without_a_planned_fetch_are_listed(spark, tmp_path):
    planned, landed, missing = (rel("yellow", 2024, m) for m in (1, 2, 3))
    temp = ".download.tmp"
    folder = write_tables(
        spark, str(tmp_path / "t"),
        sync_runs=[run(max_entries=3)],
        landing_files=[(planned + temp, b"par", T0), (landed, b"x", T0), (landed + temp, b"", T0), (missing + temp, b"p", T0),
                       ("notes.txt" + temp, b"no", T0), (landed + ".old", b"o", T0), (landed + ".DOWNLOAD.TMP", b"o", T0)],
        fetch_ledger_log=[(url("yellow", 2024, 2), "abc", T0)],
        missing_lines=[(1, url("yellow", 2024, 3))],
    )
    found = {tuple(r) for r in jobs.orphan_landing_cleanup(spark, folder).collect()}
    assert found == {(landed + temp, landed, 0), (missing + temp, missing, 1), ("notes.txt" + temp, "notes.txt", 2)}
