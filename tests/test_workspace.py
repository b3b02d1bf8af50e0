"""A workspace changes files only under a root it created itself."""

import pytest

from feedsync.plans.workspace import NotAWorkspace, Workspace
from feedsync.sources.objectstore import decode_key, encode_key


def test_foreign_roots_are_refused(spark, tmp_path):
    foreign = tmp_path / "someone-elses"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("made up for the test")
    with pytest.raises(NotAWorkspace):
        Workspace(spark, str(foreign))
    with pytest.raises(NotAWorkspace):
        Workspace.create(spark, str(foreign))
    ws = Workspace.create(spark, str(tmp_path / "fresh"))
    assert Workspace(spark, ws.root).root == ws.root
    assert (foreign / "keep.txt").read_text() == "made up for the test"


@pytest.mark.parametrize("key", ["data/x", "data//x", "data/", "/lead", "a b/%/é", "data///"])
def test_object_keys_round_trip(key):
    assert decode_key(encode_key(key)) == key
    assert "//" not in encode_key(key)


def test_compaction_keeps_the_current_view(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    ws = Workspace.create(spark, str(tmp_path / "ws"))
    schema = "url string, checksum string, saved_at timestamp"
    ws.append_fetch_log(spark.createDataFrame([("u1", "a", t0), ("u1", "b", t0 + timedelta(1)), ("u2", None, t0)], schema), "w1")
    ws.append_fetch_log(spark.createDataFrame([("u2", "", t0 + timedelta(2)), ("u3", "c", t0)], schema), "w2")
    before = sorted(map(tuple, ws.fetch_ledger().collect()))
    compact = ws.compact_fetch_ledger()
    assert sorted(map(tuple, compact.select("url", "checksum", "saved_at").collect())) == before
    assert sorted(map(tuple, ws.fetch_ledger().collect())) == before
    again = ws.compact_fetch_ledger()
    assert sorted(map(tuple, again.select("url", "checksum", "saved_at").collect())) == before
    ws.append_fetch_log(spark.createDataFrame([("u3", "d", t0 + timedelta(3))], schema), "w3")
    after = {r.url: r.checksum for r in ws.fetch_ledger().collect()}
    assert after == {"u1": "b", "u2": "", "u3": "d"}


def test_known_missing_lines_are_kept_untrimmed(spark, tmp_path):
    from feedsync.plans.workspace import Workspace

    lines = ["http://a/x\r", "http://a/y ", " http://a/z", "http://a/w"]
    ws = Workspace.create(spark, str(tmp_path / "lines"))
    ws.write_known_missing_lines(spark.createDataFrame([(x,) for x in lines], "line string"), "test")
    assert sorted(r.line for r in ws.known_missing_lines().collect()) == sorted(lines)
    assert {r.url for r in ws.known_missing().collect()} == {"http://a/x\r", "http://a/y ", "http://a/w"}
