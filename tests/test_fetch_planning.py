"""The fetch decision table on hand-built odd rows (all made up for the tests)."""

from feedsync.operators.fetch_planning import fetch_plan, ledger_lookup
from tests.fixtures import SCHEMAS, T0, rel, run, url


def frames(spark, runs, missing=(), log=(), landing=(), uploads=()):
    return (
        spark.createDataFrame(list(runs), SCHEMAS["sync_runs"]),
        spark.createDataFrame(list(missing), SCHEMAS["missing_lines"]),
        spark.createDataFrame(list(log), SCHEMAS["fetch_ledger_log"]),
        spark.createDataFrame(list(landing), SCHEMAS["landing_files"]),
        spark.createDataFrame(list(uploads), SCHEMAS["upload_ledger_log"]),
    )


def test_decision_table(spark):
    u = {m: url("yellow", 2024, m) for m in range(1, 13)}
    p = {m: rel("yellow", 2024, m) for m in range(1, 13)}
    missing = [(1, u[1]), (2, " " + u[2]), (3, u[3].upper()), (4, "# " + u[4]), (5, u[5] + "\r")]
    log = [(u[6], None, T0), (u[7], "", T0), (u[8], "abc", T0), (u[1], "x", T0)]
    landing = [(p[6], b"a", T0), (p[7], b"b", T0), (p[9], b"c", T0), (p[1], b"d", T0)]
    uploads = [("/srv/landing/" + p[10], "k", "c", T0), ("/other/" + p[11], "k", "c", T0), ("/srv/landing/" + p[8], "k", "c", T0)]
    runs = [run(run_id=1), run(run_id=2, mode="full"), run(run_id=3, mode="FULL")]
    plan = fetch_plan(*frames(spark, runs, missing, log, landing, uploads))
    got = {(r.run_id, r.url): (r.decision, r.stale) for r in plan.collect()}
    incremental = {
        1: ("known_missing", False),      # exact line
        2: ("fetch", False),              # a leading space is part of the line
        3: ("fetch", False),              # case matters
        5: ("fetch", False),              # a trailing \r is part of the line
        6: ("already_landed", False),     # a null checksum still counts as recorded
        7: ("already_landed", False),     # so does the '' stale marker
        8: ("already_published", True),   # in the ledger, file gone, path published
        9: ("fetch", False),              # on disk but not in the ledger
        10: ("already_published", False),
        11: ("fetch", False),             # published under another root
    }
    for m, expected in incremental.items():
        assert got[(1, u[m])] == expected, m
        assert got[(3, u[m])] == expected, m  # only the exact mode 'full' resets
    assert got[(2, u[6])] == ("fetch", False) and got[(2, u[8])] == ("already_published", False)
    assert got[(2, u[1])] == ("known_missing", False)
    runs_df, _, log_df, _, _ = frames(spark, runs, missing, log)
    look = {(r.run_id, r.url): (r.in_ledger, r.checksum) for r in ledger_lookup(runs_df, log_df).collect()}
    assert look[(1, u[6])] == (True, None) and look[(1, u[7])] == (True, "") and look[(1, u[2])] == (False, None)
