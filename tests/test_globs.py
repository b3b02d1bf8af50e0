"""Glob translation checked against Python's own matchers, evaluated by Spark's rlike."""

import fnmatch
from pathlib import PurePosixPath

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsync.functions.globs import trailing_segments_regex, whole_string_regex

ALPHABET = "ab.-_/ %é"
PATTERN_ALPHABET = ALPHABET + "*?"

PATHS = [
    "a/x", "a-b/x", ".parquet", "_u.parquet", ".h.parquet", "yellow/y.parquet", "yellow/y.PARQUET",
    "green/green_tripdata_2024-01.parquet", "x/.hidden/z.parquet", "_t/a.parquet", "dir/sub/deep.parquet",
    "a b/c%d.parquet", "résumé/ñ.parquet", "z.parquet.old", "y.download.tmp", "archive/yellow/y.parquet",
]
INCLUDE = ["*.parquet", "yellow*.parquet", "**/*.parquet", "*", "archive/*/*.parquet", "?.parquet", "[xy]*.parquet",
           "[!g]*/*.parquet", "[z-a]*.parquet", "[!z-a].parquet", "[^y].parquet", "[a-", "sub/*.parquet", "*.PARQUET", ".*"]
EXCLUDE = ["*.old", "*.tmp", "fhv*", "*/archive/*", "archive/*", "green*.parquet", "*", "?.parquet", "[a-c]*", "[z-a]*", "a[!x]x", "[^a]/x", "[x-]*",
           "*parquet*", ".upload_state.json", "a/?"]


def _rlike(spark, pairs, to_regex):
    df = spark.createDataFrame([(p, s, to_regex(p)) for p, s in pairs], "p string, s string, rx string")
    rows = df.select("p", "s", F.expr("s rlike rx").alias("m")).collect()
    return {(r.p, r.s): r.m for r in rows}


def test_exclude_dialect_matches_fnmatch(spark):
    pairs = [(p, s) for p in EXCLUDE for s in PATHS]
    got = _rlike(spark, pairs, whole_string_regex)
    for p, s in pairs:
        assert got[(p, s)] == fnmatch.fnmatchcase(s, p), (p, s)


def test_include_dialect_matches_path_glob(spark):
    pairs = [(p, s) for p in INCLUDE for s in PATHS]
    got = _rlike(spark, pairs, trailing_segments_regex)
    for p, s in pairs:
        expected = PurePosixPath(s).full_match("**/" + p)
        assert got[(p, s)] == expected, (p, s)


@settings(max_examples=25, deadline=None)
@given(
    patterns=st.lists(st.text(PATTERN_ALPHABET, min_size=1, max_size=6), min_size=1, max_size=4),
    paths=st.lists(st.text(ALPHABET, min_size=1, max_size=10), min_size=1, max_size=6),
)
def test_random_patterns_agree(spark, patterns, paths):
    pairs = [(p, s) for p in patterns for s in paths]
    got = _rlike(spark, pairs, whole_string_regex)
    for p, s in pairs:
        assert got[(p, s)] == fnmatch.fnmatchcase(s, p), (p, s)
    # Paths are relative file paths; pathlib folds '.' and '..' pattern segments away.
    def plain(x):
        return not x.startswith("/") and not x.endswith("/") and all(seg not in ("", ".", "..") for seg in x.split("/"))

    seg_pairs = [(p, s) for p, s in pairs if plain(p) and plain(s)]
    got = _rlike(spark, seg_pairs, trailing_segments_regex)
    for p, s in seg_pairs:
        assert got[(p, s)] == PurePosixPath(s).full_match("**/" + p), (p, s)


def test_a_class_stays_within_a_path_segment(spark):
    pairs = [("yellow[!x]y.parquet", "yellow/y.parquet"), ("yellow[!x]y.parquet", "a/yellow-y.parquet")]
    assert [*_rlike(spark, pairs, trailing_segments_regex).values()] == [False, True]


def test_thousands_of_patterns_select_files(spark):
    from feedsync.operators.selection import publish_selection

    patterns = [f"*_{i}.parquet" for i in range(6000)] + ["b*", "[z-a]*"]
    columns = "run_id long, started_at timestamp, data_root string, types array<string>, from_year int, to_year int, max_entries int, " \
        "mode string, include array<string>, exclude array<string>, overwrite boolean, delete_after_upload boolean, bucket string, prefix string"
    run = (1, None, "/r", None, None, None, None, None, patterns, ["*_7.parquet"], False, False, "b", None)
    files = [("a/x_5.parquet", 1), ("a/x_7.parquet", 1), ("a/x_6001.parquet", 1), ("b.csv", 1), ("short", 1)]
    got = publish_selection(spark.createDataFrame([run], columns), spark.createDataFrame(files, "rel_path string, length long"))
    assert sorted(r.rel_path for r in got.collect()) == ["a/x_5.parquet", "b.csv"]


def test_selection_by_lookup_finds_every_match(spark):
    from feedsync.operators.selection import glob_exclude, glob_include

    include = [*INCLUDE, "green_tripdata_2024-01.parquet", "green_tripdata*", "green*01.parquet", "deep.parq*", "**", "y.p*et"]
    exclude = [*EXCLUDE, "archive/yellow/y.parquet", "archive/yellow/*.parquet", "green/green_tripdata_2024-0*", "résumé*", "y.parquet*"]
    runs = [(n, [i], [e]) for n, (i, e) in enumerate(zip((include * 2)[:40], (exclude * 2)[:40], strict=True))]
    columns = "run_id long, include array<string>, exclude array<string>"
    other = {"started_at": "timestamp", "data_root": "string", "types": "array<string>", "from_year": "int", "to_year": "int", "max_entries": "int",
             "mode": "string", "overwrite": "boolean", "delete_after_upload": "boolean", "bucket": "string", "prefix": "string"}
    table = spark.createDataFrame(runs, columns).withColumns({name: F.lit(None).cast(kind) for name, kind in other.items()})
    files = spark.createDataFrame([(p,) for p in PATHS], "rel_path string")
    found = {(r.run_id, r.rel_path) for r in glob_include(table, files).collect()}
    assert found == {(n, s) for n, (i,), _ in runs for s in PATHS if PurePosixPath(s).full_match("**/" + i)}
    found = {(r.run_id, r.rel_path) for r in glob_exclude(table, files).collect()}
    match = lambda s, e: fnmatch.fnmatchcase(s, e) or fnmatch.fnmatchcase(s.rsplit("/", 1)[-1], e) or s.rsplit("/", 1)[-1] == ".upload_state.json"
    assert found == {(n, s) for n, _, (e,) in runs for s in PATHS if match(s, e)}


def test_patterns_with_one_ending_have_keys_of_their_own():
    from feedsync.operators.selection import _pattern_parts

    assert len({_pattern_parts(f"feed_{i:04}_*.parquet", True)[0] for i in range(6000)}) > 500
