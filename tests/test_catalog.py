"""Catalog generation, limits and naming on hand-built run configs."""

from datetime import datetime, timezone

from feedsync.operators.catalog import catalog_generate, catalog_limit, entry_naming
from feedsync.operators.runs import run_config_check
from tests.fixtures import SCHEMAS, run


def runs_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sync_runs"])


def rows_of(df, run_id):
    return [(r.seq, r.data_type, r.year, r.month) for r in df.filter(f"run_id = {run_id}").orderBy("seq").collect()]


def test_generate_and_limit(spark):
    rows = [
        run(run_id=1, types=["green"], from_year=2024, to_year=2024),
        run(run_id=2, from_year=2024, to_year=2022),
        run(run_id=3, types=["yellow", "fhv"], from_year=2023, to_year=2024, max_entries=5),
        run(run_id=4, types=["yellow"], max_entries=0),
        run(run_id=5, types=["yellow"], max_entries=12),
        run(run_id=6, types=["yellow", "green"], max_entries=-3),
        run(run_id=7, types=["yellow", "yellow", "Yellow", " green "], from_year=2020, to_year=2020),
        run(run_id=8, types=[], from_year=0, to_year=None, started_at=datetime(2010, 12, 31, 23, 30, tzinfo=timezone.utc)),
    ]
    df = runs_df(spark, rows)
    gen = catalog_generate(df)
    assert rows_of(gen, 1) == [(m - 1, "green", 2024, m) for m in range(1, 13)]
    assert rows_of(gen, 2) == []
    assert [r[1:] for r in rows_of(gen, 3)][:3] == [("fhv", 2023, 1), ("fhv", 2023, 2), ("fhv", 2023, 3)]
    assert rows_of(gen, 3)[24] == (24, "yellow", 2023, 1)
    assert sorted({r[1] for r in rows_of(gen, 7)}) == [" green ", "Yellow", "yellow"]
    assert len(rows_of(gen, 7)) == 36
    assert {r[1] for r in rows_of(gen, 8)} == {"fhv", "fhvhv", "green", "yellow"} and len(rows_of(gen, 8)) == 4 * 2 * 12
    lim = catalog_limit(df)
    assert len(rows_of(lim, 3)) == 5 and len(rows_of(lim, 5)) == 12 and len(rows_of(lim, 6)) == 1
    assert len(rows_of(lim, 4)) == len(rows_of(gen, 4)) == 12


def test_naming_is_verbatim(spark):
    df = runs_df(spark, [run(run_id=1, types=[" green ", "Ü"], from_year=2024, to_year=2024, max_entries=13)])
    named = {r.seq: r for r in entry_naming(df).collect()}
    assert named[0].filename == " green _tripdata_2024-01.parquet"
    assert named[0].rel_path == " green / green _tripdata_2024-01.parquet"
    assert named[12].url == "https://cdn.tripfeeds.example/trip-data/Ü_tripdata_2024-01.parquet"
    assert all(r.url.endswith(r.filename) and r.rel_path.endswith(r.filename) for r in named.values())


def test_run_config_check(spark):
    rows = [
        run(run_id=1),
        run(run_id=2, types=["fhv", "fhv", "Yellow"], from_year=2015, to_year=2014, mode="FULL", max_entries=-1, include=[]),
        run(run_id=3, types=[" green"], mode=None),
    ]
    got = {r.run_id: r.problems for r in run_config_check(runs_df(spark, rows)).collect()}
    assert got == {
        2: ["empty_include", "empty_year_range", "negative_max_entries", "repeated_type", "unknown_mode", "untidy_type"],
        3: ["untidy_type"],
    }
