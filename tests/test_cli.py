"""The command-line runner lists jobs and writes a job's result as Parquet."""

from feedsync.__main__ import available, main
from tests.conftest import data_dir


def test_cli_lists_and_writes(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"fetch_plan", "ingest_run", "error_stream_counts", "transfer_volume"} <= set(listed)
    assert set(listed) == set(available())
    out = str(tmp_path / "catalog")
    assert main(["catalog_limit", data_dir("sf0.01"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["run_id", "seq", "data_type", "year", "month"] and written.count() > 0
