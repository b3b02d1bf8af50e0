"""Every query that has SQL beside its code returns exactly what DuckDB computes."""

import os

import pytest

from tests.conftest import data_dir
from tests.helpers import diff, duckdb_rows, normalized, spark_rows, sql_files
from tests.registry import job

SCALES = ["sf0.001", "sf0.01", "odd"]


def _cases():
    for name in sql_files():
        for scale in SCALES:
            yield pytest.param(name, scale, id=f"{name}-{scale}")


@pytest.mark.parametrize("name,scale", list(_cases()))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    cols, expected = duckdb_rows(folder, sql_files()[name].read_text())
    got = spark_rows(job(name)(spark, folder), cols)
    expected = normalized(expected)
    assert got == expected, diff(expected, got)
