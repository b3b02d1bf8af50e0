"""Rows of one run and one file are as many as runs times files: they are made in the last step, not shuffled."""

import fnmatch
import re
from pathlib import PurePosixPath

import pytest

from feedsync import jobs
from feedsync.operators import selection
from tests.conftest import data_dir
from tests.fixtures import SCHEMAS, run


def _shuffled_by_run(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\([^()]*\brun_id#[^()]*\brel_path#[^()]*\)", plan)


@pytest.mark.parametrize("query", [jobs.object_key, jobs.publish_selection, jobs.publish_plan, jobs.glob_include, jobs.glob_exclude], ids=lambda q: q.__name__)
def test_rows_of_run_and_file_are_not_shuffled(spark, query):
    assert not _shuffled_by_run(query(spark, data_dir("sf0.01")))


def _rows_and_shuffled_bytes(df) -> tuple[int, int]:
    """Runs the query: its number of rows, and the bytes that went into its shuffles."""
    execution = df._jdf.queryExecution()
    rows, steps, written = execution.toRdd().count(), [execution.executedPlan().executedPlan()], 0
    while steps:
        step = steps.pop()
        if step.nodeName() == "Exchange":
            written += step.metrics().apply("dataSize").value()
        inner = [step.plan()] if step.nodeName().endswith("QueryStage") else []
        steps += inner + [step.children().apply(i) for i in range(step.children().size())]
    return rows, written


@pytest.mark.parametrize("query", [selection.publish_selection, selection.glob_include], ids=lambda q: q.__name__)
def test_a_file_is_not_shuffled_with_its_runs_when_each_has_patterns_of_its_own(spark, query):
    runs = spark.createDataFrame([run(i, exclude=[f"feed_{i}_*"]) for i in range(400)], SCHEMAS["sync_runs"])
    files = spark.createDataFrame([(f"a/{i}.parquet", i) for i in range(1000)], "rel_path string, length long")
    rows, written = _rows_and_shuffled_bytes(query(runs, files))
    assert rows == 400_000
    assert 0 < written < 4 * rows  # a run id alone has 8 bytes


def test_runs_with_several_patterns_have_each_file_once(spark):
    patterns = [(["*.parquet", "a*", "*"], ["b*"]), (["a/*", "*.parquet"], ["*1*", "*.old", "x"]), (["*", "**/*"], None), ([], ["*"]), (None, ["a/*", "a*"])]
    paths = [f"{d}/{n}" for d in "abx" for n in ("a1.parquet", "a2.parquet", "b2.parquet", "b.parquet.old", "x", ".upload_state.json")]
    runs = spark.createDataFrame([run(n, include=i, exclude=e) for n, (i, e) in enumerate(patterns * 2)], SCHEMAS["sync_runs"])
    files = spark.createDataFrame([(p, 1) for p in paths], "rel_path string, length long")

    def included(path, given):
        return any(PurePosixPath(path).full_match(f"**/{p}") for p in (["*.parquet"] if given is None else given))

    def excluded(path, given):
        return any(fnmatch.fnmatchcase(s, p) for s in (path, path.rsplit("/", 1)[-1]) for p in [*(given or []), ".upload_state.json"])

    pairs = [(n, p, included(p, i), excluded(p, e)) for n, (i, e) in enumerate(patterns * 2) for p in paths]
    for query, expected in (
        (selection.glob_include, [(n, p) for n, p, i, _ in pairs if i]),
        (selection.glob_exclude, [(n, p) for n, p, _, e in pairs if e]),
        (selection.publish_selection, [(n, p) for n, p, i, e in pairs if i and not e]),
    ):
        assert sorted((r.run_id, r.rel_path) for r in query(runs, files).collect()) == sorted(expected), query.__name__
