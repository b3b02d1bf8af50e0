"""Plan shape: planning stays in the JVM and reads only the columns it needs."""

from feedsync import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fetch_plan_is_jvm_only_and_prunes_bodies(spark):
    df = jobs.fetch_plan(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert not any(n in text for n in PYTHON_NODES)
    landing_scans = [line for line in text.splitlines() if "landing_files" in line or "ReadSchema: struct<rel_path:string>" in line]
    assert "body" not in " ".join(landing_scans)


def test_outcomes_hash_only_needed_bodies(spark):
    text = plan_text(jobs.fetch_outcomes(spark, data_dir("sf0.01")))
    assert not any(n in text for n in PYTHON_NODES)
    assert "sha2" in text


def test_bodies_never_meet_an_exchange(spark):
    from pyspark.sql import functions as F

    from feedsync.functions.content import sha256_hex
    from feedsync.functions.keyed import facts_for_keys

    table = spark.createDataFrame([(f"p{i}", bytes([i % 7]) * i) for i in range(50)], "rel_path string, body binary")
    keys = spark.createDataFrame([(f"p{i}",) for i in range(0, 60, 3)], "rel_path string").hint("merge")
    facts = facts_for_keys(table, keys, "rel_path", [sha256_hex(F.col("body")).alias("checksum")])
    assert len(facts.collect()) == 17
    plan = facts._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    below = plan[plan.index("Exchange"):]
    assert "sha2" in below and "sha2" not in plan[: plan.index("Exchange")]
