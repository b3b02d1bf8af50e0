"""Each function works first thing in a session whose workers don't find the package in their working folder."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import os, sys
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession
from feedsync.llm import chat_format, decontamination, jaccard_join, masked_lm, packing, quality_rules, resampling, token_counts
tokenizer = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
calls = [
    lambda docs: jaccard_join.drop_near_duplicates(docs),
    lambda docs: decontamination.drop_contaminated(docs, docs.selectExpr("doc_id item_id", "text")),
    lambda docs: packing.pack(docs, tokenizer),
    lambda docs: masked_lm.pseudo_likelihood(docs),
    lambda docs: quality_rules.judged(docs, ["doc_id", "lang"]),
    lambda docs: resampling.resample(docs, docs),
    lambda docs: chat_format.chat_digests(docs.selectExpr("doc_id conv_id", "0L turn", "'user' role", "text")),
]
for call in calls:
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "1").getOrCreate()
    call(spark.createDataFrame([(1, "en", "some words of text"), (2, "en", "others")], "doc_id long, lang string, text string")).count()
    spark.stop()
    print("done")
"""


def test_first_calls_of_sessions(tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600)
    assert done.stdout.count("done") == 7, done.stderr[-3000:]
