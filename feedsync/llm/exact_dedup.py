"""Exact duplicates: documents whose texts differ in white space only.

Rows are grouped by the MD5 hash of the text without white space and, inside a hash,
by the bytes themselves, so two texts that only share a hash stay apart.  Each task
first folds its own copies into one row: a text that a third of the corpus repeats is
shuffled once per task, not once per copy.

Defined results: a null text is an empty one; a null ``doc_id`` loses every tie; rows that repeat
both ``doc_id`` and text are one document, so ``copies`` marks all of them alike and
``drop_copies`` returns one.  Other columns are ignored and returned as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.text import documents

WHITE_SPACE = " \t\n\x0b\f\r"


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("length"), squeezed(F.col("text")).alias("body")
    ).withColumn("hash", F.unhex(F.md5("body")))


def _row_key(doc_id: Column, length: Column, body: Column) -> Column:
    return F.md5(F.concat_ws("|", F.coalesce(doc_id.cast("string"), F.lit("-")), length.cast("string"), body))


def _groups(docs: DataFrame) -> DataFrame:
    """For each distinct text: its hashes, number of rows, and the row that stays."""
    by_length = (
        _texts(docs)
        .groupBy("hash", "body", "length")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("id"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "n", "length", "id",
                _row_key(F.col("id"), F.col("length"), F.col("body")).alias("row_key"))
    )
    best = F.struct(-F.col("length"), F.col("id").isNull(), "id", "row_key")
    return by_length.groupBy("hash", "text_sha256").agg(F.sum("n").alias("group_size"), F.min(best).alias("best"))


def copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the longest original stays, then the one with the smallest doc_id.
    """
    rows = _texts(docs).select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    groups = _groups(docs).select("hash", "text_sha256", "group_size", F.col("best.id").alias("keep_id"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    name = "_row_key"
    while name in docs.columns:
        name = "_" + name
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn(name, _row_key(F.col("doc_id"), F.char_length(text), squeezed(F.col("text"))))
    stay = _groups(docs).select(F.col("best.row_key").alias(name))
    one = "_" + name
    repeated = Window.partitionBy(name).orderBy(name)
    return (
        keyed.join(stay, name, "left_semi").withColumn(one, F.row_number().over(repeated)).filter(F.col(one) == 1).drop(name, one)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the whole documents table."""
    return copies(documents(spark, folder))
