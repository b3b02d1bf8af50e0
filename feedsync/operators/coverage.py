"""Feed coverage: what the catalog asks for versus what the origin, disk and bucket hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.content import sha256_hex
from feedsync.functions.keyed import facts_for_keys
from feedsync.functions.naming import DEFAULT_BASE_URL, parse_data_file_name
from feedsync.operators.landing import own_dir_data_file
from feedsync.operators.catalog import entry_naming
from feedsync.operators.known_missing import known_missing_set
from feedsync.operators.ledgers import upload_rows_under


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).distinct().withColumn(name, F.lit(True))


def feed_coverage(runs, origin, landing, upload_log, missing_lines, root: str = "/srv/landing") -> DataFrame:
    """Per data type and year: catalogued months that are available, landed, published
    and known missing."""
    entries = entry_naming(runs).select("data_type", "year", "month", "url", "rel_path").distinct()
    available = _flag(origin.filter(F.col("http_status") == 200), "url", "_avail")
    landed = _flag(landing, "rel_path", "_landed")
    published = _flag(upload_rows_under(upload_log, root), "rel_path", "_pub")
    missing = _flag(known_missing_set(missing_lines), "url", "_km")
    e = (
        entries.join(available, "url", "left")
        .join(landed, "rel_path", "left")
        .join(published, "rel_path", "left")
        .join(missing, "url", "left")
    )
    return e.groupBy("data_type", "year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("_avail").isNotNull()).alias("available"),
        F.count_if(F.col("_landed").isNotNull()).alias("landed"),
        F.count_if(F.col("_pub").isNotNull()).alias("published"),
        F.count_if(F.col("_km").isNotNull()).alias("known_missing"),
    )


def origin_data_files(origin: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Origin answers for URLs of the form base_url/<data file name>, parsed."""
    prefix = base_url.rstrip("/") + "/"
    name = F.expr(f"substring(url, {len(prefix) + 1})")
    parsed = parse_data_file_name(name)
    return origin.filter(F.col("url").startswith(prefix)).select(
        "*", F.when(~name.contains("/"), parsed).alias("d")
    ).filter(F.col("d").isNotNull() & F.col("d.month").between(1, 12))


def latest_month_per_type(origin: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The latest month each data type has published (status 200) at the origin."""
    files = origin_data_files(origin.filter(F.col("http_status") == 200), base_url)
    latest = files.groupBy(F.col("d.data_type").alias("data_type")).agg(
        F.max(F.struct(F.col("d.year").alias("year"), F.col("d.month").alias("month"), "last_modified")).alias("m")
    )
    return latest.select("data_type", F.col("m.year").alias("year"), F.col("m.month").alias("month"), F.col("m.last_modified").alias("last_modified"))


def origin_revisions(landing: DataFrame, origin: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Landed data files the origin has revised since they were landed.

    A file that is in the fetch ledger and on disk is never fetched again, so a revision
    published later at the origin goes unnoticed.  For every landing file at exactly
    TYPE/<data file name of TYPE> whose URL answers 200 with a last_modified after the
    file's modified_at: rel_path, url, landed_at, revised_at, and whether the origin's
    bytes differ from the landed ones.  Only those files' bodies are hashed.
    """
    prefix = base_url.rstrip("/") + "/"
    files = landing.select(
        "rel_path", F.col("modified_at").alias("landed_at"), own_dir_data_file(F.col("rel_path")).alias("d")
    ).filter(F.col("d").isNotNull())
    files = files.withColumn("url", F.concat(F.lit(prefix), F.regexp_extract("rel_path", r"([^/]*)\z", 1)))
    served = origin.filter(F.col("http_status") == 200).select("url", F.col("last_modified").alias("revised_at"))
    revised = files.join(served, "url").filter(F.col("revised_at") > F.col("landed_at")).select(
        "rel_path", "url", "landed_at", "revised_at"
    )
    origin_digest = facts_for_keys(origin, revised, "url", [sha256_hex(F.col("body")).alias("origin_checksum")])
    landed_digest = facts_for_keys(landing, revised, "rel_path", [sha256_hex(F.col("body")).alias("landed_checksum")])
    return (
        revised.join(origin_digest, "url")
        .join(landed_digest, "rel_path")
        .select("rel_path", "url", "landed_at", "revised_at", (F.col("origin_checksum") != F.col("landed_checksum")).alias("changed"))
    )
