"""Facts about the landing tree: inventory, digests, leftovers, gaps and storage use.

The landing tree is a DataFrame of (rel_path, body[, modified_at]): a table snapshot or
a listing of the landing root (``feedsync.sources.filetree``).  Nothing is filtered:
zero-byte, dot and underscore files are all part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.content import content_type_col, sha256_hex
from feedsync.functions.keyed import facts_for_keys
from feedsync.functions.naming import DEFAULT_BASE_URL, basename_col, parse_data_file_name, top_dir_col
from feedsync.operators.catalog import entry_naming
from feedsync.operators.ledgers import current_fetch_ledger

TEMP_SUFFIX = ".download.tmp"
BACKUP_SUFFIX = ".old"


def file_inventory(landing: DataFrame) -> DataFrame:
    return landing.select(
        "rel_path", basename_col(F.col("rel_path")).alias("filename"), F.length("body").cast("long").alias("length")
    )


def file_checksum(landing: DataFrame) -> DataFrame:
    return landing.select(
        "rel_path", sha256_hex(F.col("body")).alias("checksum"), F.length("body").cast("long").alias("length")
    )


def content_type(landing: DataFrame) -> DataFrame:
    return landing.select("rel_path", content_type_col(F.col("rel_path")).alias("content_type"))


def stale_temp_files(landing: DataFrame) -> DataFrame:
    """Leftover partial downloads ('temp') and backups ('backup'), and whether the main file exists."""
    p = F.col("rel_path")
    kind = F.when(p.endswith(TEMP_SUFFIX), F.lit("temp")).when(p.endswith(BACKUP_SUFFIX), F.lit("backup"))
    primary = F.when(
        kind == "temp", F.expr(f"substring(rel_path, 1, length(rel_path) - {len(TEMP_SUFFIX)})")
    ).otherwise(F.expr(f"substring(rel_path, 1, length(rel_path) - {len(BACKUP_SUFFIX)})"))
    left = landing.select("rel_path", kind.alias("kind"), primary.alias("primary"), F.length("body").cast("long").alias("length"))
    left = left.filter(F.col("kind").isNotNull())
    present = landing.select(F.col("rel_path").alias("primary")).withColumn("primary_exists", F.lit(True))
    return left.join(present, "primary", "left").select(
        "rel_path", "kind", "primary", F.coalesce(F.col("primary_exists"), F.lit(False)).alias("primary_exists"), "length"
    )


def own_dir_data_file(rel_path: F.Column) -> F.Column:
    """struct(data_type, year, month) when rel_path is exactly TYPE/<data file name of TYPE>."""
    parsed = parse_data_file_name(basename_col(rel_path))
    expected = F.concat(parsed["data_type"], F.lit("/"), basename_col(rel_path))
    return F.when(parsed.isNotNull() & (expected == rel_path), parsed)


def storage_by_type(landing: DataFrame) -> DataFrame:
    """Files, bytes and data files per top-level directory ('' for root files)."""
    df = landing.select(
        top_dir_col(F.col("rel_path")).alias("dir"),
        F.length("body").cast("long").alias("len"),
        own_dir_data_file(F.col("rel_path")).alias("df"),
    )
    return df.groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("len").cast("long").alias("bytes"),
        F.count_if(F.col("df").isNotNull()).alias("data_files"),
    )


def duplicate_content(landing: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's, grouped by digest (paths do not matter).

    The digests are checkpointed to the shared folder, so every body is read and hashed
    once although the digests feed both the group counts and the join back to paths.
    The counts are partial-aggregated, and a digest shared by a third of all files (say,
    empty files) is split by AQE's skew handling in the join back.
    """
    from feedsync.session import shared_dir

    shared_dir(landing.sparkSession)
    digests = landing.select("rel_path", sha256_hex(F.col("body")).alias("checksum")).checkpoint(eager=True)
    counts = digests.groupBy("checksum").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    return digests.join(counts, "checksum").select("rel_path", "checksum", "copies")


def month_gaps(landing: DataFrame) -> DataFrame:
    """Months missing strictly between each type's earliest and latest landed month."""
    landed = (
        landing.select(own_dir_data_file(F.col("rel_path")).alias("d"))
        .filter(F.col("d").isNotNull() & F.col("d.month").between(1, 12))
        .select(F.col("d.data_type").alias("data_type"), (F.col("d.year") * 12 + F.col("d.month") - 1).alias("m"))
        .distinct()
    )
    bounds = landed.groupBy("data_type").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    span = bounds.filter(F.col("hi") - F.col("lo") > 1).select(
        "data_type", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("m")
    )
    gaps = span.join(landed, ["data_type", "m"], "left_anti")
    return gaps.select(
        "data_type", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month")
    )


def unmatched_landing_files(landing: DataFrame, runs: DataFrame) -> DataFrame:
    """Landing files no run's catalog names (leftovers, copies and foreign files)."""
    catalog_paths = entry_naming(runs).select("rel_path").distinct()
    files = landing.select("rel_path", F.length("body").cast("long").alias("length"))
    # An anti join would be moved below the lengths, and the bodies with it; an outer join isn't.
    named = files.join(catalog_paths.withColumn("_named", F.lit(True)), "rel_path", "left")
    return named.filter(F.col("_named").isNull()).drop("_named")


def landing_verify(fetch_log: DataFrame, landing: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Whether each landed file recorded in the fetch ledger still has the recorded bytes."""
    prefix = base_url.rstrip("/") + "/"
    cur = current_fetch_ledger(fetch_log).filter(F.col("url").startswith(prefix))
    name = F.expr(f"substring(url, {len(prefix) + 1})")
    parsed = parse_data_file_name(name)
    entries = cur.select(
        "url",
        F.col("checksum").alias("ledger_checksum"),
        F.when(parsed.isNotNull() & ~name.contains("/"), F.concat(parsed["data_type"], F.lit("/"), name)).alias("rel_path"),
    ).filter(F.col("rel_path").isNotNull())
    disk = facts_for_keys(landing, entries, "rel_path", [sha256_hex(F.col("body")).alias("disk_checksum")])
    out = entries.join(disk, "rel_path", "left")
    state = (
        F.when(F.col("disk_checksum").isNull(), F.lit("missing"))
        .when(F.col("disk_checksum") == F.col("ledger_checksum"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select("url", "rel_path", "ledger_checksum", "disk_checksum", state.alias("state"))
