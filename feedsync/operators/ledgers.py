"""Current views of the append-only ledgers.

The fetch ledger maps URL -> checksum; the upload (publish) ledger maps a landing path
to (s3_key, checksum).  Both are kept as append-only logs; the current value of a key is
its latest write.  Every view here is one hash aggregation with map-side partial
aggregation, so a key written very often does not land as one big group in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.content import is_sha256_hex

# Instant used when a ledger view is asked for "as of" without a value.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _ts(value) -> F.Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def current_fetch_ledger(log: DataFrame) -> DataFrame:
    """Per url the write with the latest saved_at; at equal saved_at the greatest
    checksum, null lowest.  A url is present whatever its checksum ('' and null too)."""
    latest = log.groupBy("url").agg(F.max(F.struct("saved_at", "checksum")).alias("w"))
    return latest.select("url", F.col("w.checksum").alias("checksum"), F.col("w.saved_at").alias("saved_at"))


def fetch_ledger_as_of(log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fetch ledger as it stood at ``as_of`` (writes at or before it)."""
    return current_fetch_ledger(log.filter(F.col("saved_at") <= _ts(as_of)))


def fetch_ledger_after_reset(log: DataFrame, reset_at=DEFAULT_AS_OF) -> DataFrame:
    """The fetch ledger after a full-mode reset at ``reset_at`` and the writes that followed."""
    return current_fetch_ledger(log.filter(F.col("saved_at") > _ts(reset_at))).select("url", "checksum")


def ledger_compact(log: DataFrame) -> DataFrame:
    """One current row per url (url, checksum, saved_at); compacting twice changes nothing."""
    return current_fetch_ledger(log)


def revision_history(log: DataFrame) -> DataFrame:
    """Per url: writes, distinct real checksums, first and last saved_at."""
    real = F.when(F.col("checksum") != F.lit(""), F.col("checksum"))
    return log.groupBy("url").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct(real).alias("revisions"),
        F.min("saved_at").alias("first_saved_at"),
        F.max("saved_at").alias("last_saved_at"),
    )


def checksum_audit(log: DataFrame) -> DataFrame:
    """Current fetch-ledger values that are not 64 lowercase hex digits, with the problem."""
    cur = current_fetch_ledger(log)
    problem = (
        F.when(F.col("checksum").isNull(), F.lit("null"))
        .when(F.col("checksum") == F.lit(""), F.lit("stale_marker"))
        .when(~is_sha256_hex(F.col("checksum")), F.lit("malformed"))
    )
    return cur.select("url", "checksum", problem.alias("problem")).filter(F.col("problem").isNotNull())


def root_prefixes(path: F.Column) -> F.Column:
    """Every proper '/'-prefix of a path ('/srv', '/srv/landing', ...), as candidate roots."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))


def upload_rows_under_roots(upload_log: DataFrame, roots: DataFrame) -> DataFrame:
    """Upload-ledger rows whose local_path starts with one of ``roots.data_root`` + '/'.

    Written as an equi-join on the candidate roots of each path, so no row is compared
    with every root.  Returns data_root, rel_path, s3_key, checksum, recorded_at.
    """
    cand = upload_log.select("*", F.explode(root_prefixes(F.col("local_path"))).alias("data_root"))
    joined = cand.join(roots.select("data_root").distinct(), "data_root")
    return joined.select(
        "data_root",
        F.expr("substring(local_path, length(data_root) + 2)").alias("rel_path"),
        "s3_key",
        "checksum",
        "recorded_at",
    )


def current_publish_ledger(rows: DataFrame, keys=("data_root", "rel_path")) -> DataFrame:
    """Per key the latest recorded_at, ties to the greatest checksum, then s3_key."""
    latest = rows.groupBy(*keys).agg(F.max(F.struct("recorded_at", "checksum", "s3_key")).alias("w"))
    return latest.select(
        *keys,
        F.col("w.s3_key").alias("s3_key"),
        F.col("w.checksum").alias("checksum"),
        F.col("w.recorded_at").alias("recorded_at"),
    )


def publish_ledger_for_runs(upload_log: DataFrame, runs: DataFrame) -> DataFrame:
    """The current publish ledger under each run's data_root: data_root, rel_path, s3_key, checksum."""
    return current_publish_ledger(upload_rows_under_roots(upload_log, runs.select("data_root")))


def upload_rows_under(upload_log: DataFrame, root: str) -> DataFrame:
    """Rows under one fixed root, stripped to rel_path."""
    prefix = root + "/"
    return upload_log.filter(F.col("local_path").startswith(prefix)).select(
        F.lit(root).alias("data_root"),
        F.expr(f"substring(local_path, {len(prefix) + 1})").alias("rel_path"),
        "s3_key",
        "checksum",
        "recorded_at",
    )


def publish_ledger_as_of(upload_log: DataFrame, as_of=DEFAULT_AS_OF, root: str = "/srv/landing") -> DataFrame:
    """The upload ledger for one landing root as it stood at ``as_of``."""
    rows = upload_rows_under(upload_log.filter(F.col("recorded_at") <= _ts(as_of)), root)
    return current_publish_ledger(rows, keys=("rel_path",))
