"""Failure episodes: how long a URL kept failing until a fetch succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_success(errors: DataFrame, successes: DataFrame) -> DataFrame:
    """``errors`` (url, logged_at, errors) with ``recovered_at``: the url's first success at or after each error.

    An as-of join in two steps, so that a URL with most of all errors is spread over tasks.  Within each URL and day, errors and
    successes are put in order and each error sees the next success.  An error without one that day takes the first
    success of the URL's next day that has one, from a table with a row for each URL and day.
    """
    day = F.floor(F.unix_micros("at") / 86_400_000_000)
    kinds = "url", F.col("logged_at").alias("at"), "errors", F.lit(None).cast("timestamp").alias("success")
    moments = errors.select(*kinds).unionByName(
        successes.select("url", F.col("saved_at").alias("at"), F.lit(None).cast("long").alias("errors"), F.col("saved_at").alias("success"))
    ).withColumn("day", day)
    # At one instant, the success follows the error.
    later = Window.partitionBy("url", "day").orderBy(F.col("at").desc(), F.col("success").desc_nulls_last())
    same_day = moments.withColumn("found", F.max_by("success", -F.unix_micros("success")).over(later)).filter("errors is not null")

    days = moments.groupBy("url", "day").agg(F.min("success").alias("first"))
    after = Window.partitionBy("url").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = days.select("url", "day", F.min("first").over(after).alias("following"))
    return same_day.join(following, ["url", "day"], "left").select(
        "url", F.col("at").alias("logged_at"), "errors", F.coalesce("found", "following").alias("recovered_at")
    )


def failure_episodes(records: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The errors of each URL that the same success ended, or that none has ended yet, as one row.

    Repeated records count each; ledger rows without a checksum (stale markers) aren't successes.
    """
    errors = records.groupBy("url", "logged_at").agg(F.count("*").alias("errors"))
    successes = fetch_log.filter("checksum <> ''").select("url", "saved_at").distinct()
    return next_success(errors, successes).groupBy("url", "recovered_at").agg(
        F.min("logged_at").alias("first_error_at"), F.max("logged_at").alias("last_error_at"), F.sum("errors").alias("errors")
    ).select("url", "first_error_at", "last_error_at", "errors", "recovered_at")
