"""What ordinary runs leave behind for ever: partial downloads that no fetch will clear, and damaged answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.landing import TEMP_SUFFIX

#: A Parquet file starts and ends with these bytes, and has at least 12.
PARQUET_MARK, PARQUET_LEAST = b"PAR1", 12


def orphan_landing_cleanup(plan: DataFrame, landing: DataFrame) -> DataFrame:
    """Partial downloads whose target no run of ``plan`` will fetch: rel_path, target, length.

    A planned fetch clears the leftover of its own target, so only these need to be removed by hand.
    """
    target = F.expr(f"substring(rel_path, 1, length(rel_path) - {len(TEMP_SUFFIX)})")
    left = landing.filter(F.col("rel_path").endswith(TEMP_SUFFIX)).select(
        "rel_path", target.alias("target"), F.length("body").cast("long").alias("length")
    )
    # An anti join would be moved below the lengths, and the bodies with it; an outer join isn't.
    fetched = plan.filter("decision = 'fetch'").select(F.col("rel_path").alias("target")).distinct().withColumn("_planned", F.lit(True))
    return left.join(fetched, "target", "left").filter(F.col("_planned").isNull()).select("rel_path", "target", "length")


def damaged_answers(origin: DataFrame) -> DataFrame:
    """Rows of successful answers for Parquet files that were cut short or aren't Parquet, with error_type, expected and received.

    A length that differs from the promised one is a network error, whatever the body holds.
    """
    received = F.coalesce(F.length("body"), F.lit(0)).cast("long")
    marked = (F.substring("body", 1, 4) == F.lit(PARQUET_MARK)) & (F.substring("body", -4, 4) == F.lit(PARQUET_MARK))
    error_type = F.when(F.col("content_length") != received, F.lit("network_error")).when(
        (received < PARQUET_LEAST) | ~marked, F.lit("corrupt_file")
    )
    answers = origin.filter((F.col("http_status") == 200) & F.col("url").endswith(".parquet"))
    found = answers.select("url", error_type.alias("error_type"), F.col("content_length").alias("expected"), received.alias("received"), "body")
    return found.filter(F.col("error_type").isNotNull())
