"""The known-missing set: URLs that answered 404, kept as a text file of URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default.
_PY_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def known_missing_set(lines: DataFrame) -> DataFrame:
    """Distinct lines that start with 'http' (case-sensitive, untrimmed)."""
    return lines.filter(F.col("line").startswith("http")).select(F.col("line").alias("url")).distinct()


def known_missing_scan(lines: DataFrame) -> DataFrame:
    """Load the set from the raw lines of the file, in line_id order.

    The whole file is stripped of white space first, which only touches the first and
    last lines that carry text; other lines are taken verbatim (a trailing '\\r' stays).
    """
    has_text = F.regexp_replace(F.col("line"), _PY_SPACE, "") != F.lit("")
    bounds = lines.filter(has_text).agg(F.min("line_id"), F.max("line_id")).first()
    if bounds is None or bounds[0] is None:
        return lines.limit(0).select(F.col("line").alias("url"))
    joined = lines.withColumn("first_id", F.lit(bounds[0])).withColumn("last_id", F.lit(bounds[1]))
    line = F.col("line")
    line = F.when(F.col("line_id") == F.col("first_id"), F.regexp_replace(line, f"^{_PY_SPACE}+", "")).otherwise(line)
    line = F.when(F.col("line_id") == F.col("last_id"), F.regexp_replace(line, f"{_PY_SPACE}+$", "")).otherwise(line)
    stripped = joined.select(line.alias("line"), "line_id", "first_id", "last_id").filter(
        (F.col("line_id") >= F.col("first_id")) & (F.col("line_id") <= F.col("last_id"))
    )
    return known_missing_set(stripped)


def known_missing_add(current: DataFrame, not_found_urls: DataFrame) -> DataFrame:
    """Union of the set with the URLs that answered 404; idempotent."""
    return current.select("url").union(not_found_urls.select("url")).distinct()


def known_missing_forget(current: DataFrame, origin: DataFrame) -> DataFrame:
    """Drop URLs the origin now serves with status 200 (exact url match)."""
    served = origin.filter(F.col("http_status") == 200).select("url")
    return current.join(served, "url", "left_anti")

