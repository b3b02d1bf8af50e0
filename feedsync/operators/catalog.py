"""The catalog: which monthly files each run asks for, in catalog order.

Entries are generated with ``explode`` from each run's settings, so no shuffle is
needed: ``seq`` is computed arithmetically from the position of the type in the
run's sorted type list, the year offset and the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.naming import DEFAULT_BASE_URL, filename_col, rel_path_col, url_col
from feedsync.operators.runs import normalize_runs

CATALOG_COLUMNS = ["run_id", "seq", "data_type", "year", "month"]
NAMED_COLUMNS = CATALOG_COLUMNS + ["filename", "rel_path", "url"]


def catalog_generate(runs: DataFrame) -> DataFrame:
    """Every (type, year, month) each run asks for, before any limit.

    Types are sorted in code-point order; ``seq`` is the zero-based position within the
    run ordered by type, year, month.  A reversed year range gives no rows.  Extra
    normalized run columns are carried along for later stages.
    """
    n = normalize_runs(runs)
    years = F.greatest(F.col("to_year") - F.col("from_year") + 1, F.lit(0))
    months_total = years * 12
    per_type = n.select(
        "*",
        F.posexplode(F.array_sort(F.col("types"))).alias("type_idx", "data_type"),
    ).withColumn("_months", months_total)
    offsets = F.when(
        F.col("_months") > 0, F.sequence(F.lit(0), F.col("_months") - 1)
    ).otherwise(F.array().cast("array<int>"))
    exploded = per_type.select("*", F.explode(offsets).alias("_k"))
    return exploded.select(
        "run_id",
        (F.col("type_idx").cast("long") * F.col("_months") + F.col("_k")).cast("long").alias("seq"),
        "data_type",
        (F.col("from_year") + F.floor(F.col("_k") / 12)).cast("int").alias("year"),
        (F.col("_k") % 12 + 1).cast("int").alias("month"),
        "started_at",
        "data_root",
        "max_entries",
        "mode",
        "full",
    )


def limit_condition(seq, max_entries):
    """max_entries null or 0 keeps all, negative keeps the first entry, n keeps seq < n."""
    return (
        F.when(max_entries.isNull() | (max_entries == 0), F.lit(True))
        .when(max_entries < 0, seq < 1)
        .otherwise(seq < max_entries)
    )


def catalog_limit(runs: DataFrame) -> DataFrame:
    """Apply each run's max_entries in catalog order, before any skipping."""
    cat = catalog_generate(runs)
    return cat.filter(limit_condition(F.col("seq"), F.col("max_entries")))


def name_entries(catalog: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Add filename, rel_path and url; the data type is used verbatim."""
    fname = filename_col(F.col("data_type"), F.col("year"), F.col("month"))
    return (
        catalog.withColumn("filename", fname)
        .withColumn("rel_path", rel_path_col(F.col("data_type"), F.col("filename")))
        .withColumn("url", url_col(F.col("filename"), base_url))
    )


def entry_naming(runs: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Named, limited catalog entries of every run (all run settings carried along)."""
    return name_entries(catalog_limit(runs), base_url)
