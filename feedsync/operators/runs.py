"""Run configs: effective settings of each sync invocation and config validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.functions.naming import DEFAULT_FROM_YEAR, DEFAULT_TYPES

# Include patterns when a run gives none; files always kept out of publishing.
DEFAULT_INCLUDE = ("*.parquet",)
ALWAYS_EXCLUDED = ".upload_state.json"
DEFAULT_PREFIX = "data"
FULL_MODE = "full"


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(ts, F.current_timezone()))


def effective_types(types: Column) -> Column:
    """The run's types: null or empty means the defaults; exact repeats are removed."""
    defaults = F.array(*[F.lit(t) for t in DEFAULT_TYPES])
    given = F.array_distinct(F.filter(types, lambda t: t.isNotNull()))
    return F.when(types.isNull() | (F.size(types) == 0), defaults).otherwise(given)


def effective_from_year(from_year: Column) -> Column:
    return F.when(from_year.isNull() | (from_year == 0), F.lit(DEFAULT_FROM_YEAR)).otherwise(from_year)


def effective_to_year(to_year: Column, started_at: Column) -> Column:
    return F.when(to_year.isNull() | (to_year == 0), utc_year(started_at)).otherwise(to_year)


def stripped_prefix(prefix: Column) -> Column:
    """The object key prefix: null means 'data'; all trailing '/' are removed."""
    return F.regexp_replace(F.coalesce(prefix, F.lit(DEFAULT_PREFIX)), "/+$", "")


def normalize_runs(runs: DataFrame) -> DataFrame:
    """One row per run with every default applied.

    Adds: ``types`` (distinct, defaults applied), ``from_year``/``to_year`` (effective),
    ``full`` (mode is exactly 'full'), ``include``/``exclude`` (defaults applied;
    '.upload_state.json' always excluded) and ``prefix`` (stripped).
    """
    return runs.select(
        "run_id",
        "started_at",
        "data_root",
        effective_types(F.col("types")).alias("types"),
        effective_from_year(F.col("from_year")).alias("from_year"),
        effective_to_year(F.col("to_year"), F.col("started_at")).alias("to_year"),
        "max_entries",
        "mode",
        F.coalesce(F.col("mode") == F.lit(FULL_MODE), F.lit(False)).alias("full"),
        F.coalesce(F.col("include"), F.array(*[F.lit(p) for p in DEFAULT_INCLUDE])).alias("include"),
        F.array_union(
            F.coalesce(F.col("exclude"), F.array().cast("array<string>")), F.array(F.lit(ALWAYS_EXCLUDED))
        ).alias("exclude"),
        "overwrite",
        "delete_after_upload",
        "bucket",
        stripped_prefix(F.col("prefix")).alias("prefix"),
    )


def run_config_check(runs: DataFrame) -> DataFrame:
    """Problems of every run config, found before any state changes.

    One row per run with at least one problem: run_id, problems (distinct codes,
    ascending).  Codes: empty_year_range, repeated_type, untidy_type, unknown_mode,
    negative_max_entries, empty_include.
    """
    types = F.col("types")
    checks = [
        (
            effective_from_year(F.col("from_year")) > effective_to_year(F.col("to_year"), F.col("started_at")),
            "empty_year_range",
        ),
        (F.coalesce(F.size(types) > F.size(F.array_distinct(types)), F.lit(False)), "repeated_type"),
        (
            F.coalesce(
                F.exists(types, lambda t: (t != F.lower(t)) | (t != F.trim(t)) | t.rlike(r"^\s|\s$")),
                F.lit(False),
            ),
            "untidy_type",
        ),
        (
            F.col("mode").isNotNull() & ~F.col("mode").isin(FULL_MODE, "incremental"),
            "unknown_mode",
        ),
        (F.coalesce(F.col("max_entries") < 0, F.lit(False)), "negative_max_entries"),
        (F.coalesce(F.size(F.col("include")) == 0, F.lit(False)), "empty_include"),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return runs.select("run_id", problems.alias("problems")).filter(F.size("problems") > 0)
