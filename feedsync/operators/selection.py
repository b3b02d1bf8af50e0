"""Choosing landing files to publish: include and exclude globs, keys and the publish plan.

Patterns come from run configs and stay a table.  Each distinct pattern is taken apart once, and files meet only the
patterns whose literal start or end they share ('yellow_tripdata_' rather than '.parquet', where a pattern has both).
A pattern with a single star is two comparisons; the others are anchored regexes.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.content import sha256_hex
from feedsync.functions.globs import trailing_segments_regex, whole_string_regex
from feedsync.functions.keyed import facts_for_keys
from feedsync.functions.naming import basename_col
from feedsync.operators.ledgers import publish_ledger_for_runs
from feedsync.operators.runs import normalize_runs

#: Lengths of the literal starts and ends of patterns that files are looked up by.
LENGTHS = (32, 28, 24, 20, 16, 12, 8, 4)
#: Kinds of patterns: a run has the files that the first includes and the second doesn't exclude.
KINDS = ("include", "exclude")
#: Runs that share one plan, at most: their lists of files are written by one task.
RUNS_A_PLAN = 32


def _filters(runs: DataFrame, *settings: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """One row for all runs with the same patterns of these kinds: ``filter`` (the smallest of their run ids), the patterns
    and ``alike``, the run_id and ``settings`` of each run."""
    given = [F.sort_array(F.array_distinct(F.array_compact(F.col(k)))).alias(k) for k in kinds]
    return normalize_runs(runs).groupBy(*given).agg(
        F.min("run_id").alias("filter"), F.collect_set(F.struct("run_id", *settings)).alias("alike")
    )


def _pattern_parts(pattern: str, by_segment: bool) -> tuple[str, str, str, bool]:
    """Lookup key, literal start and literal end of a pattern's last part, and whether one star between them is all there is.

    The key is what every match has: the most of the literal start of its name (or, where a star crosses '/', of
    its name or path), or else of its literal end, that is one of the lengths LENGTHS.
    """
    last = re.split("/+", pattern.rstrip("/"))[-1] if by_segment else pattern
    start, end = re.split(r"[*?\[\]]", last)[0], re.split(r"[*?\[\]/]", last)[-1]
    whole = start == last
    head = next((start[:n] for n in LENGTHS if len(start) >= n), "")
    tail = next((end[-n:] for n in LENGTHS if len(end) >= n), "")
    key = f"{head}*" if len(head) >= len(tail) and head else f"*{tail}"
    simple = not whole and last == f"{start}*{end}" and (last == pattern or not by_segment)
    return key, start, end, simple


def _patterns_met(files: DataFrame, filters: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """One row per file that a pattern of the first kind matches: rel_path, and for each kind the patterns that match (``include_met``).

    A file has its patterns here, not its runs: a pattern that all runs share is kept once.
    """

    @F.pandas_udf("key string, start string, end string, regex string")
    def translate(patterns: pd.Series, by_segment: pd.Series) -> pd.DataFrame:
        given = list(zip(patterns, by_segment, strict=True))
        parts = [(*_pattern_parts(p, s), (trailing_segments_regex if s else whole_string_regex)(p)) for p, s in given]
        return pd.DataFrame([(key, start, end, None if simple else regex) for key, start, end, simple, regex in parts],
                            columns=["key", "start", "end", "regex"], dtype="string")

    by_kind = [filters.select(F.explode(k).alias("pattern"), F.lit(k).alias("kind")) for k in kinds]
    patterns = reduce(DataFrame.unionByName, by_kind).distinct()
    by_segment = F.col("kind") == "include"
    patterns = patterns.withColumn("t", translate("pattern", by_segment)).select("kind", "pattern", "t.*")

    name, path = basename_col(F.col("rel_path")), F.col("rel_path")
    begins = [F.concat(F.left(subject, F.lit(n)), F.lit("*")) for subject in (name, path) for n in LENGTHS]
    ends = [F.concat(F.lit("*"), F.right("rel_path", F.lit(n))) for n in LENGTHS]
    keyed = files.select("rel_path", F.explode(F.array_distinct(F.array(*begins, *ends, F.lit("*")))).alias("key"))

    def around_star(subject):
        return subject.startswith(F.col("start")) & subject.endswith(F.col("end")) & (F.length(subject) >= F.length("start") + F.length("end"))

    simple = around_star(name) | (~by_segment & around_star(path))
    by_regex = F.rlike(path, F.col("regex")) | (~by_segment & F.rlike(name, F.col("regex")))
    matched = keyed.join(F.broadcast(patterns), "key").filter(F.when(F.col("regex").isNull(), simple).otherwise(by_regex))
    met = matched.groupBy("rel_path").agg(*[F.collect_set(F.when(F.col("kind") == k, F.col("pattern"))).alias(f"{k}_met") for k in kinds])
    return met.filter(F.size(f"{kinds[0]}_met") > 0)


def _for_runs(files: DataFrame, filters: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """``files`` (with the patterns they met) once for each run that has them by the first kind and not by the second, with
    that run's settings.

    There are as many rows as files times runs, so they are made last, file by file, and never shuffled or kept.
    """
    tasks, first = 4 * files.sparkSession.sparkContext.defaultParallelism, kinds[0]
    kept = [c for c in files.columns if c not in [f"{k}_met" for k in kinds]]
    met = files.repartition(tasks, "rel_path").select("*", F.posexplode(f"{first}_met").alias("_place", "_pattern"))
    met = met.withColumn("_earlier", F.slice(f"{first}_met", F.lit(1), F.col("_place")))
    having = filters.select("filter", F.explode(first).alias("_pattern"))
    pairs = met.join(F.broadcast(having), "_pattern").join(F.broadcast(filters), "filter")
    # A filter with several patterns that match has the file by the first of them.
    unwanted = F.arrays_overlap("_earlier", first)
    for other in kinds[1:]:
        unwanted |= F.arrays_overlap(f"{other}_met", other)
    return pairs.filter(~unwanted).select(*kept, F.inline("alike"))


def _glob(runs: DataFrame, landing: DataFrame, kind: str) -> DataFrame:
    filters = _filters(runs, kinds=(kind,))
    return _for_runs(_patterns_met(landing, filters, (kind,)), filters, (kind,)).select("run_id", "rel_path")


def glob_include(runs: DataFrame, landing: DataFrame) -> DataFrame:
    """Files each run's include patterns match at any depth (null means '*.parquet')."""
    return _glob(runs, landing, "include")


def glob_exclude(runs: DataFrame, landing: DataFrame) -> DataFrame:
    """Files a run's exclude patterns (plus '.upload_state.json') remove, by basename or path."""
    return _glob(runs, landing, "exclude")


def file_lengths(landing: DataFrame) -> DataFrame:
    """rel_path, length of a landing table (with body) or a landing listing (with length)."""
    if "length" in landing.columns:
        return landing.select("rel_path", F.col("length").cast("long").alias("length"))
    return landing.select("rel_path", F.length("body").cast("long").alias("length"))


def _included_files(landing: DataFrame, filters: DataFrame) -> DataFrame:
    """Files that some filter includes: rel_path, length and the patterns they met."""
    return file_lengths(landing).join(_patterns_met(landing, filters), "rel_path")


def publish_selection(runs: DataFrame, landing: DataFrame) -> DataFrame:
    """Files each run would publish: included and not excluded, with their length."""
    filters = _filters(runs)
    return _for_runs(_included_files(landing, filters), filters).select("run_id", "rel_path", "length")


def object_key_col(prefix: F.Column, rel_path: F.Column) -> F.Column:
    """prefix + '/' + rel_path, or rel_path alone when the (stripped) prefix is empty."""
    return F.when(prefix == F.lit(""), rel_path).otherwise(F.concat(prefix, F.lit("/"), rel_path))


def object_key(runs: DataFrame, landing: DataFrame) -> DataFrame:
    """The key under which each run would publish each of its files."""
    filters = _filters(runs, "prefix")
    selected = _for_runs(_included_files(landing, filters), filters)
    return selected.select("run_id", "rel_path", object_key_col(F.col("prefix"), F.col("rel_path")).alias("s3_key"))


def decide_publish(files: DataFrame) -> DataFrame:
    """outcome/status from checksum, ledger_checksum, in_ledger and overwrite.

    skipped: overwrite off and the ledger holds the same checksum; overwritten: same
    checksum, overwrite on; changed: other or null checksum; new: no ledger entry.
    """
    same = F.coalesce(F.col("ledger_checksum") == F.col("checksum"), F.lit(False))
    outcome = (
        F.when(~F.col("in_ledger"), F.lit("new"))
        .when(same & ~F.col("overwrite"), F.lit("skipped"))
        .when(same, F.lit("overwritten"))
        .otherwise(F.lit("changed"))
    )
    return files.withColumn("outcome", outcome).withColumn(
        "status", F.when(F.col("outcome") == "skipped", F.lit("skipped")).otherwise(F.lit("uploaded"))
    )


def publish_plan_full(
    runs: DataFrame,
    landing: DataFrame,
    upload_log: DataFrame,
    digests: DataFrame | None = None,
    selection: DataFrame | None = None,
) -> DataFrame:
    """Selected files of every run with checksum, s3_key, ledger state, outcome and status.

    ``digests`` (rel_path, checksum) may be given for a listing without bodies; by
    default the bodies of files that some run includes are hashed in the JVM.  ``selection`` (run_id,
    rel_path, length) may be given when it is already computed.
    """
    settings = ("data_root", "overwrite", "delete_after_upload", "prefix", "bucket")
    filters = _filters(runs, *settings)
    files = selection if selection is not None else _included_files(landing, filters)
    if digests is None:
        digests = facts_for_keys(landing, files, "rel_path", [sha256_hex(F.col("body")).alias("checksum")])
    else:
        digests = digests.select("rel_path", "checksum")
    ledger = publish_ledger_for_runs(upload_log, runs).groupBy("rel_path").agg(
        F.map_from_entries(F.collect_list(F.struct("data_root", "checksum"))).alias("recorded")
    )
    # A file meets its checksum and what each root's ledger has of it once, whatever the number of runs.
    # One that can't be hashed stays, and fails when copied.
    files = files.join(digests, "rel_path", "left").join(ledger, "rel_path", "left")
    if selection is None:
        files = _for_runs(files, filters)
    else:
        files = files.join(normalize_runs(runs).select("run_id", *settings), "run_id")
    files = (
        files.withColumn("in_ledger", F.coalesce(F.map_contains_key("recorded", F.col("data_root")), F.lit(False)))
        .withColumn("ledger_checksum", F.try_element_at("recorded", F.col("data_root")))
        .withColumn("s3_key", object_key_col(F.col("prefix"), F.col("rel_path")))
        .drop("recorded")
    )
    return decide_publish(files)


def publish_plan(runs: DataFrame, landing: DataFrame, upload_log: DataFrame) -> DataFrame:
    return publish_plan_full(runs, landing, upload_log).select("run_id", "rel_path", "checksum", "outcome", "status")


def path_order_key(rel_path: F.Column) -> F.Column:
    """Order by path segments compared one by one, so 'a/x' precedes 'a-b/x'."""
    return F.split(rel_path, "/")


def summarize_publish(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """uploaded / skipped / failed / total per run and the uploaded paths in path order."""
    uploaded = F.col("status") == "uploaded"
    counts = outcomes.groupBy("run_id").agg(
        F.count_if(uploaded).alias("uploaded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count(F.lit(1)).alias("total"),
        F.collect_list(F.when(uploaded, F.col("rel_path"))).alias("_u"),
    )
    zero = F.lit(0).cast("long")
    ordered = F.array_sort(F.transform("_u", lambda path: F.struct(path_order_key(path).alias("k"), path.alias("rel_path"))))
    files = F.transform(ordered, lambda s: s["rel_path"])
    return runs.select("run_id").join(counts, "run_id", "left").select(
        "run_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("uploaded", "skipped", "failed", "total")],
        F.coalesce(files, F.array().cast("array<string>")).alias("uploaded_files"),
    )


def runs_planned_alike(runs: DataFrame) -> DataFrame:
    """One run for every RUNS_A_PLAN runs whose files have the same outcomes, as patterns, root and overwriting are the same.

    ``run_ids`` has the ids of all of them.
    """
    groups = runs.groupBy("include", "exclude", "data_root", "overwrite").agg(F.sort_array(F.collect_list("run_id")).alias("ids"))
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(RUNS_A_PLAN))
    parts = groups.select(F.explode(F.transform(starts, lambda i: F.slice("ids", i, RUNS_A_PLAN))).alias("run_ids"))
    return runs.join(parts.withColumn("run_id", F.col("run_ids")[0]), "run_id")


def for_each_alike(results: DataFrame, alike: DataFrame) -> DataFrame:
    """``results`` (one row per run of ``runs_planned_alike``) for all the runs that it stands for."""
    columns = [c for c in results.columns if c != "run_id"]
    return results.join(F.broadcast(alike.select("run_id", "run_ids")), "run_id").select(F.explode("run_ids").alias("run_id"), *columns)


def publish_summary(runs: DataFrame, landing: DataFrame, upload_log: DataFrame) -> DataFrame:
    alike = runs_planned_alike(runs)
    plan = publish_plan_full(alike, landing, upload_log)
    return for_each_alike(summarize_publish(plan, alike), alike)
