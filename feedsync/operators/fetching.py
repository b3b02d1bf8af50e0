"""What happens to each fetch: origin answers, error classes and content changes.

An origin answer is (url, http_status, failure, length, checksum): a URL with no answer
is a 404.  Bodies are hashed once per distinct URL, right after the scan, so only
64-character digests travel through shuffles; the file on disk is hashed only when a
fetch lands on its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.functions.content import sha256_hex
from feedsync.functions.keyed import facts_for_keys
from feedsync.operators.catalog import entry_naming
from feedsync.operators.fetch_planning import fetch_plan_full

# Request failures logged as network errors (by exception class name).
NETWORK_FAILURES = (
    "ConnectionError",
    "ReadTimeout",
    "ConnectTimeout",
    "Timeout",
    "ChunkedEncodingError",
    "SSLError",
    "ProxyError",
    "TooManyRedirects",
)

OUTCOME_COLUMNS = ["run_id", "seq", "url", "decision", "stale", "outcome", "status", "checksum", "detail"]


def error_type_col(status: Column, failure: Column) -> Column:
    return (
        F.when(status == 404, F.lit("missing_file"))
        .when(status.isNotNull() & (status != 200), F.lit("http_error"))
        .when(status.isNull() & failure.isin(*NETWORK_FAILURES), F.lit("network_error"))
        .when(status.isNull(), F.lit("unknown"))
    )


def error_detail_col(status: Column, failure: Column) -> Column:
    return (
        F.when(status == 404, F.lit("HTTP 404"))
        .when(status.isNotNull() & (status != 200), F.concat(F.lit("HTTP "), status.cast("string")))
        .when(status.isNull() & failure.isin(*NETWORK_FAILURES), failure)
        .when(status.isNull(), F.concat(F.lit("Unexpected error: "), failure))
    )


def unanswered(wanted: DataFrame, origin: DataFrame) -> DataFrame:
    """The answer 404 for each url of ``wanted`` that the origin has no row for."""
    return wanted.join(origin.select("url"), "url", "left_anti").select(
        "url",
        F.lit(404).alias("http_status"),
        F.lit(None).cast("string").alias("failure"),
        F.lit(None).cast("long").alias("length"),
        F.lit(None).cast("string").alias("checksum"),
    )


def origin_answers(urls: DataFrame, origin: DataFrame) -> DataFrame:
    """The origin's answer for each distinct url of ``urls``.

    Returns url, http_status (404 when the origin has no row, null when the request
    failed), failure, length and checksum (both only for 200).
    A 200 without a body served zero bytes.
    """
    wanted = urls.select("url").distinct()
    served = F.coalesce("body", F.lit(b""))
    cols = [
        F.col("http_status"),
        F.col("failure"),
        F.when(F.col("http_status") == 200, F.length(served).cast("long")).alias("length"),
        F.when(F.col("http_status") == 200, sha256_hex(served)).alias("checksum"),
    ]
    return facts_for_keys(origin, wanted, "url", cols).unionByName(unanswered(wanted, origin))


def landing_digests(landing: DataFrame, paths: DataFrame) -> DataFrame:
    """Digest and length of the landing files at ``paths.rel_path`` (only those are read)."""
    return facts_for_keys(
        landing, paths, "rel_path",
        [sha256_hex(F.col("body")).alias("disk_checksum"), F.length("body").cast("long").alias("disk_length")],
    )


def change_col(answer_checksum: Column, disk_checksum: Column) -> Column:
    return (
        F.when(disk_checksum.isNull(), F.lit("new"))
        .when(disk_checksum != answer_checksum, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )


def fetch_files(runs, missing_lines, fetch_log, landing, upload_log, origin) -> DataFrame:
    """Answer of every URL any run plans to fetch, each URL once."""
    plan = fetch_plan_full(runs, missing_lines, fetch_log, landing, upload_log)
    return origin_answers(plan.filter(F.col("decision") == "fetch"), origin).select(
        "url", F.col("http_status").cast("int"), "failure", "length", "checksum"
    )


def error_classify(runs: DataFrame, origin: DataFrame) -> DataFrame:
    """Error type and detail of every failed origin answer, and of catalog URLs it lacks."""
    failed = origin.filter(F.col("http_status").isNull() | (F.col("http_status") != 200)).select(
        "url", "http_status", "failure"
    )
    catalog_urls = entry_naming(runs).select("url").distinct()
    absent = catalog_urls.join(origin.select("url"), "url", "left_anti").select(
        "url", F.lit(404).alias("http_status"), F.lit(None).cast("string").alias("failure")
    )
    rows = failed.unionByName(absent)
    etype = error_type_col(F.col("http_status"), F.col("failure"))
    return rows.select(
        "url",
        etype.alias("error_type"),
        error_detail_col(F.col("http_status"), F.col("failure")).alias("detail"),
        (etype == F.lit("missing_file")).alias("known_missing"),
    )


def content_change(runs, missing_lines, fetch_log, landing, upload_log, origin) -> DataFrame:
    """Fetched 200 answers compared with the file on disk: new, changed or unchanged."""
    from feedsync.session import shared_dir

    shared_dir(runs.sparkSession)
    plan = fetch_plan_full(runs, missing_lines, fetch_log, landing, upload_log)
    fetched = plan.filter(F.col("decision") == "fetch").select("url", "rel_path").distinct().checkpoint(eager=True)
    ok = origin_answers(fetched, origin).filter(F.col("http_status") == 200).select("url", "checksum")
    staged = fetched.join(ok, "url")
    disk = landing_digests(landing, staged)
    return staged.join(disk, "rel_path", "left").select(
        "url", "rel_path", "checksum", change_col(F.col("checksum"), F.col("disk_checksum")).alias("outcome")
    )


def outcomes_from_plan(plan: DataFrame, answers: DataFrame, disk: DataFrame) -> DataFrame:
    """Outcome, status, checksum and detail of each planned entry.

    ``answers`` holds the origin's answer per fetched url (url, http_status, failure,
    length, checksum); ``disk`` the digest of the file already at each fetched rel_path
    (rel_path, disk_checksum).  Skipped decisions give outcome = decision and status
    'skipped'; fetched entries become an error class ('failed'), or new/changed
    ('downloaded') or unchanged ('skipped') against the file on disk.
    """
    answers = answers.select("url", "http_status", "failure", "length", "checksum")
    joined = plan.join(answers, "url", "left").join(disk.select("rel_path", "disk_checksum"), "rel_path", "left")
    is_fetch = F.col("decision") == "fetch"
    ok = is_fetch & (F.col("http_status") == 200)
    outcome = (
        F.when(~is_fetch, F.col("decision"))
        .when(ok, change_col(F.col("checksum"), F.col("disk_checksum")))
        .otherwise(error_type_col(F.col("http_status"), F.col("failure")))
    )
    status = (
        F.when(~is_fetch, F.lit("skipped"))
        .when(F.col("outcome").isin("new", "changed"), F.lit("downloaded"))
        .when(F.col("outcome") == "unchanged", F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("status", status)
        .withColumn("checksum", F.when(ok, F.col("checksum")))
        .withColumn("length", F.when(ok, F.col("length")))
        .withColumn(
            "detail",
            F.when(F.col("status") == "failed", error_detail_col(F.col("http_status"), F.col("failure"))),
        )
    )


def fetch_outcomes_full(runs, missing_lines, fetch_log, landing, upload_log, origin) -> DataFrame:
    """Outcomes with every plan column.  The plan feeds three joins, so it is checkpointed
    to the shared folder once instead of being joined together three times."""
    from feedsync.session import shared_dir

    shared_dir(runs.sparkSession)
    plan = fetch_plan_full(runs, missing_lines, fetch_log, landing, upload_log).checkpoint(eager=True)
    fetch_rows = plan.filter(F.col("decision") == "fetch")
    return outcomes_from_plan(plan, origin_answers(fetch_rows, origin), landing_digests(landing, fetch_rows))


def fetch_outcomes(runs, missing_lines, fetch_log, landing, upload_log, origin) -> DataFrame:
    """Every run's outcome per catalog entry, each run alone against the given state."""
    return fetch_outcomes_full(runs, missing_lines, fetch_log, landing, upload_log, origin).select(*OUTCOME_COLUMNS)


def summarize_fetch(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """downloaded / skipped / failed / total per run; zeros (not nulls) for empty catalogs."""
    counts = outcomes.groupBy("run_id").agg(
        F.count_if(F.col("status") == "downloaded").alias("downloaded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )
    zero = F.lit(0).cast("long")
    return runs.select("run_id").join(counts, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("downloaded", "skipped", "failed", "total")]
    )


def fetch_summary(runs, missing_lines, fetch_log, landing, upload_log, origin) -> DataFrame:
    outcomes = fetch_outcomes_full(runs, missing_lines, fetch_log, landing, upload_log, origin)
    return summarize_fetch(outcomes, runs)
