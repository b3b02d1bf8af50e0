"""Which catalog entries are likely not yet published at the origin.

A run catalogues every month up to the current year, so recent and future months are
requested again and again and refused (403 or 404) until the origin publishes them.
This model learns, from past origin answers, the chance that an entry is available
given its data type and its age (months between the entry and the run's start), with
Laplace smoothing and a back-off to the age alone when a (type, age) cell is thin.
Past refusals logged for the URL are reported next to the estimate.  Runs can use
``p_available`` to order fetches and ``defer`` to postpone unlikely ones.

Everything is a Spark aggregation or equi-join; the model table has one row per
(type, age bucket) and is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.operators.catalog import entry_naming
from feedsync.operators.runs import utc_year

# Age buckets in months: future entries, each of the first three months, then ranges.
AGE_EDGES = (0, 1, 2, 3, 4, 7, 13)
# A (type, age) cell with fewer examples falls back to the age-only estimate.
PRIOR_WEIGHT = 5
DEFER_BELOW = 0.5
REFUSALS = ("HTTP 403", "HTTP 404")


def age_bucket(age: Column) -> Column:
    expr = F.when(age < 0, F.lit("future"))
    edges = list(AGE_EDGES)
    for lo, hi in zip(edges, edges[1:]):
        label = f"{lo}" if hi - lo == 1 else f"{lo}-{hi - 1}"
        expr = expr.when(age < hi, F.lit(label))
    return expr.otherwise(F.lit(f"{edges[-1]}+"))


def catalog_ages(runs: DataFrame) -> DataFrame:
    """Every run's catalog entry with its age in months at the run's start."""
    e = entry_naming(runs)
    started = utc_year(F.col("started_at")) * 12 + F.month(F.to_utc_timestamp(F.col("started_at"), F.current_timezone()))
    age = started - (F.col("year") * 12 + F.col("month"))
    return e.select("run_id", "seq", "data_type", "year", "month", "url", age.alias("age_months")).withColumn(
        "age_bucket", age_bucket(F.col("age_months"))
    )


def labelled_examples(runs: DataFrame, origin: DataFrame) -> DataFrame:
    """(data_type, age_bucket, url, available) for catalog entries with a definite answer.

    200 is available; 403 and 404 (or no answer) are not; transient failures and other
    statuses carry no label.
    """
    ages = catalog_ages(runs).select("data_type", "age_bucket", "url").distinct()
    answers = origin.select("url", "http_status")
    ex = ages.join(answers, "url", "left").withColumn("status", F.coalesce(F.col("http_status"), F.lit(404)))
    return ex.filter(F.col("status").isin(200, 403, 404)).select(
        "data_type", "age_bucket", "url", (F.col("status") == 200).alias("available")
    )


def train(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smoothed availability per (data_type, age_bucket), backing off to age_bucket.

    Returns the cell table (data_type, age_bucket, n, p_available) and the age table
    (age_bucket, p_age) used for cells never seen.
    """
    cell = examples.groupBy("data_type", "age_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("available").alias("k")
    )
    by_age = examples.groupBy("age_bucket").agg(F.count(F.lit(1)).alias("n_age"), F.count_if("available").alias("k_age"))
    m = cell.join(by_age, "age_bucket")
    p_age = (F.col("k_age") + 1) / (F.col("n_age") + 2)
    p_cell = (F.col("k") + PRIOR_WEIGHT * p_age) / (F.col("n") + PRIOR_WEIGHT)
    return m.select(
        "data_type", "age_bucket", "n",
        p_cell.alias("p_available"),
    ), by_age.select("age_bucket", p_age.alias("p_age"))


def url_refusals(records: DataFrame) -> DataFrame:
    """Logged refusals (403/404 answers) per url."""
    return records.filter(F.col("detail").isin(*REFUSALS)).groupBy("url").agg(F.count(F.lit(1)).alias("refusals"))


def score(entries: DataFrame, model: tuple[DataFrame, DataFrame], refusals: DataFrame | None = None) -> DataFrame:
    cells, ages = model
    s = entries.join(cells.select("data_type", "age_bucket", "p_available"), ["data_type", "age_bucket"], "left").join(
        ages, "age_bucket", "left"
    )
    p = F.coalesce(F.col("p_available"), F.col("p_age"), F.lit(0.5))
    s = s.withColumn("p_available", p).drop("p_age")
    if refusals is not None:
        s = s.join(refusals, "url", "left").withColumn("refusals", F.coalesce(F.col("refusals"), F.lit(0).cast("long")))
    return s.withColumn("defer", F.col("p_available") < DEFER_BELOW)


def availability_model(runs: DataFrame, origin: DataFrame, records: DataFrame) -> DataFrame:
    """Every run's catalog entry with its estimated chance of being available now."""
    model = train(labelled_examples(runs, origin))
    scored = score(catalog_ages(runs), model, url_refusals(records))
    return scored.select("run_id", "seq", "url", "data_type", "age_months", "age_bucket", "p_available", "refusals", "defer")
