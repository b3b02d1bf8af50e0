"""Names of the feed's monthly files, their landing paths and origin URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data types requested when a run names none.
DEFAULT_TYPES = ("fhv", "fhvhv", "green", "yellow")
# First catalogued year when a run gives none.
DEFAULT_FROM_YEAR = 2009
# Where the origin serves every monthly file (the URL has no type directory).
DEFAULT_BASE_URL = "https://cdn.tripfeeds.example/trip-data"

# A data file name: TYPE + '_tripdata_' + four-digit year + '-' + two-digit month + '.parquet',
# TYPE being everything before the last '_tripdata_'.
DATA_FILE_NAME_REGEX = r"(?s)^(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet\z"


def filename_col(data_type: Column, year: Column, month: Column) -> Column:
    return F.format_string("%s_tripdata_%04d-%02d.parquet", data_type, year, month)


def rel_path_col(data_type: Column, filename: Column) -> Column:
    return F.concat(data_type, F.lit("/"), filename)


def url_col(filename: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), filename)


def basename_col(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def top_dir_col(path: Column) -> Column:
    """Text before the first '/'; '' for a path without one."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise(F.lit(""))


def parse_data_file_name(name: Column) -> Column:
    """struct(data_type, year, month) for a data file name, or null (whole name must match)."""
    ok = name.rlike(DATA_FILE_NAME_REGEX)
    return F.when(
        ok,
        F.struct(
            F.regexp_extract(name, DATA_FILE_NAME_REGEX, 1).alias("data_type"),
            F.regexp_extract(name, DATA_FILE_NAME_REGEX, 2).cast("int").alias("year"),
            F.regexp_extract(name, DATA_FILE_NAME_REGEX, 3).cast("int").alias("month"),
        ),
    )
