"""The sync state tables: one Parquet table per name under a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedsync.session import prepare_session

TABLE_NAMES = (
    "sync_runs",
    "origin_files",
    "landing_files",
    "fetch_ledger_log",
    "upload_ledger_log",
    "bucket_objects",
    "missing_lines",
    "state_docs",
    "error_lines",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SyncTables:
    """Lazy access to the state tables of one folder.

    ``runs``: sync_runs (one row per invocation); ``origin``: origin_files (what the origin
    answers per URL); ``landing``: landing_files (the landing tree); ``fetch_log`` and
    ``upload_log``: the append-only ledger histories; ``bucket``: bucket_objects (a listing);
    ``missing_lines``: the known-missing text file; ``state_docs``: raw JSON state documents;
    ``error_lines``: the JSON Lines error logs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        prepare_session(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("sync_runs")

    @cached_property
    def origin(self) -> DataFrame:
        return self.table("origin_files")

    @cached_property
    def landing(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_ledger_log")

    @cached_property
    def upload_log(self) -> DataFrame:
        return self.table("upload_ledger_log")

    @cached_property
    def bucket(self) -> DataFrame:
        return self.table("bucket_objects")

    @cached_property
    def missing_lines(self) -> DataFrame:
        return self.table("missing_lines")

    @cached_property
    def state_docs(self) -> DataFrame:
        return self.table("state_docs")

    @cached_property
    def error_lines(self) -> DataFrame:
        return self.table("error_lines")
