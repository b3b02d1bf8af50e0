"""Streaming maintenance of state tables from append-only logs.

Every job writes through ``foreachBatch`` into one folder per micro-batch
(``<sink>/batch=<id>``, overwritten on a replay), with a checkpoint location, so a
restarted stream neither loses nor repeats a batch.  The current state is the union of
the batch folders, reduced per key at read time.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsync.functions.content import content_type_col, sha256_hex
from feedsync.functions.globs import trailing_segments_regex
from feedsync.functions.naming import basename_col
from feedsync.functions.json_docs import parse_error_line
from feedsync.operators.error_log import iso_instant
from feedsync.operators.runs import ALWAYS_EXCLUDED
from feedsync.sources.filetree import resolve


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of ``folder`` (``<name>.parquet``, a file or a folder of files) read as a stream."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.Directory:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def error_records(lines: DataFrame) -> DataFrame:
    """Typed error records of a (streaming or batch) DataFrame of raw lines."""
    p = lines.select("*", parse_error_line(F.col("line")).alias("r")).withColumn("logged_at", iso_instant(F.col("r.timestamp")))
    return p.filter(F.col("r.ok") & F.col("logged_at").isNotNull()).select(
        *[c for c in lines.columns if c != "line"],
        "logged_at",
        F.col("r.type").alias("type"),
        F.col("r.url").alias("url"),
        F.col("r.detail").alias("detail"),
    )


def _per_batch_sink(sink: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to drain its input; surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    fs, p = resolve(sink)
    if fs.get_file_info(p).type != pafs.FileType.Directory:
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.schema(schema + ", batch long").option("basePath", sink).parquet(sink)


# --- known-missing set from the error log ----------------------------------------------------

def known_missing_stream(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append the url of every 'missing_file' record, deduplicated per batch."""
    urls = error_records(lines).filter(F.col("type") == "missing_file").select("url")
    return (
        urls.writeStream.foreachBatch(_per_batch_sink(sink, lambda b, _: b.distinct()))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def known_missing_current(spark: SparkSession, initial: DataFrame, sink: str) -> DataFrame:
    added = read_batches(spark, sink, "url string").select("url")
    return initial.select("url").union(added).distinct()


# --- hourly error counts --------------------------------------------------------------------

def error_counts_stream(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Errors per one-hour window and type, in update mode.

    No watermark: every record counts however late it arrives; the state holds one row
    per (hour, type), which grows with the time span, not with the records.
    """
    recs = error_records(lines)
    counts = recs.groupBy(F.window("logged_at", "1 hour").alias("w"), "type").agg(F.count(F.lit(1)).alias("errors"))
    out = counts.select(F.col("w.start").alias("window_start"), "type", "errors")
    return (
        out.writeStream.outputMode("update")
        .foreachBatch(_per_batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def error_counts_current(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink, "window_start timestamp, type string, errors long")
    latest = rows.groupBy("window_start", "type").agg(F.max(F.struct("batch", "errors")).alias("m"))
    return latest.select("window_start", "type", F.col("m.errors").alias("errors"))


# --- current ledger views ---------------------------------------------------------------------

def latest_per_key_stream(log: DataFrame, key: str, order: list[str], values: list[str], sink: str, checkpoint: str) -> StreamingQuery:
    """Per key, the row greatest by ``order`` (then values), kept current in update mode."""
    agg = log.groupBy(key).agg(F.max(F.struct(*order, *values)).alias("m"))
    out = agg.select(key, *[F.col(f"m.{c}").alias(c) for c in order + values])
    return (
        out.writeStream.outputMode("update")
        .foreachBatch(_per_batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_per_key_current(spark: SparkSession, sink: str, key: str, order: list[str], values: list[str], schema: str) -> DataFrame:
    rows = read_batches(spark, sink, schema)
    latest = rows.groupBy(key).agg(F.max(F.struct(*order, *values)).alias("m"))
    return latest.select(key, *[F.col(f"m.{c}").alias(c) for c in order + values])


# --- publishing landing files as they arrive ---------------------------------------------------

def landing_publish_stream(
    files: DataFrame, initial_ledger: DataFrame, store, bucket: str, prefix: str, sink: str, checkpoint: str
) -> StreamingQuery:
    """Publish arriving landing files with default options and record them.

    Each batch selects '*.parquet' paths (at any depth, '*' within a segment) except
    '.upload_state.json', hashes them, skips files whose checksum the ledger (initial
    ledger plus earlier batches) already holds, copies the rest to ``prefix/rel_path``
    and records them in its own batch folder.  A replayed batch whose folder exists has
    already copied and recorded its files and does nothing.
    """
    spark = files.sparkSession
    include = trailing_segments_regex("*.parquet")

    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch={batch_id}"
        fs, p = resolve(target)
        if fs.get_file_info(f"{p}/_SUCCESS").type == pafs.FileType.File:
            return
        chosen = batch.filter(F.col("rel_path").rlike(include) & (basename_col(F.col("rel_path")) != ALWAYS_EXCLUDED)).select(
            "rel_path", "body", sha256_hex(F.col("body")).alias("checksum")
        )
        earlier = read_batches(spark, sink, "rel_path string, s3_key string, checksum string").filter(F.col("batch") < batch_id)
        ledger = initial_ledger.select("rel_path", "s3_key", "checksum", F.lit(-1).cast("long").alias("batch")).unionByName(earlier)
        current = ledger.groupBy("rel_path").agg(F.max(F.struct("batch", "checksum")).alias("m")).select(
            "rel_path", F.col("m.checksum").alias("ledger_checksum")
        )
        todo = chosen.join(current, "rel_path", "left").filter(
            F.col("ledger_checksum").isNull() | (F.col("ledger_checksum") != F.col("checksum"))
        )
        todo = todo.select(
            F.lit(bucket).alias("bucket"),
            F.concat(F.lit(prefix + "/"), F.col("rel_path")).alias("s3_key"),
            "rel_path", "body", "checksum",
            content_type_col(F.col("rel_path")).alias("content_type"),
        )
        staged = f"{sink}/_staging/batch={batch_id}"
        todo.write.mode("overwrite").parquet(staged)
        todo = spark.read.parquet(staged)
        store.put_bytes(todo).count()
        todo.select("rel_path", "s3_key", "checksum").write.mode("overwrite").parquet(target)

    return files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def landing_ledger_current(spark: SparkSession, initial_ledger: DataFrame, sink: str) -> DataFrame:
    rows = read_batches(spark, sink, "rel_path string, s3_key string, checksum string")
    ledger = initial_ledger.select("rel_path", "s3_key", "checksum", F.lit(-1).cast("long").alias("batch")).unionByName(rows)
    latest = ledger.groupBy("rel_path").agg(F.max(F.struct("batch", "s3_key", "checksum")).alias("m"))
    return latest.select("rel_path", F.col("m.s3_key").alias("s3_key"), F.col("m.checksum").alias("checksum"))
