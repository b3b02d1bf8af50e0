"""Files on shared storage, read and written on executors through ``pyarrow.fs``.

A root is a URI (``file:``, ``hdfs://``, ``s3://`` ... or a plain local path).  Listing,
hashing, copying and deleting run inside ``mapInArrow`` tasks, so file bytes never
pass through the Spark driver, and hashing streams in chunks instead of holding a file.
Spark's own file sources are not used for the landing tree because they skip zero-byte
files and names starting with '.' or '_', all of which belong to the tree.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.session import new_work_dir

CHUNK = 8 * 1024 * 1024
#: Directory entries that a task lists before it hands back the directories that are left.
ENTRIES_A_ROUND = 20_000

LISTING_SCHEMA = "rel_path string, length long, modified_at timestamp"
DIGEST_SCHEMA = "rel_path string, length long, checksum string, error string"


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path of a root URI."""
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    parsed = urlparse(uri)
    if parsed.scheme == "file":
        return pafs.LocalFileSystem(), unquote(parsed.path)
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path


def join(base: str, rel: str) -> str:
    return base.rstrip("/") + "/" + rel if rel else base


def ensure_parent(fs: pafs.FileSystem, path: str) -> None:
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)


def exists(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type == pafs.FileType.File


def file_digest(fs: pafs.FileSystem, path: str) -> tuple[int, str]:
    """(length, lowercase hex SHA-256), streamed in chunks."""
    h = hashlib.sha256()
    n = 0
    with fs.open_input_stream(path) as f:
        while True:
            block = f.read(CHUNK)
            if not block:
                break
            h.update(block)
            n += len(block)
    return n, h.hexdigest()


def write_atomic(fs: pafs.FileSystem, path: str, data: bytes, tmp_suffix: str) -> None:
    """Write to ``path + tmp_suffix`` and rename, so ``path`` appears only when complete."""
    ensure_parent(fs, path)
    tmp = path + tmp_suffix
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, path)


def set_modified(fs: pafs.FileSystem, path: str, modified_at: datetime | None) -> None:
    """Keep a file's modification time where the file system lets it be set."""
    if modified_at is not None and isinstance(fs, pafs.LocalFileSystem):
        os.utime(path, (modified_at.timestamp(),) * 2)


def copy_stream(src_fs, src, dst_fs, dst, metadata=None) -> int:
    ensure_parent(dst_fs, dst)
    n = 0
    with src_fs.open_input_stream(src) as inp, dst_fs.open_output_stream(dst, metadata=metadata) as out:
        while True:
            block = inp.read(CHUNK)
            if not block:
                break
            out.write(block)
            n += len(block)
    return n


def list_tree(spark: SparkSession, root: str, start: tuple[str, ...] = ("",)) -> DataFrame:
    """Every regular file under the directories ``start`` of ``root``: rel_path, length, modified_at.

    Directories are listed in rounds.  A task lists its directories until it has seen ENTRIES_A_ROUND entries and hands
    back those it hasn't reached, which the next round deals out to all tasks again.  So a small tree takes one round, and one
    deep or wide branch doesn't stay with the task that found it.  A missing directory gives no files.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        waiting, seen = [d for batch in batches for d in batch.column("dir").to_pylist()], 0
        while waiting and seen < ENTRIES_A_ROUND:
            found = fs.get_file_info(pafs.FileSelector(join(base, waiting.pop()), allow_not_found=True))
            waiting += [i.path[len(base) + 1 :] for i in found if i.type == pafs.FileType.Directory]
            seen += len(found) + 1
            yield _listed([(i.path[len(base) + 1 :], i.size, i.mtime, False) for i in found if i.type == pafs.FileType.File])
        yield _listed([(d, None, None, True) for d in waiting])

    schema = f"{LISTING_SCHEMA}, waiting boolean"
    stored, rounds, frontier = new_work_dir(spark, "listing"), [], spark.createDataFrame([(d,) for d in start], "dir string")
    tasks = len(start)
    while tasks:
        path = f"{stored}/{len(rounds)}"
        frontier.repartition(min(tasks, 4 * spark.sparkContext.defaultParallelism)).mapInArrow(walk, schema).write.parquet(path)
        rounds.append(path)
        frontier = spark.read.schema(schema).parquet(path).filter("waiting").select(F.col("rel_path").alias("dir"))
        tasks = frontier.count()
    return spark.read.schema(schema).parquet(*rounds).filter("not waiting").drop("waiting")


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"rel_path": pa.string(), "length": pa.int64(), "modified_at": pa.timestamp("us", tz="UTC"), "waiting": pa.bool_()}
    return pa.RecordBatch.from_pylist([dict(zip(kinds, row, strict=True)) for row in rows], pa.schema(kinds.items()))


def digest_files(paths: DataFrame, root: str) -> DataFrame:
    """rel_path, length, checksum of the files at ``paths.rel_path``, or the error of each one that can't be read."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            found = []
            for rel in batch.column("rel_path").to_pylist():
                try:
                    found.append((*file_digest(fs, join(base, rel)), None))
                except OSError as e:
                    found.append((None, None, f"{type(e).__name__}: {e}"))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("rel_path"), *columns], ["rel_path", "length", "checksum", "error"])

    return paths.select("rel_path").mapInArrow(digest, DIGEST_SCHEMA)


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """rel_path, body, modified_at of the files at ``paths.rel_path`` (whole files in memory;
    for reports over small files; transfers stream instead)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            rels, bodies, mtimes = [], [], []
            for rel in batch.column("rel_path").to_pylist():
                p = join(base, rel)
                info = fs.get_file_info(p)
                if info.type != pafs.FileType.File:
                    continue
                with fs.open_input_stream(p) as f:
                    bodies.append(f.read())
                rels.append(rel)
                mtimes.append(info.mtime)
            yield pa.RecordBatch.from_pydict(
                {"rel_path": pa.array(rels, pa.string()), "body": pa.array(bodies, pa.binary()),
                 "modified_at": pa.array(mtimes, pa.timestamp("us", tz="UTC"))}
            )

    return paths.select("rel_path").mapInArrow(read, "rel_path string, body binary, modified_at timestamp")


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write (rel_path, body[, modified_at]) rows as files under ``root``.

    Each file is written under a temporary name and renamed, so a replayed task leaves
    the same files.  Returns rel_path and length of what was written.
    """
    has_mtime = "modified_at" in files.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            times = batch.column("modified_at").to_pylist() if has_mtime else [None] * len(batch)
            lengths = []
            for rel, body, modified_at in zip(batch.column("rel_path").to_pylist(), batch.column("body"), times, strict=True):
                p, data = join(base, rel), body.as_buffer() or b""
                write_atomic(fs, p, data, ".feedsync-partial")
                set_modified(fs, p, modified_at)
                lengths.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("rel_path"), pa.array(lengths, pa.int64())], ["rel_path", "length"])

    cols = ["rel_path", "body"] + (["modified_at"] if has_mtime else [])
    return files.select(*cols).mapInArrow(write, "rel_path string, length long")


def stage_bodies(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows`` with each ``body`` written to a file under ``folder`` and replaced by its ``staged_path``.

    The files are written where the rows are scanned, so later steps join and shuffle paths, not bytes.  A body
    that can't be written has the reason in ``stage_error`` and no path; a null one has neither.
    """
    path = F.when(F.col("body").isNotNull(), F.concat(F.lit(folder.rstrip("/") + "/"), F.sha1(F.col(key).cast("binary"))))
    given = rows.select(*(c for c in rows.columns if c != "body"), path.alias("staged_path"), F.lit(None).cast("string").alias("stage_error"), "body")

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(folder)
        for batch in batches:
            paths, errors = [], []
            for path, body in zip(batch.column("staged_path").to_pylist(), batch.column("body"), strict=True):
                error = None
                if path is not None:
                    try:
                        write_atomic(fs, join(base, path.rsplit("/", 1)[1]), body.as_buffer(), ".part")
                    except OSError as e:
                        path, error = None, type(e).__name__
                paths.append(path)
                errors.append(error)
            columns = [*batch.columns[:-3], pa.array(paths, pa.string()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return given.mapInArrow(stage, given.drop("body").schema)


def place_files(rows: DataFrame, root: str) -> DataFrame:
    """Copy staged files (``staged_path``) to ``rel_path`` under ``root`` and give them their ``modified_at``; returns rel_path."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            for rel, staged, modified_at in zip(*(batch.column(n).to_pylist() for n in range(3)), strict=True):
                source_fs, source = resolve(staged)
                target = join(base, rel)
                copy_stream(source_fs, source, fs, target + ".feedsync-partial")
                fs.move(target + ".feedsync-partial", target)
                set_modified(fs, target, modified_at)
            yield batch.select(["rel_path"])

    return rows.select("rel_path", "staged_path", "modified_at").mapInArrow(place, "rel_path string")


def delete_files(paths: DataFrame, root: str) -> DataFrame:
    """Delete the files at ``paths.rel_path``; an absent file counts as deleted."""

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            rels = batch.column("rel_path").to_pylist()
            done = []
            for rel in rels:
                p = join(base, rel)
                if exists(fs, p):
                    fs.delete_file(p)
                done.append(True)
            yield pa.RecordBatch.from_pydict({"rel_path": pa.array(rels, pa.string()), "deleted": pa.array(done, pa.bool_())})

    return paths.select("rel_path").mapInArrow(delete, "rel_path string, deleted boolean")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread transfer rows over 4 x the cluster's parallelism tasks.

    Rows with a ``length`` are dealt out largest first, one to each task in turn, so that no task gets more bytes than its
    share and one file from each part of the table.  Others go by hash of the path, so that a directory of large files doesn't
    fall to neighbouring tasks.

    The task count also caps the number of transfers in flight against a remote store.
    """
    key = "rel_path" if "rel_path" in df.columns else df.columns[0]
    tasks = partitions or 4 * df.sparkSession.sparkContext.defaultParallelism
    if "length" not in df.columns:
        return df.repartition(tasks, key)
    # The number has the row's part of the table in its upper bits, from the 34th on, and its place there in the others.
    number = F.monotonically_increasing_id()
    turn = (number.bitwiseAND((1 << 33) - 1) + F.shiftright(number, 33)) % tasks
    ordered = df.sortWithinPartitions(F.desc("length"), key)
    return ordered.withColumn("_task", turn.cast("int")).repartitionById(tasks, "_task").drop("_task")
