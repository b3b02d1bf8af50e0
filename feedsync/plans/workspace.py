"""A sync workspace: the landing tree, the state logs and the run journals of one feed.

Layout under ``root`` (a URI on storage shared by all executors)::

    landing/                      the landing tree, one file per rel_path
    objects/<bucket>/             destination objects (see ObjectStore)
    state/fetch_ledger/w=<id>/    fetch-ledger writes: url, checksum, saved_at
    state/fetch_resets/w=<id>/    full-mode resets: reset_at
    state/upload_ledger/w=<id>/   upload-ledger writes: local_path, s3_key, checksum, recorded_at
    state/known_missing/<n>-<id>/ snapshots of the known-missing file (one URL per line)
    state/errors/w=<id>/          error records as JSON Lines
    state/taken/w=<id>/           paths of attached files that have been written to the landing tree
    state/digests/w=<id>/         digests of landing files, by path, length and modification time
    runs/<id>/                    journal and outcome tables of each run

Every log is append-only, and each writer (a run, an import) owns one ``w=<id>`` folder
that it writes with overwrite.  Replaying a writer therefore rewrites the same rows
instead of adding copies, and readers see the union of all writers.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.functions.content import sha256_hex
from feedsync.functions.keyed import facts_for_keys, rows_near_keys
from feedsync.operators.ledgers import current_fetch_ledger
from feedsync.session import new_work_dir, prepare_session
from feedsync.sources.filetree import (
    digest_files,
    exists,
    join,
    list_tree,
    place_files,
    resolve,
    spread,
    stage_bodies,
    write_atomic,
    write_files,
)
from feedsync.sources.objectstore import ObjectStore

FETCH_LOG_SCHEMA = "url string, checksum string, saved_at timestamp"
RESET_SCHEMA = "reset_at timestamp"
UPLOAD_LOG_SCHEMA = "local_path string, s3_key string, checksum string, recorded_at timestamp"
VERSION_SCHEMA = "rel_path string, length long, modified_at timestamp, checksum string, settled boolean"
ERROR_SCHEMA = "timestamp string, type string, url string, detail string"


MARKER = "_FEEDSYNC_WORKSPACE"


#: State tables that a workspace can be loaded from.
PARTS = ("landing", "fetch_log", "upload_log", "missing_lines", "error_lines")


class NotAWorkspace(ValueError):
    """A root that ``Workspace.create`` did not make: nothing there is changed."""


class Workspace:
    """A workspace root made by ``Workspace.create``.

    Steps that remove or replace files (landing backups, temp cleanup, source deletion
    after upload, orphan object deletion) only act under a root that carries the
    workspace marker, so they never touch a folder the library did not create.
    """

    def __init__(self, spark: SparkSession, root: str, _new: bool = False):
        prepare_session(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached: DataFrame | None = None
        self._schemas: dict = {}
        if not _new and not self.has(f"{self.root}/{MARKER}"):
            raise NotAWorkspace(f"{self.root} was not created as a workspace")

    # --- construction ----------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """A new, empty workspace (under the session's shared folder unless given)."""
        ws = cls(spark, root or new_work_dir(spark, "workspace"), _new=True)
        fs, base = resolve(ws.root)
        info = fs.get_file_info(base)
        if info.type != pafs.FileType.NotFound and fs.get_file_info(pafs.FileSelector(base)):
            raise NotAWorkspace(f"{ws.root} exists and is not empty")
        for sub in ("landing", "objects", "state", "runs"):
            fs.create_dir(join(base, sub), recursive=True)
        ws.put_marker(f"{ws.root}/{MARKER}", {"created_by": "feedsync"})
        return ws

    def import_tables(self, tables, writer: str = "import", parts: tuple[str, ...] = PARTS) -> "Workspace":
        """Load exported state tables, or only those ``parts`` of them that a job uses."""
        if "landing" in parts:
            write_files(tables.landing.select("rel_path", "body", "modified_at"), self.landing_root).count()
        if "fetch_log" in parts:
            self.append_fetch_log(tables.fetch_log.select("url", "checksum", "saved_at"), writer)
        if "upload_log" in parts:
            self.append_upload_log(tables.upload_log.select("local_path", "s3_key", "checksum", "recorded_at"), writer)
        if "missing_lines" in parts:
            self.write_known_missing_lines(tables.missing_lines.orderBy("line_id").select("line"), writer)
        if "error_lines" in parts:
            raw = tables.error_lines.orderBy("log_file", "line_no").select(F.col("line").alias("value"))
            raw.write.mode("overwrite").text(f"{self.errors_path}/w={writer}-raw")
        latest = self.fetch_log().select(F.col("saved_at").alias("ts")).unionByName(
            self.upload_log().select(F.col("recorded_at").alias("ts"))
        ).agg(F.max("ts")).first()[0]
        self.note_write(latest)
        return self

    # --- paths -------------------------------------------------------------------------

    @property
    def landing_root(self) -> str:
        return f"{self.root}/landing"

    @property
    def objects(self) -> ObjectStore:
        return ObjectStore(f"{self.root}/objects")

    @property
    def fetch_log_path(self) -> str:
        return f"{self.root}/state/fetch_ledger"

    @property
    def resets_path(self) -> str:
        return f"{self.root}/state/fetch_resets"

    @property
    def upload_log_path(self) -> str:
        return f"{self.root}/state/upload_ledger"

    @property
    def known_missing_path(self) -> str:
        return f"{self.root}/state/known_missing"

    @property
    def errors_path(self) -> str:
        return f"{self.root}/state/errors"

    @property
    def object_writes_path(self) -> str:
        return f"{self.root}/state/object_writes"

    def run_path(self, run_key: str) -> str:
        return f"{self.root}/runs/{run_key}"

    # --- small driver-side files (markers and run metadata) -------------------------

    def _fs(self):
        return resolve(self.root)

    def has(self, path: str) -> bool:
        fs, p = resolve(path)
        return fs.get_file_info(p).type != pafs.FileType.NotFound

    def put_marker(self, path: str, payload: dict | None = None) -> None:
        fs, p = resolve(path)
        write_atomic(fs, p, json.dumps(payload or {}).encode(), f".{uuid.uuid4().hex}.part")

    def read_marker(self, path: str) -> dict | None:
        fs, p = resolve(path)
        if fs.get_file_info(p).type != pafs.FileType.File:
            return None
        with fs.open_input_stream(p) as f:
            return json.loads(f.read().decode())

    # --- tables of a run ---------------------------------------------------------------------

    def store(self, rows: DataFrame, path: str) -> DataFrame:
        """Write a table of a run's journal; returns it as stored."""
        rows.write.mode("overwrite").parquet(path)
        self._schemas[path] = rows.schema
        return self.stored(path)

    def stored(self, path: str) -> DataFrame:
        """A table of a run's journal.  Only one that another session wrote is opened to find its schema."""
        known = self._schemas.get(path)
        return self.spark.read.parquet(path) if known is None else self.spark.read.schema(known).parquet(path)

    # --- logs ----------------------------------------------------------------------------

    def _read_log(self, path: str, schema: str, exclude_writer: str | None = None, keep_writer: bool = False) -> DataFrame:
        """Rows of every writer folder of a log (with the writer in ``w`` if asked)."""
        cols = schema if keep_writer else schema + ", w string"
        if not self.has(path):
            df = self.spark.createDataFrame([], cols)
        else:
            df = self.spark.read.option("basePath", path).schema(cols).parquet(path)
        if exclude_writer is not None:
            df = df.filter(F.col("w") != exclude_writer)
        return df if keep_writer else df.drop("w")

    def append_fetch_log(self, rows: DataFrame, writer: str) -> None:
        rows.select("url", "checksum", "saved_at").write.mode("overwrite").parquet(f"{self.fetch_log_path}/w={writer}")

    def append_upload_log(self, rows: DataFrame, writer: str) -> None:
        rows.select("local_path", "s3_key", "checksum", "recorded_at").write.mode("overwrite").parquet(
            f"{self.upload_log_path}/w={writer}"
        )

    def log_object_writes(self, stored: DataFrame, writer: str) -> DataFrame:
        """Store objects and keep what ``put_files`` or ``put_bytes`` says of each; returns these rows."""
        path = f"{self.object_writes_path}/w={writer}"
        return self.store(stored.withColumn("stored_at", F.current_timestamp()), path)

    def object_writes(self, writer: str) -> DataFrame:
        return self.stored(f"{self.object_writes_path}/w={writer}")

    def stored_objects(self, buckets: list[str]) -> DataFrame:
        """Every object of the buckets: bucket, s3_key, size, last_modified, content_type.

        Types come from the log of writes, since file systems keep none.  The last write that didn't fail counts;
        an object that this workspace hasn't written has a null type.
        """
        schema = "bucket string, s3_key string, content_type string, error string, stored_at timestamp"
        written = self._read_log(self.object_writes_path, schema).filter(F.col("error").isNull() & F.col("bucket").isin(buckets))
        types = written.groupBy("bucket", "s3_key").agg(F.max_by("content_type", "stored_at").alias("content_type"))
        return self.objects.list_objects(self.spark, buckets).join(types, ["bucket", "s3_key"], "left")

    def record_reset(self, reset_at: datetime, writer: str) -> None:
        """Record a full-mode reset: later readers ignore fetch-ledger writes up to reset_at."""
        self.spark.createDataFrame([(reset_at,)], RESET_SCHEMA).write.mode("overwrite").parquet(
            f"{self.resets_path}/w={writer}"
        )
        self.note_write(reset_at)
        last = self.last_reset()
        if last is None or reset_at > last:
            self.put_marker(self.reset_marker_path, {"last": reset_at.isoformat()})

    @property
    def reset_marker_path(self) -> str:
        return f"{self.root}/state/_LAST_RESET.json"

    def last_reset(self) -> datetime | None:
        """The latest recorded full-mode reset (kept in a marker next to the resets log)."""
        m = self.read_marker(self.reset_marker_path)
        return datetime.fromisoformat(m["last"]) if m and m.get("last") else None

    @property
    def compaction_marker_path(self) -> str:
        return f"{self.root}/state/_FETCH_COMPACTION.json"

    def _covered_writers(self) -> list[str]:
        m = self.read_marker(self.compaction_marker_path)
        return m["covers"] if m else []

    def compact_fetch_ledger(self, writer: str = "compact") -> DataFrame:
        """Write the current fetch ledger as one writer folder that replaces all others.

        The compact rows are written first; one small marker then names the writers they
        cover, so a reader sees either the old log or the compact table, never a mix, and
        later runs only add their own writers on top.  Covered folders stay in place.
        """
        fs, base = resolve(self.fetch_log_path)
        if fs.get_file_info(base).type != pafs.FileType.Directory:
            return self.fetch_ledger()
        names = [i.base_name for i in fs.get_file_info(pafs.FileSelector(base)) if i.type == pafs.FileType.Directory]
        # A folder that is still being written isn't covered: its rows count once it is complete.
        writers = [n[2:] for n in names if n.startswith("w=") and exists(fs, f"{base}/{n}/_SUCCESS")]
        target = f"{writer}-{len(writers):05d}"
        self.fetch_ledger().write.mode("overwrite").parquet(f"{self.fetch_log_path}/w={target}")
        self.put_marker(self.compaction_marker_path, {"compact": target, "covers": sorted(set(writers))})
        return self.spark.read.parquet(f"{self.fetch_log_path}/w={target}")

    def fetch_log(self, exclude_writer: str | None = None) -> DataFrame:
        """Fetch-ledger writes that count: those after the latest recorded reset, read from
        the latest compaction and the writers added after it.

        ``exclude_writer`` leaves out one writer's own rows (a restarted run plans as if
        its earlier attempt had written nothing).
        """
        log = self._read_log(self.fetch_log_path, FETCH_LOG_SCHEMA + ", w string", exclude_writer, keep_writer=True)
        covered = self._covered_writers()
        if covered:
            log = log.filter(~F.col("w").isin(*covered))
        log = log.drop("w")
        last = self.last_reset()
        return log if last is None else log.filter(F.col("saved_at") > F.lit(last).cast("timestamp"))

    def fetch_ledger(self, exclude_writer: str | None = None) -> DataFrame:
        return current_fetch_ledger(self.fetch_log(exclude_writer))

    @property
    def clock_path(self) -> str:
        return f"{self.root}/state/_CLOCK.json"

    def last_write(self) -> datetime | None:
        """Latest timestamp written to any ledger log or reset, so new writes sort after it.

        Kept in a small clock file updated with every write, so no log is scanned.
        """
        clock = self.read_marker(self.clock_path)
        return datetime.fromisoformat(clock["last"]) if clock and clock.get("last") else None

    def note_write(self, ts: datetime | None) -> None:
        if ts is None:
            return
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        last = self.last_write()
        if last is None or ts > last:
            self.put_marker(self.clock_path, {"last": ts.isoformat()})

    def upload_log(self, exclude_writer: str | None = None) -> DataFrame:
        return self._read_log(self.upload_log_path, UPLOAD_LOG_SCHEMA, exclude_writer)

    # --- known-missing snapshots -----------------------------------------------------------

    def _snapshots(self) -> list[str]:
        fs, base = resolve(self.known_missing_path)
        if fs.get_file_info(base).type != pafs.FileType.Directory:
            return []
        names = [i.base_name for i in fs.get_file_info(pafs.FileSelector(base)) if i.type == pafs.FileType.Directory]
        done = [n for n in names if fs.get_file_info(join(join(base, n), "_SUCCESS")).type == pafs.FileType.File]
        return sorted(done)

    def known_missing_lines(self, exclude_writer: str | None = None) -> DataFrame:
        """Lines of the current known-missing file."""
        snaps = [s for s in self._snapshots() if exclude_writer is None or not s.endswith("-" + exclude_writer)]
        if not snaps:
            return self.spark.createDataFrame([], "line string")
        return self.spark.read.option("lineSep", "\n").text(f"{self.known_missing_path}/{snaps[-1]}").select(F.col("value").alias("line"))

    def known_missing(self, exclude_writer: str | None = None) -> DataFrame:
        lines = self.known_missing_lines(exclude_writer)
        return lines.filter(F.col("line").startswith("http")).select(F.col("line").alias("url")).distinct()

    def has_known_missing_snapshot(self, writer: str) -> bool:
        return any(s.endswith("-" + writer) for s in self._snapshots())

    def write_known_missing_lines(self, lines: DataFrame, writer: str) -> None:
        n = len(self._snapshots())
        # Lines are kept untrimmed: only a line feed ends one.
        lines.select(F.col("line").alias("value")).write.mode("overwrite").option("lineSep", "\n").text(
            f"{self.known_missing_path}/{n:08d}-{writer}"
        )

    def write_known_missing(self, urls: DataFrame, writer: str) -> None:
        """Persist the set as one URL per line in code-point order (range-partitioned sort)."""
        self.write_known_missing_lines(urls.select(F.col("url").alias("line")).distinct().orderBy("line"), writer)

    # --- error log ---------------------------------------------------------------------------

    def append_errors(self, records: DataFrame, writer: str) -> None:
        """Write error records as JSON Lines {timestamp, type, url, detail}."""
        records.select("timestamp", "type", "url", "detail").write.mode("overwrite").json(f"{self.errors_path}/w={writer}")

    def error_lines(self) -> DataFrame:
        """Every line of every error-log file (imported raw lines and written records)."""
        if not self.has(self.errors_path):
            return self.spark.createDataFrame([], "line string")
        return self.spark.read.text(f"{self.errors_path}/*").select(F.col("value").alias("line"))

    # --- landing tree ----------------------------------------------------------------------

    @property
    def taken_path(self) -> str:
        return f"{self.root}/state/taken"

    @property
    def digests_path(self) -> str:
        return f"{self.root}/state/digests"

    def attach_landing(self, files: DataFrame) -> "Workspace":
        """Count the files of a table (rel_path, body, modified_at) as part of the landing tree.

        They stay in the table until ``take_files`` writes those that a run replaces, copies or
        deletes.  A workspace that is opened again needs the same table attached again.
        """
        self.attached = files.select("rel_path", F.coalesce("body", F.lit(b"")).alias("body"), "modified_at")
        return self

    def _not_taken(self, files: DataFrame, exclude_writer: str | None = None) -> DataFrame:
        """Rows of attached files that haven't been written to the tree."""
        return files.join(self._read_log(self.taken_path, "rel_path string", exclude_writer), "rel_path", "left_anti")

    def take_files(self, paths: DataFrame, writer: str) -> None:
        """Write the attached files at ``paths.rel_path`` to the landing tree."""
        if self.attached is None:
            return
        wanted = self._not_taken(paths.select("rel_path").distinct(), exclude_writer=writer)
        staged = stage_bodies(rows_near_keys(self.attached, wanted, "rel_path"), "rel_path", f"{self.root}/state/offered/{writer}")
        place_files(staged.join(wanted, "rel_path"), self.landing_root).write.mode("overwrite").parquet(f"{self.taken_path}/w={writer}")

    def landing_listing(self) -> DataFrame:
        """rel_path, length and modified_at of every file in the landing tree."""
        tree = list_tree(self.spark, self.landing_root)
        if self.attached is None:
            return tree
        sizes = self.attached.select("rel_path", F.length("body").cast("long").alias("length"), "modified_at")
        return tree.unionByName(self._not_taken(sizes))

    def landing_digests(self, paths: DataFrame) -> DataFrame:
        """rel_path, length and checksum of the files at ``paths.rel_path``; missing or unreadable ones have no row."""
        return self._digests(paths).filter(F.col("error").isNull()).drop("error")

    def _digests(self, paths: DataFrame) -> DataFrame:
        """Like ``landing_digests``, with a row and an ``error`` for each file that can't be read."""
        paths = paths.select("rel_path", *(c for c in paths.columns if c == "length"))
        if self.attached is None:
            return digest_files(spread(paths), self.landing_root)
        facts = [F.length("body").cast("long").alias("length"), sha256_hex(F.col("body")).alias("checksum")]
        attached = self._not_taken(facts_for_keys(self.attached, paths, "rel_path", facts))
        # Digests of attached files come from their table; only the others are read from the tree.
        in_tree = paths.join(self._not_taken(self.attached.select("rel_path")), "rel_path", "left_anti")
        return digest_files(spread(in_tree), self.landing_root).unionByName(attached, allowMissingColumns=True)

    def listed_digests(self, listing: DataFrame, writer: str) -> DataFrame:
        """rel_path, length and checksum, or error, of the files in ``listing`` (rel_path, length, modified_at).

        Digests are stored with the length and modification time that the file had, and only files that are new or have
        changed since are read.  A file modified within two seconds of being hashed may change again without
        a trace, so its digest isn't stored.
        """
        version = ["rel_path", "length", "modified_at"]
        stored = self._read_log(self.digests_path, VERSION_SCHEMA, exclude_writer=writer).filter("settled and checksum is not null").groupBy(*version).agg(F.max("checksum").alias("checksum"))
        known = listing.select(*version).join(stored, version, "left")
        changed = known.filter(F.col("checksum").isNull()).drop("checksum")
        fresh = changed.join(self._digests(changed).select("rel_path", "checksum", "error"), "rel_path")
        settled = F.col("modified_at") < F.current_timestamp() - F.expr("interval 2 seconds")
        path = f"{self.digests_path}/w={writer}"
        hashed = self.store(fresh.withColumn("settled", settled), path)
        return known.filter(F.col("checksum").isNotNull()).unionByName(hashed.drop("settled"), allowMissingColumns=True).drop("modified_at")


def run_clock(previous: datetime | None = None) -> datetime:
    """A UTC timestamp for a run's writes, strictly after ``previous`` when given."""
    now = datetime.now(timezone.utc)
    if previous is not None and previous.tzinfo is None:
        previous = previous.replace(tzinfo=timezone.utc)
    if previous is not None and now <= previous:
        now = previous + timedelta(microseconds=1)
    return now
