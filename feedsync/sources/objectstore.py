"""Destination object storage through ``pyarrow.fs``.

``ObjectStore(root)`` keeps each bucket under ``root/<bucket>/``.  On an object store
(``s3://`` and the like) a key is used as the object path unchanged.  On a hierarchical
filesystem (local, HDFS), where 'data//x' and 'data/x' would be the same file, each key
segment is percent-encoded and an empty segment is written as '%' (a string the
encoding never produces), so every key maps to its own file and back.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.sources.filetree import copy_stream, ensure_parent, join, list_tree, resolve


def encode_key(key: str) -> str:
    return "/".join(quote(seg, safe="") if seg else "%" for seg in key.split("/"))


def decode_key(path: str) -> str:
    return "/".join("" if seg == "%" else unquote(seg) for seg in path.split("/"))


class ObjectStore:
    """Buckets of objects under a root URI."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _encodes(self, fs: pafs.FileSystem) -> bool:
        return not isinstance(fs, pafs.S3FileSystem)

    def object_path(self, fs: pafs.FileSystem, base: str, bucket: str, key: str) -> str:
        rel = encode_key(key) if self._encodes(fs) else key
        return join(join(base, bucket), rel)

    def list_objects(self, spark: SparkSession, buckets: list[str]) -> DataFrame:
        """bucket, s3_key, size, last_modified of every object; large buckets are listed by many tasks."""
        files = list_tree(spark, self.root, tuple(buckets))
        path = F.expr("substring(rel_path, instr(rel_path, '/') + 1)")
        if self._encodes(resolve(self.root)[0]):
            path = F.url_decode(F.regexp_replace(path, "(?<![^/])%(?![^/])", ""))
        return files.select(F.substring_index("rel_path", "/", 1).alias("bucket"), path.alias("s3_key"), F.col("length").alias("size"),
                            F.col("modified_at").alias("last_modified"))

    def put_files(self, rows: DataFrame, landing_root: str) -> DataFrame:
        """Copy landing files to objects, streaming, one result row per input row.

        ``rows`` has bucket, s3_key, rel_path and content_type.  A failed copy is returned
        as an error string for that row only.  Returns bucket, s3_key, rel_path, size, content_type, error.
        """
        store = self

        def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            dst_fs, dst_base = resolve(store.root)
            src_fs, src_base = resolve(landing_root)
            for batch in batches:
                d = batch.to_pydict()
                sizes, errors = [], []
                for b, key, rel, ctype in zip(d["bucket"], d["s3_key"], d["rel_path"], d["content_type"]):
                    try:
                        meta = {"Content-Type": ctype} if ctype and not store._encodes(dst_fs) else None
                        n = copy_stream(src_fs, join(src_base, rel), dst_fs, store.object_path(dst_fs, dst_base, b, key), meta)
                        sizes.append(n)
                        errors.append(None)
                    except Exception as e:  # one failed copy fails only its file
                        sizes.append(None)
                        errors.append(f"{type(e).__name__}: {e}")
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array(d["bucket"], pa.string()), "s3_key": pa.array(d["s3_key"], pa.string()),
                     "rel_path": pa.array(d["rel_path"], pa.string()), "size": pa.array(sizes, pa.int64()),
                     "content_type": pa.array(d["content_type"], pa.string()), "error": pa.array(errors, pa.string())}
                )

        return rows.select("bucket", "s3_key", "rel_path", "content_type").mapInArrow(
            put, "bucket string, s3_key string, rel_path string, size long, content_type string, error string"
        )

    def put_bytes(self, rows: DataFrame) -> DataFrame:
        """Write (bucket, s3_key, body, content_type) rows as objects; returns bucket, s3_key, size, content_type.

        Object stores keep the type as metadata; for file systems, keep the returned rows.
        """
        store = self

        def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = resolve(store.root)
            for batch in batches:
                sizes = []
                names = (batch.column(n).to_pylist() for n in ("bucket", "s3_key", "content_type"))
                for b, key, ctype, body in zip(*names, batch.column("body"), strict=True):
                    path, data = store.object_path(fs, base, b, key), body.as_buffer() or b""
                    ensure_parent(fs, path)
                    meta = {"Content-Type": ctype} if ctype and not store._encodes(fs) else None
                    with fs.open_output_stream(path, metadata=meta) as out:
                        out.write(data)
                    sizes.append(len(data))
                columns = [batch.column("bucket"), batch.column("s3_key"), pa.array(sizes, pa.int64()), batch.column("content_type")]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "s3_key", "size", "content_type"])

        return rows.select("bucket", "s3_key", "body", "content_type").mapInArrow(
            put, "bucket string, s3_key string, size long, content_type string"
        )

    def delete_objects(self, rows: DataFrame) -> DataFrame:
        """Delete (bucket, s3_key) objects; an absent key is a success."""
        store = self

        def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = resolve(store.root)
            for batch in batches:
                d = batch.to_pydict()
                for b, key in zip(d["bucket"], d["s3_key"]):
                    path = store.object_path(fs, base, b, key)
                    if fs.get_file_info(path).type == pafs.FileType.File:
                        fs.delete_file(path)
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array(d["bucket"], pa.string()), "s3_key": pa.array(d["s3_key"], pa.string()),
                     "deleted": pa.array([True] * len(d["s3_key"]), pa.bool_())}
                )

        return rows.select("bucket", "s3_key").mapInArrow(delete, "bucket string, s3_key string, deleted boolean")
