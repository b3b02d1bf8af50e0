"""Training-order shards: token sequences in a keyed random order, in binary files of fixed stride.

Each task joins its documents' tokens and cuts them into sequences of equal length.  A sequence is numbered by its
task and its place there.  A Feistel network permutes these numbers; numbers that land outside their
domain are permuted again (cycle-walking), so no two meet.  Equal ranges of the permuted numbers are the shards,
and a sequence's slot is its place in the order of all shards.  The order depends on the key alone, and no
count of all tokens is needed before the tokens are written.

A trainer reads shards from front to back and can start again at any slot: see ``read_sequences``.  Each
shard is written by one task, under a temporary name until it is complete.

``docs`` must come from stored files, whose rows a repeated task finds in the same order.  Defined results: a null text is
an empty one and adds its end token; the last sequence of a task is filled up with end tokens; rows that repeat a
``doc_id`` are all written.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.packing import byte_level_encoder
from feedsync.llm.text import documents, settle
from feedsync.session import new_work_dir
from feedsync.sources.filetree import ensure_parent, join, resolve
from feedsync.session import prepare_session

#: Tokens are stored as two bytes each, least significant first.
TOKEN = np.dtype("<u2")
ROUNDS = 4
#: Sequences of one task are numbered below this.
PER_TASK = 1 << 36


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Where a permutation of 0 to ``total`` - 1, chosen by ``key``, takes each number."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for n in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + n + 1) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << half) | right

    out = once(np.asarray(numbers, np.uint64))
    while (far := out >= total).any():
        out[far] = once(out[far])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Sequences of ``length`` tokens: number, doc_ids and compressed tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode, squeeze = byte_level_encoder(tokenizer), zstandard.ZstdCompressor(level=3).compress
        first = TaskContext.get().partitionId() * PER_TASK

        def sequences():
            ids, held = np.empty(0, TOKEN), []
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = np.concatenate([ids, np.array([*encode(text.as_py() or ""), end_id], TOKEN)])
                    held.append(doc_id)
                    while len(ids) >= length:
                        yield held, ids[:length]
                        ids = ids[length:]
                        held = held[-1:] if len(ids) else []
            if len(ids):
                yield held, np.pad(ids, (0, length - len(ids)), constant_values=end_id)

        for rows in batched(enumerate(sequences(), first), 1000):
            numbers, found = zip(*rows, strict=True)
            doc_ids, tokens = zip(*found, strict=True)
            columns = [pa.array(numbers), pa.array(doc_ids, pa.list_(pa.int64())), pa.array([squeeze(t.tobytes()) for t in tokens])]
            yield pa.RecordBatch.from_arrays(columns, ["number", "doc_ids", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "number long, doc_ids array<long>, tokens binary")


def write_shards(sequences: DataFrame, folder: str, tasks: int, shards: int, key: int) -> DataFrame:
    """Write ``sequences`` to ``folder`` in the order of ``key``: shard, place, doc_ids, tokens_crc32."""
    total = tasks * PER_TASK

    @F.pandas_udf("long")
    def order(number):
        return pd.Series(permuted(number.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, group in groupby(rows, key=lambda row: row["shard"]):
            fs, path = resolve(join(folder, shard_name(shard)))
            part = f"{path}.{uuid.uuid4().hex}.part"
            ensure_parent(fs, part)
            with fs.open_output_stream(part) as out:
                for some in batched(enumerate(group), 1000):
                    crcs = []
                    for _, row in some:
                        tokens = expand(row["tokens"])
                        out.write(tokens)
                        crcs.append(zlib.crc32(tokens))
                    columns = [pa.array([shard] * len(some), pa.int32()), pa.array([n for n, _ in some]),
                               pa.array([row["doc_ids"] for _, row in some], pa.list_(pa.int64())), pa.array(crcs, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "place", "doc_ids", "tokens_crc32"])
            fs.move(part, path)

    ordered = sequences.withColumn("at", order("number"))
    # Shards are equal ranges of the domain; the permutation fills them evenly.
    dealt = ordered.withColumn("shard", F.floor(F.col("at") / -(-total // shards)).cast("int"))
    sorted_shards = dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "at").drop("number", "at")
    return sorted_shards.mapInArrow(write, "shard int, place long, doc_ids array<long>, tokens_crc32 long")


def shard_name(shard: int) -> str:
    return f"tokens-{shard:06d}.bin"


def materialise(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 50256, key: int = 1,
                shard_bytes: int = 32_000_000) -> DataFrame:
    """Write the documents' sequences to ``folder``, which must be new; one row per sequence.

    Returns slot, doc_ids (documents with tokens in the sequence), shard, offset (in bytes) and tokens_crc32.
    """
    prepare_session(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # about as many as bytes of tokens
    tasks = max(1, docs.rdd.getNumPartitions())
    sequences = token_sequences(docs, tokenizer, length, end_id)
    written = settle(write_shards(sequences, folder, tasks, -(-text_bytes // shard_bytes) or 1, key), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    offset = F.col("place") * length * TOKEN.itemsize
    return written.join(F.broadcast(starts), "shard").select(  # one row for each file
        (F.col("start") + F.col("place")).alias("slot"), "doc_ids", "shard", offset.alias("offset"), "tokens_crc32"
    )


def read_sequences(folder: str, length: int = 2048, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences of a written folder in training order, from ``slot`` on."""
    stride = length * TOKEN.itemsize
    fs, base = resolve(folder)
    files = [f for f in fs.get_file_info(pafs.FileSelector(base)) if f.path.endswith(".bin")]
    for file in sorted(files, key=lambda f: f.path):
        count = file.size // stride
        if slot < count:
            with fs.open_input_file(file.path) as shard:
                shard.seek(slot * stride)
                while tokens := shard.read(stride):
                    yield np.frombuffer(tokens, TOKEN)
        slot = max(0, slot - count)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole documents table, written to a new folder on shared storage."""
    docs = documents(spark, folder)
    return materialise(docs, new_work_dir(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
