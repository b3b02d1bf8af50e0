"""Packing tokenised documents into as few training sequences as possible, by linear grouping.

Lengths are whole numbers up to the sequence length, so a corpus of any size is described by one count per
length.  The plan is made from these counts alone, and documents take their places by rank:

1. Pieces longer than a third of a sequence are grouped by length into groups of equal number, and each group
   is rounded up to its longest.
2. With so few sizes, whole configurations are optimised: the longest size left, filled up as well as the others
   can, as often as their numbers allow.
3. Actual pieces take the places of their group, which leaves the room that rounding had added.
4. Short pieces go where they fit best: to the sequence with the least room that holds them.

Defined results: a null text is empty and gives one piece, its end token.  Rows that repeat a ``doc_id`` are packed each.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.text import documents, settle
from feedsync.session import prepare_session

GROUPS = 2048
#: Pieces of one length are ranked in so many parts, or in more if a part would hold more than ``PART_PIECES``.
PARTS, PART_PIECES = 64, 1_000_000
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(path: str):
    """``text -> ids`` for the byte-level BPE vocabulary of a tokenizer file.

    The same ids as the file's own library gives, several times faster.  Texts that the fast encoder can't split, such as
    those with over a million white-space characters in a row, go to that library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    letters = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    library = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return library().encode(text, add_special_tokens=False).ids

    return encode


class Run(NamedTuple):
    """``count`` sequences from ``first`` on that have ``room`` left each."""

    room: int
    first: int
    count: int


class Place(NamedTuple):
    """Pieces of one length, from rank ``first`` on, go to as many sequences, at the same offset."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def fill(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """How many of each size (by index) fill ``room`` best, none more often than it is left."""
    mask, reached, used = (1 << room + 1) - 1, [1], []
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i], room // size)):
            reached.append((reached[-1] | reached[-1] << size) & mask)
            used.append(i)
    total, config = reached[-1].bit_length() - 1, {}
    for n in range(len(used), 0, -1):
        if not reached[n - 1] >> total & 1:
            config[used[n - 1]] = config.get(used[n - 1], 0) + 1
            total -= sizes[used[n - 1]]
    return config


def equal_groups(lengths: list[tuple[int, int]]) -> list[list[list[int]]]:
    """Lengths with counts, longest first, dealt to groups of equal number as [length, first rank, count]."""
    per_group = max(1, -(-sum(count for _, count in lengths) // GROUPS))
    groups, free = [], 0
    for length, count in lengths:
        first = 0
        while first < count:
            if not free:
                groups.append([])
                free = per_group
            take = min(free, count - first)
            groups[-1].append([length, first, take])
            first, free = first + take, free - take
    return groups


def take(group: list[list[int]], count: int) -> list[list[int]]:
    """The next ``count`` pieces of a group, as parts of one length each."""
    taken = []
    while count:
        length, first, there = group[0]
        n = min(there, count)
        taken.append([length, first, n])
        group[0] = [length, first + n, there - n]
        if n == there:
            group.pop(0)
        count -= n
    return taken


def place_large(lengths: list[tuple[int, int]], capacity: int) -> tuple[list[Place], list[Run]]:
    groups = equal_groups(lengths)
    sizes, counts = [g[0][0] for g in groups], [sum(part[2] for part in g) for g in groups]
    places, runs, sequence = [], [], 0
    for i, size in enumerate(sizes):
        while counts[i]:
            counts[i] -= 1
            config = {i + k: n for k, n in fill(sizes[i:], counts[i:], capacity - size).items()}
            counts[i] += 1
            config[i] = config.get(i, 0) + 1
            times = min(counts[k] // n for k, n in config.items())
            slots = [take(groups[k], times) for k, n in config.items() for _ in range(n)]
            for k, n in config.items():
                counts[k] -= n * times
            while slots[0]:
                count, offset = min(parts[0][2] for parts in slots), 0
                for parts in slots:
                    length, first, there = parts[0]
                    places.append(Place(length, first, count, sequence, offset))
                    offset += length
                    parts[0] = [length, first + count, there - count]
                    if count == there:
                        parts.pop(0)
                runs.append(Run(capacity - offset, sequence, count))
                sequence += count
    return places, runs


def plan_places(histogram: dict[int, int], capacity: int) -> list[Place]:
    """Places for all pieces, given how many there are of each length."""
    lengths, large = sorted(histogram.items(), reverse=True), capacity // 3
    places, runs = place_large([x for x in lengths if x[0] > large], capacity)
    sequence = sum(run.count for run in runs)
    runs.sort()
    for length, count in (x for x in lengths if x[0] <= large):
        first = 0
        while first < count:
            best = bisect_left(runs, (length,))
            if best == len(runs):
                new = -(-(count - first) // (capacity // length))
                runs.append(Run(capacity, sequence, new))
                sequence += new
            room, start, there = runs.pop(best)
            n = min(there, count - first)
            places.append(Place(length, first, n, start, capacity - room))
            insort(runs, Run(room - length, start, n))
            if n < there:
                insort(runs, Run(room, start + n, there - n))
            first += n
    return places


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    A document's ids end in ``end_id``.  Longer ones than ``capacity`` are cut so that all pieces but the first are full.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def ranked(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """``pieces`` with ``rank``: 0, 1, 2 ... among those of the same length.

    Each length is ranked in parts, since one length may hold most of the pieces.
    """
    parts = F.lit(PARTS)
    for length, count in histogram.items():
        if count > PARTS * PART_PIECES:
            parts = F.when(F.col("length") == length, -(-count // PART_PIECES)).otherwise(parts)
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), parts).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy("length", "part").agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )  # PARTS rows for each length, and one for every PART_PIECES pieces
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = parted.withColumn("within", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), ["length", "part"]).select(*pieces.columns, (F.col("before") + F.col("within")).alias("rank"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    prepare_session(docs.sparkSession)
    pieces = settle(tokenised_pieces(docs, tokenizer, capacity, end_id), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())  # one row for each length up to capacity
    places = np.array(sorted(plan_places(histogram, capacity)), np.int64).reshape(-1, 5)
    plan = docs.sparkSession.sparkContext.broadcast(places)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = plan.value.T
        bounds = (length << 48) + first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(bounds, (batch.column("length").to_numpy() << 48) + rank, "right") - 1
            columns = [*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked(pieces, histogram).mapInArrow(assign, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table in sequences of 2048 tokens."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
