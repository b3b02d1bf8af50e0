"""Benchmark decontamination: find and remove passages of test items in training documents.

The test items' windows of consecutive words go to every task as a sorted array of hashes.
Each document is scanned window by window, and every hash found is verified word by word.
Items are handed out in blocks of bounded size, so a test collection of any size fits a worker.

Defined results: null texts and texts without words hold and match nothing; an item shorter than a window is one
window; repeated items count once by ``item_id``, and items without an id mark words but aren't named.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.text import documents, hash_windows, hash_words, settle, word_hash_cache
from feedsync.session import prepare_session

#: Bytes of item texts handed to the workers at once.
BLOCK_BYTES = 8_000_000
#: A-Z become a-z; other ASCII characters but digits and letters part words.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

FOUND = "n_words long, hits array<int>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Windows:
    """The windows of some items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        self.items = [(item, words) for item, text in items if (words := words_of(text))]
        cache, by_length = word_hash_cache(), defaultdict(list)
        for n, (_, words) in enumerate(self.items):
            length = min(size, len(words))
            hashes = hash_windows(hash_words(words, cache), length)
            by_length[length].append((hashes, np.full(len(hashes), n), np.arange(len(hashes))))
        self.tables = {}
        for length, parts in by_length.items():
            hashes, item, at = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.tables[length] = hashes[order], item[order], at[order]

    def find(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words lie in a window of an item, and the ids of those items."""
        hit, items = np.zeros(len(words), bool), set()
        for length, (known, item, at) in self.tables.items():
            scanned = hash_windows(hashes, length)
            place = np.searchsorted(known, scanned)
            place[place == len(known)] = 0
            for start in np.flatnonzero(known[place] == scanned).tolist():
                k = int(place[start])
                while k < len(known) and known[k] == scanned[start]:
                    name, own = self.items[item[k]]
                    if own[at[k] : at[k] + length] == words[start : start + length]:
                        hit[start : start + length] = True
                        items.add(name)
                    k += 1
        return hit, items


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of about BLOCK_BYTES; only one block at a time is in memory."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text or b"")))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with a struct ``found``: n_words, hits (places of hit words), items (ids found, sorted).

    An own column called ``found`` is replaced.
    """
    prepare_session(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.drop("found").withColumn("found", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    for n, block in enumerate(item_blocks(benchmark)):
        if n:
            docs = settle(docs, "contamination")
        docs = _scan(docs, spark.sparkContext.broadcast(block), size)
    return docs


def _scan(docs: DataFrame, block, size: int) -> DataFrame:
    text, found = docs.columns.index("text"), docs.columns.index("found")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, cache = Windows(block.value, size), word_hash_cache()
        for batch in batches:
            out = []
            for value, before in zip(batch.column(text).cast(pa.binary()), batch.column(found), strict=True):
                words = words_of(value.as_py())
                hit, items = windows.find(words, hash_words(words, cache))
                if (old := before.as_py()) is not None:
                    hit[old["hits"]] = True
                    items |= {*old["items"]}
                out.append({"n_words": len(words), "hits": np.flatnonzero(hit), "items": sorted(items - {None})})
            columns = batch.columns
            columns[found] = pa.array(out, batch.schema.field(found).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def remove_passages(text: str, hits: list[int]) -> str:
    """The text without the words at the places ``hits`` and without what stands between two of them."""
    raw = text.encode()
    spans = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(FOLD))]
    out, last, before = [], 0, None
    for hit in hits:
        start, end = spans[hit]
        if before is None or hit != before + 1:
            out.append(raw[last:start])
        last, before = end, hit
    return b"".join([*out, raw[last:]]).decode()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no window of a test item, with all their columns."""
    name = "found"
    while name in docs.columns:
        name = "_" + name
    kept = docs.withColumnRenamed("found", name) if "found" in docs.columns else docs
    clean = contamination(kept, benchmark, size).filter(F.size("found.hits") == 0).drop("found")
    return clean.toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: its words, those hit by ten-word windows of test items, and the items."""
    found = contamination(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hits = F.size("found.hits").cast("long")
    return found.select(
        "doc_id",
        "found.n_words",
        hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
