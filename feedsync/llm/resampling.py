"""Importance resampling: draw the documents whose words are distributed most like those of a target collection.

Texts become words with one space between them.  Each text is scanned once, and the running CRC-32 at the start and end of
every word is kept.  The CRC of any run of words follows from two of them: the one before the run, shifted by the run's length
in GF(2) arithmetic, cancels out of the one at its end.  A run's CRC gives its bucket, and a bucket's gain compares its share of
the target with its share of the corpus.  A document's weight is the mean gain of its runs.  Gumbel noise from a hash of the id
turns the highest scores into a sample drawn in proportion to the weights, the same one each time.

The bucket numbers are stored, so that texts aren't read again; the counts that reach every task have one entry a bucket.

Defined results: null texts and texts without words have no runs, a weight of 0 and are never drawn; rows that repeat an id get
the same noise; a null id hashes as empty text and comes first among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.decontamination import words_of
from feedsync.llm.ranks import numbered
from feedsync.llm.text import documents, settle
from feedsync.session import prepare_session

BUCKETS = 10_000
#: CRC-32 polynomial, lowest power in the highest bit.
POLYNOMIAL = 0xEDB88320
FEATURES = "doc_id long, n_words long, n_features long, buckets binary"


def _byte_tables(columns: list[int]) -> np.ndarray:
    """A linear map of 32 bits, given by the images of single bits, as a table for each of the four bytes."""
    tables = np.zeros((4, 256), np.uint32)
    for byte in range(4):
        for bit in range(8):
            tables[byte, 1 << bit : 2 << bit] = tables[byte, : 1 << bit] ^ np.uint32(columns[8 * byte + bit])
    return tables


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]


def shift_tables(powers: int = 32) -> list[np.ndarray]:
    """For each k, the map that a CRC goes through when 2**k zero bytes follow."""
    one_bit = [POLYNOMIAL, *(1 << n for n in range(31))]
    columns = np.array([1 << n for n in range(32)], np.uint32)
    for _ in range(8):
        columns = _apply(_byte_tables(one_bit), columns)
    tables = []
    for _ in range(powers):
        tables.append(_byte_tables(columns.tolist()))
        columns = _apply(tables[-1], columns)
    return tables


SHIFTS = shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC after as many more bytes as its length says, without those bytes' own part."""
    out, left, power = crcs.copy(), lengths.copy(), 0
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] = _apply(SHIFTS[power], out[odd])
        left >>= 1
        power += 1
    return out


def running_crcs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC of everything before each word and up to its end, and where each word starts."""
    starts, ends, crc = [], [], 0
    for word in words:
        starts.append(crc)
        crc = crc32(word, crc)
        ends.append(crc)
        crc = crc32(b" ", crc)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.array(starts, np.uint32), np.array(ends, np.uint32), np.cumsum(lengths + 1) - lengths - 1


def run_crcs(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` words, joined by single spaces."""
    before, after, at = running_crcs(words)
    over = at + np.fromiter(map(len, words), np.int64, len(words))
    runs = []
    for size in range(1, min(longest, len(words)) + 1):
        last = len(words) - size + 1
        runs.append(after[size - 1 :] ^ shifted(before[:last], over[size - 1 :] - at[:last]))
    return np.concatenate(runs) if runs else before


def bucketed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_features and the bucket of each run (four bytes each)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts, found = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                crcs = run_crcs(words, longest) % np.uint32(buckets)
                sizes.append(len(words))
                counts.append(len(crcs))
                found.append(crcs.astype("<u4").tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "buckets"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, FEATURES)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                total += np.bincount(np.frombuffer(found.as_buffer(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share of the target to its share of the corpus, one added to all counts."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighted(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of a document's runs, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for found in batch.column(3):
                own = np.frombuffer(found.as_buffer(), "<u4")
                weights.append(int(gain[own].sum()) // len(own) if len(own) else 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Scores of all ``docs``, and ranks of those drawn: doc_id, n_features, weight, score, rank.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn; the others have no rank.
    """
    prepare_session(docs.sparkSession)
    features = settle(bucketed(docs, longest, buckets), "features")
    aims = bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(aims, buckets))
    score = F.col("weight") + noise(F.col("doc_id"), seed)
    scored = settle(weighted(features, gain).withColumn("score", score).withColumn("below", -score), "scores")
    long_enough = F.col("n_words") >= least_words
    ranked = numbered(scored.filter(long_enough).withColumn("all", F.lit("")), "all", ["below", "doc_id"])
    drawn = F.col("place") < F.floor(F.col("size") * percent / 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("place") + 1).alias("rank")).unionByName(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents table, drawn to resemble the benchmark; every document has its score."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
