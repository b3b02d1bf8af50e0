"""Words, their hashes and tables kept on shared storage: what the corpus operators have in common."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.session import new_work_dir, prepare_session

CACHED_WORDS = 400_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder, on a session whose executors can import this package."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it from there.

    Later steps then start from files that survive a lost executor, instead of from
    everything that led to them.
    """
    prepare_session(df.sparkSession)
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the filter that ``probably_in`` hands to every task (16 MB).
FILTER_BITS = 1 << 27


def probably_in(keys: DataFrame, key: Column) -> Column:
    """Whether ``key`` may be in the one column of ``keys``; never false for one that is.

    A filter of fixed size that spares a join most of the rows it would shuffle only to drop them.
    """
    hashed = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS)) + 1
    maps = (
        keys.select(hashed.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, found in zip(maps["part"].to_pylist(), maps["bits"].to_pylist(), strict=True):
        bits[part - 1] = np.frombuffer(found, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def test(bit):
        place = bit.to_numpy()
        return pd.Series(shared.value[place >> 3] >> (place & 7) & 1 == 1)

    return test(F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))


class WordCache(dict):
    """What ``compute(word)`` gives, kept for recent words.

    It is emptied when full, so that a corpus of endless new words can't fill a worker's memory.
    """

    def __init__(self, compute, limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def hash_words(words: list[bytes], cache: WordCache) -> np.ndarray:
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def word_hash_cache() -> WordCache:
    return WordCache(xxhash.xxh64_intdigest)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out
