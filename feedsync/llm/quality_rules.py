"""Quality rules: limits on the form of a text, and a perplexity that is usual for its language.

Rules of form count words, symbols, repeated lines and repeated passages.  Perplexity comes from a modified Kneser-Ney model of runs
of four characters.  Characters are classed (letters without case, digits, kinds of punctuation, groups of other letters), so there
are 64**4 different runs at most: the counts cover every text, nothing is cut, and the model still fits every task at any corpus
size.  A run's hash is its four classes packed into 24 bits, and the model is a set of arrays sorted by these hashes.

A document is rejected when its mean log-probability a character lies outside a band around the quartiles of its language, taken
over all documents that pass the rules of form.  Text that is too predictable is as suspect as text that is too odd.

Defined results: null texts and texts without words have no words and fail; a null ``lang`` is a language of its own; repeated rows
are judged and counted each; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.text import WordCache, documents, hash_windows, hash_words, settle, word_hash_cache
from feedsync.session import prepare_session

ORDER = 4
BITS = 6
CLASSES = 1 << BITS
#: Characters looked at together.
SLICE = 1 << 20
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 10
#: Highest share of words in repeated five-word windows, in percent.
MOST_REPEATED = 20
WINDOW = 5
#: How far a band reaches beyond the quartiles, in distances between them, and at least, in nats a character.
REACH, LEAST_REACH = 4.0, 0.02
#: Bins to a nat in which the quartiles are found.
BINS = 1000

MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "surprise": pa.float64(),
}


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    points = np.arange(0x110000)
    classes = (CLASSES // 2 + points % (CLASSES // 2)).astype(np.uint32)  # upper and lower case are mostly 32 apart
    kinds = {" ": 0, "0123456789": 27, ".,;:!?": 28, "'\"()[]{}-": 29, "#*$%&|<>/\\=+_~^@`": 30}
    classes[:128] = 31
    for characters, kind in kinds.items():
        classes[[ord(c) for c in characters]] = kind
    for start in b"Aa":
        classes[start : start + 26] = np.arange(1, 27)
    return classes


def runs_of(words: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of the run of ORDER characters that ends at each character of the words joined by spaces, in parts."""
    text = b" ".join(words).decode("utf-8", "replace")
    before = np.zeros(ORDER - 1, np.uint32)
    for at in range(0, len(text), SLICE):
        points = np.frombuffer(text[at : at + SLICE].encode("utf-32-le", "surrogatepass"), "<u4")
        classes = np.concatenate([before, character_classes()[points]])
        before = classes[-(ORDER - 1) :]
        packed = classes[: len(points)].copy()
        for n in range(1, ORDER):
            packed <<= BITS
            packed |= classes[n : n + len(points)]
        yield packed


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's counts."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of characters occurs in all texts: run, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held, size = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0

        def merged():
            found, times = np.unique(np.concatenate([*held, keys[:0]]), return_counts=True)
            return summed(np.concatenate([keys, found]), np.concatenate([counts, times]))

        for batch in batches:
            for text in batch.column(0):
                for part in runs_of((text.as_py() or b"").split()):
                    held.append(part)
                    size += len(part)
                if size > 4 * SLICE:
                    (keys, counts), held, size = merged(), [], 0
        keys, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts)], ["run", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2, and 3 or more."""
    n = [max(1, int((counts == c).sum())) for c in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(c - (c + 1) * y * n[c] / n[c - 1], 0.1 * c), 0.9 * c) for c in (1, 2, 3))])


class Perplexity:
    """A modified Kneser-Ney model of runs of characters, from the sorted hashes of the longest runs and their counts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        levels = [(runs.astype(np.uint32), counts)]
        for order in range(ORDER - 1, 0, -1):  # shorter runs count by how many different characters they follow
            levels.append(np.unique(levels[-1][0] & np.uint32((1 << BITS * order) - 1), return_counts=True))
        self.levels, lower = [], np.full(1, -np.log(CLASSES))
        for order, (runs, counts) in enumerate(reversed(levels), 1):
            taken = discounts(counts)[np.minimum(counts, 3)]
            contexts, at = np.unique(runs >> BITS, return_inverse=True)
            totals = np.bincount(at, counts, len(contexts))
            left = np.log(np.bincount(at, taken, len(contexts)) / totals)
            if order > 1:
                lower = self.levels[-1][1][np.searchsorted(self.levels[-1][0], runs & np.uint32((1 << BITS * (order - 1)) - 1))]
            chances = np.log((counts - taken) / totals[at] + np.exp(left[at] + lower))
            self.levels.append((runs, chances, contexts, left))

    def log_chances(self, runs: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each run, given those before it."""
        out, open_ = np.zeros(len(runs)), np.arange(len(runs))
        for order in range(ORDER, 0, -1):
            known, chances, contexts, left = self.levels[order - 1]
            runs = runs & np.uint32((1 << BITS * order) - 1)
            at, found = _look_up(known, runs)
            out[open_[found]] += chances[at[found]]
            open_, runs = open_[~found], runs[~found]
            at, found = _look_up(contexts, runs >> BITS)
            out[open_[found]] += left[at[found]]
        out[open_] -= np.log(CLASSES)
        return out


def _look_up(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted array, and whether it is there."""
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    return at, known[at] == keys if len(known) else np.zeros(len(keys), bool)


def repeated_words(words: list[bytes], cache: WordCache) -> int:
    """Words inside windows of WINDOW words that occur twice or more."""
    windows = hash_windows(hash_words(words, cache), WINDOW)
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[at] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((edges.cumsum() > 0).sum())


def measure(text: bytes, model: Perplexity, cache: WordCache) -> tuple:
    """The values named in MEASURES."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    total = size = 0
    for part in runs_of(words):
        runs, times = np.unique(part, return_counts=True)
        total -= float(model.log_chances(runs) @ times)
        size += len(part)
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words, cache),
        total / size if size else None,
    )


def measured(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of ``docs``, and a struct ``measures``, under a model of all its texts."""
    prepare_session(docs.sparkSession)
    counts = count_runs(docs).toArrow()  # 64**4 rows at most
    order = np.argsort(counts["run"].to_numpy())
    model = docs.sparkSession.sparkContext.broadcast(Perplexity(counts["run"].to_numpy()[order], counts["n"].to_numpy()[order]))
    struct = pa.struct(MEASURES.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_hash_cache()
        for batch in batches:
            rows = [measure(text.as_py() or b"", model.value, cache) for text in batch.column(0)]
            found = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), MEASURES.values(), strict=True)], fields=[*struct])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "measures"])

    given = docs.select(F.col("text").cast("binary").alias("_"), *kept)
    names = ", ".join(f"{name}: {'double' if kind == pa.float64() else 'bigint'}" for name, kind in MEASURES.items())
    schema = docs.select(*kept).withColumn("measures", F.lit(None).cast(f"struct<{names}>")).schema
    return given.mapInArrow(scan, schema)


def bands(rated: DataFrame) -> DataFrame:
    """The usual range of each language's perplexity (lang, low, high), as logarithms a character."""
    bins = rated.groupBy("lang", F.round(F.col("measures.surprise") * BINS).alias("bin")).agg(F.count("*").alias("n"))
    language = Window.partitionBy("lang")
    ranked = bins.select("lang", "bin", F.sum("n").over(language.orderBy("bin")).alias("upto"), F.sum("n").over(language).alias("all"))
    quartile = lambda part: F.min(F.when(F.col("upto") >= F.col("all") * part, F.col("bin"))) / BINS
    quartiles = ranked.groupBy("lang").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = F.greatest((F.col("q3") - F.col("q1")) * REACH, F.lit(LEAST_REACH))
    return quartiles.select("lang", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))


def judged(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` (``lang`` among them) of ``docs``, with measures, base_failed and accepted."""
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)
    rated = settle(measured(docs, kept).withColumn("base_failed", failed), "measures")
    usual = settle(bands(rated.filter("not base_failed")), "bands").withColumnRenamed("lang", "language")
    joined = rated.join(usual, F.col("lang").eqNullSafe(F.col("language")), "left")
    fits = F.coalesce(F.col("measures.surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return joined.withColumn("accepted", ~F.col("base_failed") & fits).drop("language", "low", "high")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules find in each document of the whole table, and whether it is kept."""
    found = judged(documents(spark, folder), ["doc_id", "lang"])
    counted = [F.col(f"measures.{name}") for name in MEASURES]
    return found.select("doc_id", *counted[:-1], "base_failed", F.col("accepted").alias("kept"), counted[-1])
