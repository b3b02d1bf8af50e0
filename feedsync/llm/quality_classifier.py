"""A text quality classifier on learned subword vectors.

A word is the mean of the vectors of its hashed parts: the word itself and its character n-grams.  A long word, such as a
paragraph in a script without spaces, counts as one word for each of its slices.  Of word pairs, those
of a word with itself share one vector, which shows texts that stutter.  A document is the
mean of its words and such pairs, and a softmax layer gives the probability of each label.  Vectors and layer are
learned together by stochastic gradient descent.

Training takes at most ``examples`` labelled documents (the default is enough for two labels), chosen
by a hash of their ids.  They are turned into sparse features on the executors.  Scoring needs one number per word,
so each task reads its texts once.

Defined results: null, empty and blank texts get the score of a document without words; null labels are left out; of a
repeated ``doc_id`` the highest label counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.text import WordCache, documents
from feedsync.session import prepare_session

BUCKETS = 1 << 16
#: Labelled documents to learn from, at most.
EXAMPLES = 2000
#: Longer words are cut into slices with so many n-grams of each length.
SLICE = 64
#: Stands for a pair of equal words; no word holds a space.
TWICE = b"twice "


class Model(NamedTuple):
    vectors: np.ndarray  # BUCKETS x size
    layer: np.ndarray  # size x labels
    bias: np.ndarray


def slices(word: bytes) -> list[bytes]:
    """A word, or the slices of a long one, each after a space; together they have the n-grams of the whole."""
    if len(word) <= SLICE:
        return [word]
    marked = b"<" + word + b">"
    return [b" " + marked[at : at + SLICE + 3] for at in range(0, len(marked) - 2, SLICE)]


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text in lower case, long ones in slices, and the mark of a pair for each word that repeats the one before."""
    words = (text or b"").lower().split()
    pairs = [TWICE] * sum(map(eq, words, words[1:]))
    if max(map(len, words), default=0) > SLICE:
        words = [part for word in words for part in slices(word)]
    return words + pairs


def word_parts(word: bytes) -> list[int]:
    """Buckets of a word or slice and of its n-grams of three and four bytes."""
    marked = word[1:] if word.startswith(b" ") else b"<" + word + b">"
    grams = [marked[i : i + n] for n in (3, 4) for i in range(min(SLICE, len(marked) - n + 1))]
    return [crc32(part) % BUCKETS for part in (word, *grams)]


def features(text: bytes | None, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights, which sum to 1."""
    words = Counter(words_of(text))
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    parts = [cache[word] for word in words]
    shares = np.repeat([n / len(p) for n, p in zip(words.values(), parts, strict=True)], [len(p) for p in parts])
    buckets, at = np.unique(np.fromiter(chain.from_iterable(parts), np.int64), return_inverse=True)
    return buckets, (np.bincount(at, shares) / words.total()).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 12, rate: float = 2.0) -> Model:
    """Learn from (label, buckets, weights); the same examples in the same order give the same model."""
    rng = np.random.default_rng(0)
    labels = 2
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    layer, bias = rng.normal(0, 0.3, (size, labels)).astype(np.float32), np.zeros(labels, np.float32)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, buckets, weights = examples[i]
            mean = weights @ vectors[buckets]
            error = softmax(mean @ layer + bias)
            error[label] -= 1
            now = rate * (1 - step / steps)
            back = layer @ error
            layer -= now * 0.1 * np.outer(mean, error)
            bias -= now * 0.1 * error
            vectors[buckets] -= now * np.outer(weights * len(buckets) ** 0.5, back)
            step += 1
    return Model(vectors, layer, bias)


def labelled_examples(docs: DataFrame, labels: DataFrame, examples: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Features of at most ``examples`` labelled documents, gathered from the executors."""
    prepare_session(docs.sparkSession)
    marked = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).withColumnRenamed("doc_id", "chosen_id")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(word_parts, 50_000)
        for batch in batches:
            found = [features(text.as_py(), cache) for text in batch.column(2)]
            columns = [pa.array([x.astype(t).tobytes() for x in side], pa.binary())
                       for side, t in zip(zip(*found, strict=True), (np.int32, np.float32), strict=True)] if found else [pa.array([], pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "label", "buckets", "weights"])

    # At most ``examples`` ids: small enough for every task.
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("doc_id", "label", F.col("text").cast("binary"))
    rows = texts.mapInArrow(featurise, "doc_id long, label int, buckets binary, weights binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["buckets"]))
    return [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["weights"], np.float32)) for r in rows]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``: the probability of label 1.  An own column of that name is replaced."""
    prepare_session(docs.sparkSession)
    difference = model.layer[:, 1] - model.layer[:, 0]
    parts = docs.sparkSession.sparkContext.broadcast((model.vectors @ difference).astype(np.float64))
    bias = float(model.bias[1] - model.bias[0])
    docs = docs.drop("score")
    text = docs.columns.index("text")

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_part = parts.value.tolist()

        def of_word(word: bytes) -> float:
            own = word_parts(word)
            return sum(map(of_part.__getitem__, own)) / len(own)

        cache = WordCache(of_word)
        for batch in batches:
            logits = []
            for value in batch.column(text).cast(pa.binary()):
                words = words_of(value.as_py())
                logits.append(bias + sum(map(cache.__getitem__, words)) / max(1, len(words)))
            chance = 1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "score"])

    return docs.mapInArrow(scores, docs.withColumn("score", F.lit(0.0)).schema)


def quality_model(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """A model of ``labels`` (doc_id, label 0 or 1) over the texts of ``docs``."""
    return train(labelled_examples(docs, labels, examples))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, which training never sees."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1, F.lit(False))


def _trained(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))


def drop_low_quality(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that a model of the folder's labels finds good, with all their columns."""
    own = "score"
    while own in docs.columns:
        own = "_" + own
    kept = docs.withColumnRenamed("score", own) if "score" in docs.columns else docs
    model = _trained(docs.sparkSession, docs, folder)
    return score(kept, model).filter("score >= 0.5").drop("score").toDF(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the table: doc_id, held_out, score and predicted label."""
    docs = documents(spark, folder).select("doc_id", "text")
    return score(docs, _trained(spark, docs, folder)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
