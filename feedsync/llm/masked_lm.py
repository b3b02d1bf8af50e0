"""Language-model scores: how well each word of a text fits between its neighbours.

A small network looks at the words on both sides of a place and predicts the word there, in two steps: the word's class, then
the word within its class.  The sum of the log-probabilities of all words is the text's pseudo-likelihood.  Frequent words are
predicted one by one; each has a cell of its own.  The others share cells by ending and hash, and within a cell a word has
its share of the corpus count.

Words are known by a 64-bit hash, and two with one hash count as the same.  Word counts and training cover the whole corpus.
Counts of frequent words are at hand in every task; those of all others are joined to the texts that hold them.  Each task trains
on its own texts, from the same start, and the resulting parameters are averaged by number of words.

Defined results: null, empty and blank texts have no words, a sum of 0 and no mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.text import WordCache, documents, settle
from feedsync.session import prepare_session

#: Classes, and cells in each.
CLASSES = CELLS = 32
#: The first classes are for words with a cell of their own; in the others, words share cells.
OWN_CLASSES = 16
#: Words with at least this share of all words have their counts in every task (so there are 50,000 at most).
FREQUENT = 1 / 50_000
#: Neighbours looked at, by distance.
WINDOW = (-2, -1, 1, 2)
REACH = max(WINDOW)
HIDDEN = 16
#: Cell of the places between texts.
OUTSIDE = CLASSES * CELLS
BATCH = 4096
RATE = 3.0


class Words(NamedTuple):
    """Hashes of frequent words (sorted) with their cells and log-counts, and the number of words in each cell."""

    hashes: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, log-share of the cell (less the log-count of a word that isn't frequent) and whether the word is frequent."""
        at = np.searchsorted(self.hashes, words)
        at[at == len(self.hashes)] = 0
        frequent = self.hashes[at] == words if len(self.hashes) else np.zeros(len(words), bool)
        cells, counts = shared_cells(words), np.zeros(len(words))
        cells[frequent], counts[frequent] = self.cells[at[frequent]], self.counts[at[frequent]]
        return cells, counts - np.log(self.sums[cells]), frequent


def word_hash(word: bytes) -> int:
    """A signed 64-bit hash of the word, with a hash of its ending in the lowest byte."""
    return (xxhash.xxh64_intdigest(word) >> 8 << 8 | xxhash.xxh32_intdigest(word[-2:]) & 255) - (1 << 63)


def shared_cells(words: np.ndarray) -> np.ndarray:
    """Cells of words that have none of their own: the class by ending, the place in it by hash."""
    return (OWN_CLASSES + (words & 255) % (CLASSES - OWN_CLASSES)) * CELLS + (words >> 8) % CELLS


def hashed_texts(column: pa.Array, cache: WordCache) -> Iterator[np.ndarray]:
    for text in column:
        words = (text.as_py() or b"").lower().split()
        yield np.fromiter(map(cache.__getitem__, words), np.int64, len(words))


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of the corpus and its number: word (its hash), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, held, size = WordCache(word_hash), [], 0

        def counted():
            return pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], ["word", "n"])

        for batch in batches:
            for words in hashed_texts(batch.column(0), cache):
                held.append(words)
                size += len(words)
                if size > 2_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    texts = docs.select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(counts: DataFrame) -> Words:
    """Frequent words and the sizes of all cells; the most frequent words get cells of their own."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.filter(F.col("n") >= max(1, total * FREQUENT)).toArrow()
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    by_count = np.lexsort((words, -n))[: OWN_CLASSES * CELLS]
    cells = shared_cells(words)
    cells[by_count] = np.arange(len(by_count)) % OWN_CLASSES * CELLS + np.arange(len(by_count)) // OWN_CLASSES
    ending = F.pmod(F.col("word").bitwiseAND(255), F.lit(CLASSES - OWN_CLASSES))
    cell = (ending + OWN_CLASSES) * CELLS + F.pmod(F.shiftright("word", 8), F.lit(CELLS))
    shared = counts.groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(CLASSES * CELLS)
    sums[shared["cell"].to_numpy()] = shared["n"].to_numpy()
    np.subtract.at(sums, shared_cells(words[by_count]), n[by_count])
    sums[cells[by_count]] = n[by_count]
    order = np.argsort(words)
    return Words(words[order], cells[order], np.log(n[order]), np.maximum(sums, 1))


class Network(NamedTuple):
    """Input vectors by distance and cell; output vectors and biases of the classes, and of the cells in each class."""

    inputs: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    cells: np.ndarray
    cell_bias: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray) -> Network:
        """A network whose parameters are parts of one array."""
        shapes = (len(WINDOW), OUTSIDE + 1, HIDDEN), (HIDDEN, CLASSES), (CLASSES,), (CLASSES, HIDDEN, CELLS), (CLASSES, CELLS)
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        return cls(*(part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes, strict=True)))


def start_parameters(sums: np.ndarray) -> np.ndarray:
    """Small random vectors; biases start as log-shares, the best guess without neighbours."""
    rng, by_class = np.random.default_rng(0), sums.reshape(CLASSES, CELLS)
    inputs, classes, cells = len(WINDOW) * (OUTSIDE + 1) * HIDDEN, HIDDEN * CLASSES, CLASSES * HIDDEN * CELLS
    shares = np.log(by_class.sum(1) / sums.sum()), np.log(by_class / by_class.sum(1, keepdims=True)).ravel()
    parts = rng.normal(0, 0.1, inputs), rng.normal(0, 0.1, classes), shares[0], rng.normal(0, 0.1, cells), shares[1]
    return np.concatenate(parts).astype(np.float32)


def stretches(cells: np.ndarray) -> Iterator[np.ndarray]:
    """``cells`` in parts of up to BATCH places, each with the neighbours that its ends need."""
    padded = np.pad(cells, REACH, constant_values=OUTSIDE)
    for at in range(0, len(cells), BATCH):
        yield padded[at : at + BATCH + 2 * REACH]


def seen_from(part: np.ndarray, network: Network) -> np.ndarray:
    """What the neighbours say about each place of a stretch."""
    places = len(part) - 2 * REACH
    return sum(table.take(part[REACH + d : REACH + d + places], 0) for table, d in zip(network.inputs, WINDOW, strict=True))


def by_class(cells: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The places with a word, those of one class together, and where each class's places are among them."""
    kinds = cells // CELLS
    ends = np.cumsum(np.bincount(kinds, minlength=CLASSES + 1))[:CLASSES].tolist()
    parts = [(kind, slice(start, end)) for kind, (start, end) in enumerate(zip([0, *ends], ends, strict=False)) if end > start]
    return np.argsort(kinds.astype(np.int16), kind="stable")[: ends[-1]], parts


def exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``scores`` turned into their exponentials, kept within what 32 bits can hold, and the sum of each row."""
    np.clip(scores, -80, 80, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def errors(scores: np.ndarray, right: np.ndarray, rate: float) -> np.ndarray:
    """How far the chances that follow from ``scores`` are from the right answers, times the rate."""
    chances, sums = exponentials(scores)
    chances *= (rate / sums)[:, None]
    chances[np.arange(len(right)), right] -= rate
    return chances


def train(flat: np.ndarray, texts: Iterator[np.ndarray]) -> tuple[np.ndarray, int]:
    """Parameters after one pass over texts, given as arrays of cells with OUTSIDE between them, and the number of words."""
    flat, seen = flat.copy(), 0
    network = Network.of(flat)
    for part in (part for cells in texts for part in stretches(cells)):
        cells = part[REACH : len(part) - REACH]
        order, parts = by_class(cells)
        near, (kinds, places) = seen_from(part, network).take(order, 0), np.divmod(cells[order], CELLS)
        rate = np.float32(RATE / BATCH**0.5 / max(len(order), 32) ** 0.5)
        error = errors(near @ network.classes + network.class_bias, kinds, rate)
        back = error @ network.classes.T
        np.subtract(network.classes, near.T @ error, out=network.classes)
        np.subtract(network.class_bias, error.sum(0), out=network.class_bias)
        for kind, at in parts:
            table = network.cells[kind]
            error = errors(near[at] @ table + network.cell_bias[kind], places[at], rate)
            back[at] += error @ table.T
            table -= near[at].T @ error
            network.cell_bias[kind] -= error.sum(0)
        # All places with one cell change its vectors together.
        by_cell = np.argsort(part.astype(np.int16), kind="stable")
        starts = np.flatnonzero(np.diff(part[by_cell], prepend=-1))
        for table, d in zip(network.inputs, WINDOW, strict=True):
            spread = np.zeros((len(part), HIDDEN), np.float32)
            spread[order + REACH + d] = back
            table[part[by_cell[starts]]] -= np.add.reduceat(spread.take(by_cell, 0), starts)
        seen += len(order)
    return flat, seen


def log_chances(flat: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log-probability of the cell at each place, given its neighbours; 0 at places OUTSIDE."""

    def chosen(scores, right):
        own = scores[np.arange(len(right)), right]
        return own - np.log(exponentials(scores)[1])

    network, out = Network.of(flat), np.zeros(len(texts))
    for n, part in enumerate(stretches(texts)):
        cells = part[REACH : len(part) - REACH]
        order, parts = by_class(cells)
        near, (kinds, places) = seen_from(part, network).take(order, 0), np.divmod(cells[order], CELLS)
        found = chosen(near @ network.classes + network.class_bias, kinds)
        for kind, at in parts:
            found[at] += chosen(near[at] @ network.cells[kind] + network.cell_bias[kind], places[at])
        out[n * BATCH + order] = found
    return out


def train_everywhere(docs: DataFrame, words) -> np.ndarray:
    """One pass over all texts: every task trains alone, and the parameters are averaged."""
    start = start_parameters(words.value.sums)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(word_hash)

        def texts():
            held, size = [], 0
            for batch in batches:
                for found in hashed_texts(batch.column(0), cache):
                    held += words.value.look_up(found)[0], np.full(REACH, OUTSIDE)  # keeps texts apart
                    size += len(found)
                    if size > 50_000:
                        yield np.concatenate(held)
                        held, size = [], 0
            if size:
                yield np.concatenate(held)

        flat, seen = train(start, texts())
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * float(seen), pa.float64()),
                                              pa.array(np.full(len(flat), seen))], ["at", "weighted", "seen"])

    texts = docs.select(F.col("text").cast("binary"))
    means = texts.mapInArrow(learn, "at int, weighted double, seen long").groupBy("at").agg((F.sum("weighted") / F.sum("seen")).alias("mean"))
    rows = means.toArrow()  # one row for each parameter
    flat = start
    flat[rows["at"].to_numpy()] = rows["mean"].to_numpy()
    return flat


def score_texts(docs: DataFrame, words, flat: np.ndarray) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, known (the sum without the log-counts of rarer words) and those words."""
    shared = docs.sparkSession.sparkContext.broadcast(flat)

    def scored(ids: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        gaps = np.full(REACH, OUTSIDE)
        cells, shares, frequent = words.value.look_up(np.concatenate(texts))
        ends = np.cumsum(sizes)
        apart = np.concatenate([p for end, n in zip(ends, sizes, strict=True) for p in (cells[end - n : end], gaps)])
        sums = np.concatenate([[0.0], np.cumsum(log_chances(shared.value, apart)[apart != OUTSIDE] + shares)])
        totals = [float(sums[end] - sums[end - n]) for end, n in zip(ends, sizes, strict=True)]
        rarer = [np.unique(t[~frequent[end - n : end]], return_counts=True) for t, end, n in zip(texts, ends, sizes, strict=True)]
        places = pa.array(np.concatenate([[0], np.cumsum([len(w) for w, _ in rarer])]), pa.int32())
        items = pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*rarer, strict=True)], ["word", "times"])
        columns = [ids, pa.array(sizes, pa.int64()), pa.array(totals), pa.ListArray.from_arrays(places, items)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "known", "rarer"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(word_hash)
        for batch in batches:
            held, first, size = [], 0, 0
            for n, found in enumerate(hashed_texts(batch.column(1), cache), 1):
                held.append(found)
                size += len(found)
                if size > 50_000 or n == len(batch):
                    yield scored(batch.column(0)[first:n], held)
                    held, first, size = [], n, 0

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, n_words long, known double, rarer array<struct<word: long, times: long>>")


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Train on ``docs`` and score each: doc_id, n_words, log_likelihood (the sum) and mean_log_likelihood."""
    prepare_session(docs.sparkSession)
    counts = settle(count_words(docs), "words")
    words = docs.sparkSession.sparkContext.broadcast(learn_words(counts))
    scored = score_texts(docs, words, train_everywhere(docs, words))
    # Ids may repeat, so rows get numbers, which stay the same once they are stored.
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rarer = scored.select("row", F.inline("rarer")).join(counts, "word")
    rest = rarer.groupBy("row").agg(F.sum(F.col("times") * F.log("n")).alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rarer").join(rest, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole documents table, under a model of the same table."""
    return pseudo_likelihood(documents(spark, folder))
