"""Near duplicates: groups of documents linked by a high Jaccard similarity of their word shingles.

The join is exact (no link is missed by chance) and works in four steps:

1. Every text becomes a set of hashed shingles.  Equal sets are folded into one node.
2. Similar sets share some of their first shingles in any common order, the more the longer these prefixes are.  First, in
   the order of their hashes, two sets must share about half of prefixes that hold twice as much as may differ.
   Shingles found in one prefix only can't be shared; of the others, each set keeps its rarest, as many as could be
   missing plus one.  Sets that keep a shingle in common are candidates.  So passages
   which many documents quote bring together only documents that consist of such passages.
3. Connected candidates are searched together as a T-occurrence problem, by DivideSkip: a
   document needs at least T of its shingles in another; the short inverted lists are heap-merged
   for documents that can still reach T, and the long lists are binary-probed for those only.
   Large families of candidates are split into blocks, and each pair of blocks is one search.
4. Links, as few as connect a group, become components.

Sets are known by 64-bit hashes: N distinct sets have a chance of about N^2 / 2^65 that two are mixed up.

Defined results: a null or empty text, or one without words, has no shingles and no links;
a text of fewer words than a shingle is one shingle.  Rows that repeat a ``doc_id`` are looked at
one by one and all returned; a component's id is its smallest ``doc_id`` that isn't null.  When near duplicates are dropped,
a row is known by its ``doc_id`` and text together: other texts under the same id stay.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.graph import components
from feedsync.llm.text import documents, hash_windows, hash_words, probably_in, settle, word_hash_cache
from feedsync.session import prepare_session

#: Shingles of the documents in one block of a search.
BLOCK_SHINGLES = 1_000_000


def shingle_set(text: bytes | None, words: int, cache) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    return np.unique(hash_windows(hash_words(found, cache), min(words, len(found))))


def required_overlap(sizes: int, percent: int) -> int:
    """Least shared elements of two sets, given the sum of their sizes: 100 * shared >= percent * union."""
    return -(-percent * sizes // (100 + percent))


def _bytes(docs: DataFrame, *columns: str | Column) -> DataFrame:
    return docs.select(*columns, F.col("text").cast("binary").alias("text"))


def prefix_overlap(size: int, percent: int) -> int:
    """Shingles that the prefix of a set of this size shares with that of any similar set as large."""
    return size * (100 - percent) // 100 + 1


def shingle_prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, node (hash of the set), prefix (first shingles), needed (in common)."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_hash_cache()
        for batch in batches:
            sizes, nodes, firsts, needed = [], [], [], []
            for text in batch.column(2):
                hashes = shingle_set(text.as_py(), words, cache)
                n = len(hashes)
                least = -(-percent * n // 100)  # also the least size of a similar set
                sizes.append(n)
                nodes.append(node_of(hashes))
                firsts.append(hashes[: n - least + prefix_overlap(n, percent)].view(np.int64))
                needed.append(prefix_overlap(least, percent))
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                       pa.array(firsts, pa.list_(pa.int64())), pa.array(needed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "node", "prefix", "needed"])

    schema = "doc_id long, text_hash long, n_shingles long, node long, prefix array<long>, needed int"
    return _bytes(docs, "doc_id", F.xxhash64("text").alias("text_hash")).mapInArrow(prefixes, schema)


def node_of(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def search(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that connect all sets linked by similarity.

    Sets are taken from small to large, and each looks for earlier ones.  Sets already known to be
    connected aren't compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    if len(order) < 2:
        return []
    # Inverted lists as slices of one array: the positions that hold each shingle, ascending.
    holders = np.repeat(np.arange(len(order)), sizes)
    elements = np.concatenate([sets[i] for i in order])
    by_element = np.argsort(elements, kind="stable")
    lists = holders[by_element]
    starts_new = np.r_[True, np.diff(elements[by_element]) != 0]
    first = np.maximum.accumulate(np.where(starts_new, np.arange(len(lists)), 0))
    begin, end = np.empty_like(first), np.empty_like(first)
    begin[by_element], end[by_element] = first, np.arange(len(lists))  # of the list as it is before this set joins it
    parent = list(range(len(order)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links, at = [], 0
    for x, size in enumerate(sizes.tolist()):
        b, e = begin[at : at + size], end[at : at + size]
        at += size
        some = e > b
        need = -(-percent * size // 100)  # the other set is no larger
        if np.count_nonzero(some) < need:
            continue
        b, e = b[some], e[some]
        shortest = np.argsort(e - b, kind="stable")
        b, e = b[shortest].tolist(), e[shortest].tolist()
        short = len(b) - need + 1
        merged = heapq.merge(*(lists[i:j].tolist() for i, j in zip(b[:short], e[:short], strict=True)))
        for y, hits in groupby(merged):
            least = required_overlap(size + int(sizes[y]), percent)
            if sizes[y] * 100 < percent * size or root(x) == root(y):
                continue
            shared, left = sum(1 for _ in hits), len(b) - short
            for i, j in zip(b[short:], e[short:], strict=True):
                if shared >= least or shared + left < least:
                    break
                left -= 1
                k = bisect_left(lists, y, i, j)
                shared += k < j and lists[k] == y
            if shared >= least:
                parent[root(x)] = root(y)
                links.append((order[x], order[y]))
    return links


def candidate_families(sets: DataFrame) -> DataFrame:
    """Nodes that share a rare shingle with another: node, family, n_shingles and a document that has the set."""
    nodes = sets.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    distinct = sets.select("node", "prefix", "needed").dropDuplicates(["node"])
    holders, own = Window.partitionBy("shingle"), Window.partitionBy("node")
    repeated = (
        distinct.select("node", "needed", F.explode("prefix").alias("shingle"))
        .withColumn("holders", F.count("*").over(holders))
        .filter("holders > 1")
    )
    rarest = (
        repeated.withColumn("repeated", F.count("*").over(own))
        .withColumn("rank", F.row_number().over(own.orderBy("holders", "shingle")))
        .filter("rank <= repeated - needed + 1")
    )
    found = components(rarest.select(F.col("node").alias("a"), F.min("node").over(holders).alias("b")))
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    return nodes.join(members, "node").withColumnRenamed("root", "family")


def similar_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between nodes, enough to connect all that are linked."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    wanted = placed.select(F.col("doc_id").alias("wanted_id"), "node", "family", "blocks", "block")
    texts = _bytes(docs, "doc_id").filter(probably_in(wanted.select("wanted_id"), F.col("doc_id")))
    found = texts.join(wanted, texts.doc_id.eqNullSafe(wanted.wanted_id)).drop("doc_id", "wanted_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = found.select("text", "node", "family", "block", other).select(
        "text", "node", "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_hash_cache()

        def rows():
            for batch in batches:
                names = ("family", "one", "two", "node", "text")
                yield from zip(*(batch.column(name).to_pylist() for name in names), strict=True)

        for _, group in groupby(rows(), key=lambda row: row[:3]):
            sets = {}
            for *_, node, text in group:
                hashes = shingle_set(text, words, cache)
                if node_of(hashes) == node:  # else another text under the same doc_id
                    sets[node] = hashes
            nodes = list(sets)
            links = [(nodes[i], nodes[j]) for i, j in search(list(sets.values()), percent)]
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["family", "one", "two"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def _rooted(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_shingles and root, which is the same all over a component."""
    prepare_session(docs.sparkSession)
    sets = settle(shingle_prefixes(docs, words, percent), "shingles")
    families = settle(candidate_families(sets), "families")
    linked = components(similar_links(docs, families, words, percent))
    named = sets.select("doc_id", "text_hash", "n_shingles", "node").join(linked, "node", "left")
    return named.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    Two documents link when ``100 * shared >= percent * union`` of their shingles of ``words`` words.
    """
    named = _rooted(docs, words, percent)
    smallest = named.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    alone = F.col("n_shingles") == 0
    return named.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each component: the one with the smallest doc_id (null comes last)."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    named = _rooted(docs, words, percent).filter("n_shingles > 0").select("root", row.alias("row"))
    stays = named.groupBy("root").agg(F.min("row").alias("stays"))
    gone = named.join(stays, "root").filter("row <> stays").select(F.col("row.doc_id").alias("gone_id"), F.col("row.text_hash").alias("gone_text"))
    same = docs.doc_id.eqNullSafe(gone.gone_id) & (F.xxhash64(docs.text) == gone.gone_text)
    return docs.join(gone.distinct(), same, "left_anti")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the whole documents table: three-word shingles, nine tenths shared."""
    return near_duplicates(documents(spark, folder), words=3, percent=90)
