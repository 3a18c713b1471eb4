"""The best documents for every item of a query set, by a dual-tree search.

Documents and items are vectors over the items' terms, and a score is their inner
product. Both sides form trees whose nodes hold the greatest value of each
coordinate below them. The product of two such nodes bounds every score between
them, so pairs that can't reach any item's weakest kept score are passed over as a
whole. No score is approximate.

A score is BM25 in whole numbers: a term's weight is 1000 times its inverse document
frequency, rounded down, and its share in a document is out of a million.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rotorcast.llm.common import in_blocks, letter_words, map_arrow, stored, text_slices

#: Words of items searched at once (or one item).
BLOCK_WORDS = 20_000
#: Values of the document vectors held at once in a task.
CELLS = 1 << 23
#: Documents and items below a leaf.
DOCUMENT_LEAF, ITEM_LEAF = 64, 8
#: Documents searched first; the scores found there let the others be passed over sooner.
FIRST = 4096


class Terms(dict):
    """Numbers of terms; -1 for all others."""

    def __missing__(self, term: bytes) -> int:
        return -1


def count_terms(docs: DataFrame, terms: Terms) -> DataFrame:
    """``doc_id``, ``n`` (terms in the whole text, with repeats), and ``terms`` and ``times`` of those among ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            for part, texts in text_slices(batch):
                split = [letter_words(t) for t in texts]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                found = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
                own = np.repeat(np.arange(len(split)) * len(number), sizes)
                pairs, times = np.unique((own + found)[found >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(split) + 1) * len(number)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (pairs % max(len(number), 1), times)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_arrow(rows, work, "doc_id long, n long, terms array<int>, times array<int>")


@dataclass
class Node:
    """``rows`` of a table, the greatest value of each of its columns among them, and the nodes they are cut into."""

    rows: np.ndarray
    top: np.ndarray
    parts: list[Node]
    columns: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
        """Halve the rows at the column that tells them apart most, down to ``leaf`` rows."""
        rows = np.arange(len(values)) if rows is None else rows
        own = values[rows]
        parts = []
        if len(rows) > leaf:
            order = np.argsort(own[:, own.var(0, dtype=np.float32).argmax()], kind="stable")
            parts = [cls.build(values, leaf, rows[half]) for half in np.array_split(order, 2)]
        top = np.maximum(*(p.top for p in parts)) if parts else own.max(0)
        return cls(rows, top, parts, np.flatnonzero(top))


class Best:
    """The ``k`` best documents of each item so far, ties to the smaller id.

    ``least`` is a score that each item's kept documents must reach.
    """

    def __init__(self, items: np.ndarray, k: int, least: np.ndarray) -> None:
        self.items, self.least = items, np.maximum(least, 1)
        self.scores = np.zeros((len(items), k), np.int64)
        self.ids = np.zeros((len(items), k), np.int64)
        self.tree = Node.build(items, ITEM_LEAF)

    def weakest(self, node: Node) -> int:
        return np.maximum(self.scores[node.rows, -1], self.least[node.rows]).min()

    def add(self, ids: np.ndarray, documents: np.ndarray) -> None:
        """Compare all items with ``documents``, a row of term values each."""
        tree = Node.build(documents, DOCUMENT_LEAF)
        todo = [(self.bound(self.tree, tree), self.tree, tree)]
        while todo:
            bound, items, docs = todo.pop()
            if bound < self.weakest(items):
                continue
            if not items.parts and not docs.parts:
                self.score(items, docs, ids, documents)
                continue
            pairs = [(i, d) for i in items.parts or [items] for d in docs.parts or [docs]]
            # The most promising pair comes next, as it raises the weakest scores.
            todo += sorted(((self.bound(i, d), i, d) for i, d in pairs), key=lambda pair: pair[0])

    @staticmethod
    def bound(items: Node, docs: Node) -> int:
        return int(items.top[items.columns] @ docs.top[items.columns])

    def score(self, items: Node, docs: Node, ids: np.ndarray, documents: np.ndarray) -> None:
        columns = items.columns
        found = self.items[np.ix_(items.rows, columns)] @ documents[np.ix_(docs.rows, columns)].T
        scores = np.concatenate([self.scores[items.rows], found], axis=1)
        names = np.concatenate([self.ids[items.rows], np.broadcast_to(ids[docs.rows], found.shape)], axis=1)
        order = np.lexsort((names, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[items.rows], self.ids[items.rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)


def best_of(vectors: DataFrame, items: np.ndarray, k: int, documents: int, terms: int, least: np.ndarray) -> DataFrame:
    """``number``, ``doc_id`` and ``score``: each task's ``k`` best documents for each row of ``items``.

    ``documents`` and ``terms`` are the numbers of documents with terms and of all
    their terms. Scores below ``least`` may be missing.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((items, least))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, width = Best(shared.value[0], k, shared.value[1]), shared.value[0].shape[1]
        for batch in batches:
            for start in range(0, batch.num_rows, max(CELLS // width, 1)):
                part = batch.slice(start, max(CELLS // width, 1))
                n, term, times = part.column("n").to_numpy(), part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(len(n)), np.diff(term.offsets.to_numpy()))
                length = 25 + 75 * n * documents // terms
                values = np.zeros((len(n), width), np.int64)
                values[rows, term.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * length[rows])
                best.add(part.column("doc_id").to_numpy(), values)
        number, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(best.ids[number, place]), pa.array(best.scores[number, place])], ["number", "doc_id", "score"])

    return map_arrow(vectors.where("doc_id IS NOT NULL AND size(terms) > 0"), work, "number long, doc_id long, score long")


def rank_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame | None:
    """The ``k`` best documents of each of ``items``, or None where no term occurs."""
    counted = [Counter(letter_words((r["text"] or "").encode())) for r in items]
    terms = Terms((t, i) for i, t in enumerate(sorted(set().union(*counted))))
    vectors = stored(count_terms(docs, terms), "ranked-search")
    documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not total or not terms:
        return None
    values = np.zeros((len(items), len(terms)), np.int64)
    for i, found in enumerate(counted):
        for term, times in found.items():
            values[i, terms[term]] = times
    # One row per term of the block.
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    values *= np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))], np.int64)

    least = np.zeros(len(items), np.int64)
    first = best_of(vectors.limit(FIRST), values, k, documents, total, least).groupBy("number").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    for row in first.where(F.col("n") == k).collect():
        least[row["number"]] = row["least"]
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = best_of(vectors, values, k, documents, total, least).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "number long, item_id long")
    return ranked.join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score")


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for every one of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the highest scores
    first, equal ones by ``doc_id``, and none of zero. Terms are runs of letters,
    digits and characters beyond ASCII, with A-Z in lower case; repeated terms of an
    item count repeatedly. NULL and empty texts have no terms and no rank. Rows with
    the same id are ranked each on their own; documents without an id count for the
    terms' weights but are not ranked. Empty tables give no rows.

    Items are searched in blocks of about ``BLOCK_WORDS`` words; each block reads the
    documents anew and holds one number per term and item in memory.
    """
    blocks = in_blocks(items.select(F.col("item_id").cast("long"), "text"), lambda r: len(r["text"] or "") // 4, BLOCK_WORDS)
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in blocks:
        found = rank_block(docs, block, k)
        if found is not None:
            ranked = ranked.unionByName(stored(found, "ranked-search"))
    return ranked
