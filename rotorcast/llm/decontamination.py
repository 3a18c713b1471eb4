"""Passages of test items in training texts, found with an FM-index per shard.

A shard is some megabytes of documents. Its index holds the words' Burrows-Wheeler
transform as a wavelet tree and a sample of the suffixes' positions, and is stored,
so that further test sets need no second look at the texts. Every window of an item
is searched backwards, word by word; what is found becomes spans to remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.config import ship_package
from rotorcast.llm.common import WORD_BYTES, in_blocks, letter_words, map_arrow, stored, text_slices

#: Every so many words the position of a suffix is kept.
SAMPLED = 8
#: Words of test items searched at once (or one item).
BLOCK_WORDS = 200_000

INDEX = "shard long, doc_ids array<long>, hashes array<long>, words array<int>, texts array<int>, sizes binary, vocabulary binary, levels binary, marks binary, samples binary"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` (from 0) in the order of the suffixes that begin there.

    The first sort compares as many symbols as fit into 63 bits. Each further one
    doubles the depth, among suffixes that are still alike.
    """
    n, bits = len(symbols), int(symbols.max(initial=0) + 1).bit_length()
    depth = 63 // bits
    key = np.zeros(n, np.int64)
    for ahead in range(min(depth, n)):
        key[: n - ahead] |= symbols[ahead:] + 1 << bits * (depth - 1 - ahead)
    order = np.argsort(key)
    rank, begins = np.empty(n, np.int64), np.append(True, np.diff(key[order]) != 0)[:n]
    at = np.arange(n)
    while len(at):
        # Suffixes that are alike so far share the rank of their first place.
        rank[order[at]] = np.maximum.accumulate(np.where(begins, at, 0))
        alike = ~(begins & np.append(begins[1:], True))
        at = at[alike]
        rows = order[at]
        ahead = rows + depth
        key = rank[rows] << 32 | np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(key)
        order[at] = rows[by]
        begins = np.append(True, np.diff(key[by]) != 0)[: len(at)]
        depth *= 2
    return order


class Bits:
    """Bit rows with the number of ones before any place."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.zeros(words.shape, np.int64)
        np.cumsum(np.bitwise_count(words[:, :-1]), axis=1, out=self.before[:, 1:])

    @staticmethod
    def pack(bits: np.ndarray) -> bytes:
        """One row of bits, with at least one spare bit behind, in whole 64-bit words."""
        return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").tobytes()

    @classmethod
    def read(cls, data: bytes, size: int) -> Bits:
        return cls(np.frombuffer(data, "<u8").reshape(-1, size // 64 + 1))

    def get(self, row: int, at: np.ndarray) -> np.ndarray:
        return (self.words[row, at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, row: int, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[row, at >> 6] + np.bitwise_count(self.words[row, at >> 6] & low)


@dataclass
class FMIndex:
    """Rows are suffixes in order. Symbol 0 ends a text, words are numbered from 1."""

    levels: Bits
    zeros: np.ndarray
    first: np.ndarray
    marks: Bits
    samples: np.ndarray

    @staticmethod
    def build(words: np.ndarray, sizes: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """Levels, marks and samples for texts of ``sizes`` words each, with words numbered from 1."""
        ends = np.cumsum(sizes + 1) - 1
        # Each end is a symbol of its own while sorting, so no suffix is compared beyond its text.
        symbols = np.insert(words + len(sizes) - 1, np.cumsum(sizes), np.arange(len(sizes)))
        order = suffix_order(symbols)
        symbols = np.maximum(symbols - (len(sizes) - 1), 0)
        symbols[ends] = 0
        before = symbols[order - 1].astype(np.int32)
        marked = (order % SAMPLED == 0) | (before == 0)
        levels = []
        for level in reversed(range(int(words.max(initial=0)).bit_length())):
            bit = (before >> level & 1).astype(bool)
            levels.append(Bits.pack(bit))
            before = np.concatenate([before[~bit], before[bit]])
        return b"".join(levels), Bits.pack(marked), order[marked].astype("<i4").tobytes()

    @classmethod
    def read(cls, levels: bytes, marks: bytes, samples: bytes, texts: int, words: int, distinct: int) -> FMIndex:
        size = texts + words
        tree = Bits.read(levels, size)
        last = np.array([size])
        zeros = np.array([size - int(tree.ones(i, last)[0]) for i in range(len(tree.words))], np.int64)
        index = cls(tree, zeros, np.zeros(distinct + 2, np.int64), Bits.read(marks, size), np.frombuffer(samples, "<i4"))
        symbols = np.arange(distinct + 1)
        index.first[1:] = np.cumsum(index.before(np.full(distinct + 1, size), symbols)[1])
        return index

    def before(self, rows: np.ndarray, symbols: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``symbols``, by default those before each row's suffix, and how often they stand before earlier rows' suffixes."""
        at, start, found = rows, np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        depth = len(self.zeros)
        for level, zeros in enumerate(self.zeros):
            bit = self.levels.get(level, at) if symbols is None else (symbols >> depth - 1 - level & 1).astype(bool)
            ones, ones_before = self.levels.ones(level, at), self.levels.ones(level, start)
            at = np.where(bit, zeros + ones, at - ones)
            start = np.where(bit, zeros + ones_before, start - ones_before)
            found = found << 1 | bit
        return found, at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of ``phrases`` (a row of words each): its phrase and its position."""
        found = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for column in phrases.T[::-1]:
            symbols = column[found]
            low = self.first[symbols] + self.before(low, symbols)[1]
            high = self.first[symbols] + self.before(high, symbols)[1]
            some = high > low
            found, low, high = found[some], low[some], high[some]
        times = high - low
        rows = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
        return np.repeat(found, times), self.positions(rows)

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Where each row's suffix begins: steps back to a sampled one are counted."""
        out, steps, going = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(going):
            known = self.marks.get(0, rows)
            out[going[known]] = self.samples[self.marks.ones(0, rows[known])] + steps
            going, rows = going[~known], rows[~known]
            symbols, earlier = self.before(rows)
            rows, steps = self.first[symbols] + earlier, steps + 1
        return out


def build(docs: DataFrame) -> DataFrame:
    """The stored indexes of all whole texts of ``docs`` (``doc_id``, ``text``), one row per shard.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. NULL and empty texts have none. A text that occurs repeatedly in a shard is
    indexed once. An empty table gives no shards.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in text_slices(batch):
                distinct: defaultdict[bytes, int] = defaultdict(count().__next__)
                text_of = [distinct[t] for t in texts]
                split = [letter_words(t) for t in distinct]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                number: defaultdict[bytes, int] = defaultdict(count(1).__next__)
                words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
                del split
                row = [shard, part.column("doc_id").to_pylist(), part.column("hash").to_pylist(), sizes[text_of], text_of, sizes.astype("<i4").tobytes(), b" ".join(number), *FMIndex.build(words, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array([value], t) for value, t in zip(row, types)], names)
                shard += 1

    names = [part.split()[0] for part in INDEX.split(", ")]
    types = [pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 2, *[pa.binary()] * 5]
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("hash"), F.col("text").cast("binary"))
    return stored(map_arrow(rows, work, INDEX), "phrase-index")


def windows(items: list[tuple[str, str]], width: int) -> dict[tuple[bytes, ...], set[str]]:
    """All runs of ``width`` words of the items, or an item's only words if fewer, and the items that they are from."""
    found = defaultdict(set)
    for item, text in items:
        words = letter_words((text or "").encode())
        for start in range(max(len(words) - width, 0) + 1 if words else 0):
            found[tuple(words[start : start + width])].add(item)
    return found


def search(index: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Where ``items`` (``item_id``, ``text``) occur in the indexed documents.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` and ``items`` for every
    document row. ``spans`` are the words inside any occurrence of ``width``
    consecutive words of an item (an item with fewer is one phrase): ``first`` and
    ``last``, counted from 0, in order and apart from each other. ``items`` has the
    ids, as strings in order, of the items found; rows with the same id are one
    item, and one without an id counts for the spans alone. Items without words are
    found nowhere. Rows with the same ``doc_id`` stay separate.

    Items are searched in blocks of ``BLOCK_WORDS`` words, against all shards each.
    """
    spark = index.sparkSession
    found = None
    for block in in_blocks(items.select(F.col("item_id").cast("string"), "text"), lambda r: len(r["text"] or "") // 4, BLOCK_WORDS):
        phrases = spark.sparkContext.broadcast(windows(block, width))

        def work(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield hits(shard, phrases.value)

        part = stored(map_arrow(index.drop("doc_ids", "hashes", "words"), work, "shard long, row int, spans array<struct<first:int,last:int>>, items array<string>"), "phrase-hits")
        found = part if found is None else found.unionByName(part)
    each = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "hashes", "words")).alias("row", "d"))
    each = each.select("shard", "row", F.col("d.doc_ids").alias("doc_id"), F.col("d.hashes").alias("text_hash"), F.col("d.words").alias("n_words"))
    if found is None:
        return each.select("doc_id", "text_hash", "n_words", F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    named = found.select("shard", "row", F.explode("items").alias("item")).groupBy("shard", "row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return each.join(merge_spans(found), ["shard", "row"], "left").join(named, ["shard", "row"], "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items")
    )


def hits(shard: dict, phrases: dict[tuple[bytes, ...], set[str]]) -> pa.RecordBatch:
    """Spans and items of each document row of one shard that holds any of ``phrases``."""
    sizes = np.frombuffer(shard["sizes"], "<i4").astype(np.int64)
    vocabulary = shard["vocabulary"].split()
    number = dict(zip(vocabulary, count(1)))
    index = FMIndex.read(shard["levels"], shard["marks"], shard["samples"], len(sizes), int(sizes.sum()), len(vocabulary))
    by_length = defaultdict(list)
    for words, items in phrases.items():
        symbols = [number.get(w) for w in words]
        if None not in symbols:
            by_length[len(words)].append((symbols, items))
    starts = np.cumsum(sizes + 1) - sizes - 1
    edges, items_of = np.zeros(len(sizes) + sizes.sum() + 1, np.int64), defaultdict(set)
    for length, known in by_length.items():
        phrase, at = index.search(np.array([symbols for symbols, _ in known]))
        edges += np.bincount(at, minlength=len(edges)) - np.bincount(at + length, minlength=len(edges))
        text = np.searchsorted(starts, at, "right") - 1
        for pair in np.unique(text * len(known) + phrase).tolist():
            items_of[pair // len(known)] |= known[pair % len(known)][1]
    change = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    spans = defaultdict(list)
    for first, end in zip(np.flatnonzero(change > 0).tolist(), np.flatnonzero(change < 0).tolist()):
        text = int(np.searchsorted(starts, first, "right")) - 1
        spans[text].append({"first": first - int(starts[text]), "last": end - 1 - int(starts[text])})
    rows = [(i, t) for i, t in enumerate(shard["texts"]) if t in spans]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard["shard"]] * len(rows), pa.int64()),
            pa.array([i for i, _ in rows], pa.int32()),
            pa.array([spans[t] for _, t in rows], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            pa.array([[i for i in items_of[t] if i is not None] for _, t in rows], pa.list_(pa.string())),
        ],
        ["shard", "row", "spans", "items"],
    )


def merge_spans(found: DataFrame) -> DataFrame:
    """The spans of each document (``shard``, ``row``) over all blocks, with those that overlap or touch made one."""
    order = Window.partitionBy("shard", "row").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.select("shard", "row", F.inline("spans")).withColumn("new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    whole = apart.withColumn("n", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("shard", "row", "n").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.groupBy("shard", "row").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))


def without_spans(text: str | None, spans: list[tuple[int, int]] | None) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if text is None:
        return None
    data, kept, end = text.encode(), [], 0
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    for first, last in spans:
        kept.append(data[end : words[first][0]])
        end = words[last][1]
    return b"".join([*kept, data[end:]]).decode()


def remove(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the spans of ``found`` (from ``search`` over the same rows) cut from their texts.

    Everything else stays as it is, columns and repeated rows included.
    """
    ship_package(docs.sparkSession)
    cut = F.udf(without_spans, "string", useArrow=True)
    hit = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_hash"])
    both = docs.join(hit, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    # Only texts with spans go through Python.
    text = F.coalesce(cut(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans"), "text").alias("text")
    return both.select(*(text if c == "text" else docs[c] for c in docs.columns))
