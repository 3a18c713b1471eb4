"""Token counts that follow edits without encoding a document again.

Each document keeps a segment tree over runs of pre-tokens: a leaf holds the
characters and tokens of one run, an inner node the sums of its two children. An
edit encodes only the leaves it touches and the context that pre-token borders
depend on, then updates the sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.bpe import ship
from rotorcast.llm.common import map_arrow, text_slices

#: Split pattern of the byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters past a border that can decide where it falls.
AHEAD = 3
#: Pre-tokens in a new leaf.
LEAF = 64
#: Remembered pre-tokens in a Python worker.
KNOWN = 1_000_000


class Counter(dict):
    """Tokens of each pre-token, encoded once."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        n = len(self.encoding.encode_ordinary(word))
        if len(word) <= 64:
            self[word] = n
        return n


@cache
def counter(name: str) -> Counter:
    return Counter(name if name.startswith("/") else SparkFiles.get(name))


class Tree:
    """A segment tree in heap order: node 1 is the root, nodes 2i and 2i + 1 the children of i.

    ``sums`` has two rows, characters and tokens.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.size = sums.shape[1] // 2

    @classmethod
    def build(cls, text: str, count: Counter) -> Tree:
        words = count.split.findall(text)
        starts = np.arange(0, len(words), LEAF)
        size = 1 << max(len(starts) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * size), np.int64)
        if words:
            for row, value in enumerate((len, count.__getitem__)):
                sums[row, size : size + len(starts)] = np.add.reduceat(np.fromiter(map(value, words), np.int64, len(words)), starts)
        while size > 1:
            sums[:, size // 2 : size] = sums[:, size : 2 * size].reshape(2, -1, 2).sum(2)
            size //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node, start

    def put(self, first: int, values: list[tuple[int, int]]) -> None:
        """Set neighbouring leaves and update the sums above them."""
        self.sums[:, first : first + len(values)] = np.array(values).T
        low, high = first, first + len(values) - 1
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low : high + 1] = self.sums[:, 2 * low : 2 * high + 2].reshape(2, -1, 2).sum(2)

    def edit(self, text: str, start: int, length: int, new: str, count: Counter) -> tuple[str, int]:
        """Replace ``length`` characters from ``start`` by ``new``; return the text and how much of it was encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        text, shift = text[:start] + new + text[end:], len(new) - (end - start)
        first, begin = self.leaf_at(max(start - AHEAD, 0))
        last, border = self.leaf_at(end)
        border += int(self.sums[0, last])
        # Scan on from a border before the edit until one falls where an old leaf ends:
        # all that follows is as it was.
        words, at = [], begin
        for found in count.split.finditer(text, begin):
            words.append(found[0])
            at = found.end()
            while at > border + shift and last < 2 * self.size - 1:
                last += 1
                border += int(self.sums[0, last])
            if at == border + shift and at >= start + len(new):
                break
        # The touched leaves share the new pre-tokens.
        slots = last - first + 1
        shares = np.array_split(np.arange(len(words)), slots)
        self.put(first, [(sum(len(words[i]) for i in s), sum(count[words[i]] for i in s)) for s in shares])
        return text, at - begin


SCHEMA = "doc_id long, text string, n_tokens long, tree_chars array<int>, tree_tokens array<int>"


def counted_batch(ids: pa.Array, texts: list[str], trees: list[Tree]) -> pa.RecordBatch:
    arrays = [pa.array([t.sums[row].astype(np.int32) for t in trees], pa.list_(pa.int32())) for row in (0, 1)]
    cols = [ids, pa.array(texts, pa.string()), pa.array([t.tokens for t in trees], pa.int64()), *arrays]
    return pa.RecordBatch.from_arrays(cols, ["doc_id", "text", "n_tokens", "tree_chars", "tree_tokens"])


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the segment tree of every document.

    ``rank_file`` is a tiktoken rank file the Spark driver can read. The tree's
    two arrays hold each node's characters and tokens in heap order. NULL counts
    as the empty text, which has no tokens. Rows with the same ``doc_id`` stay
    separate, and other columns are ignored.
    """
    name = ship(docs, rank_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(name)
        for batch in batches:
            for part, texts in text_slices(batch):
                yield counted_batch(part.column("doc_id"), texts, [Tree.build(t, count) for t in texts])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), work, SCHEMA)


def apply_edits(counted: DataFrame, rank_file: str, carry: Sequence[str] = ()) -> DataFrame:
    """Apply each document's edits to its text, count and tree; adds ``encoded_chars`` and the columns ``carry``.

    ``counted`` has the columns of :func:`count_tokens` and ``edits``, an array of
    structs ``start`` (characters, from 0), ``length`` and ``text``: that many
    characters there are replaced by the text. Edits refer to the text as given
    and are applied from the last to the first; places beyond the end count as
    the end, and NULL edits change nothing. ``encoded_chars`` is how much text
    was encoded again.
    """
    name = ship(counted, rank_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(name)
        for batch in batches:
            for part, texts in text_slices(batch):
                trees, encoded = [], []
                for i, edits in enumerate(part.column("edits").to_pylist()):
                    trees.append(tree := Tree(np.array([part.column(c)[i].values for c in ("tree_chars", "tree_tokens")], np.int64)))
                    encoded.append(0)
                    for e in sorted((e for e in edits or [] if e), key=lambda e: -(e["start"] or 0)):
                        texts[i], chars = tree.edit(texts[i], e["start"] or 0, e["length"] or 0, e["text"] or "", count)
                        encoded[-1] += chars
                made = counted_batch(part.column("doc_id"), texts, trees)
                own = [part.column(f"_{c}") for c in carry]
                yield pa.RecordBatch.from_arrays([*made.columns, pa.array(encoded, pa.int64()), *own], [*made.schema.names, "encoded_chars", *carry])

    rows = counted.select("doc_id", "text", "tree_chars", "tree_tokens", "edits", *(F.col(c).alias(f"_{c}") for c in carry))
    kept = "".join(f", `{c}` {f.dataType.simpleString()}" for c, f in zip(carry, rows.schema[5:]))
    return map_arrow(rows, work, f"{SCHEMA}, encoded_chars long{kept}")
