"""BPE encoding and decoding of whole texts, long ones joined from parts encoded in parallel.

A text longer than a part is cut into parts wherever the cuts fall. Parts are
encoded in parallel and joined pair by pair, as in a tree. At each join a window
around the cut is encoded again and grown until its tokens meet those of both
sides at common word boundaries. A tokenizer scans from left to right, so from
such a boundary on, both encodings are the same and the joined tokens equal those
of the uncut text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotorcast.llm.common import map_arrow, text_slices

#: Longest text that is encoded in one go, in characters.
PART_CHARS = 65_536
#: Characters next to a cut that tokens can depend on: more than the longest special token.
MARGIN = 32
#: Remembered encodings of white-space-free runs in a Python worker, and their longest length.
KNOWN_RUNS, RUN_CHARS = 400_000, 64

#: A full stop or comma that ends a word: a token of its own, so the word can share an entry.
ENDING = re.compile(rb"[.,](?<=[a-z0-9][.,])(?=[ \n])")

Part = tuple[str, np.ndarray, np.ndarray]


@cache
def load(file: str) -> Tokenizer:
    """The tokenizer of a JSON file shipped to the workers, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    path = SparkFiles.get(file) if not os.path.isabs(file) else file
    made = Tokenizer.from_file(path)
    made.no_truncation()
    made.no_padding()
    return made


class Runs(dict):
    """Token ids of runs without ASCII white space, each encoded once.

    The tokenizer drops white space and no token spans it, so the ids of a text
    are those of its runs.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, run: bytes) -> bytes:
        self[run] = found = self.older[run]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > KNOWN_RUNS // 2:
            # Runs not met again until the next turnover are forgotten.
            self.older = dict(self)
            self.clear()
        split = []
        for text in texts:
            data = text.encode()
            # A-Z can share the entries of a-z, but special tokens are spelled exactly.
            split.append((data if b"<|" in data else ENDING.sub(rb" \g<0>", data.lower())).split())
        new = [r for r in set().union(*split) if r not in self and r not in self.older]
        for start in range(0, len(new), 1000):
            self.learn(new[start : start + 1000])
        out = [np.frombuffer(b"".join(map(self.__getitem__, runs)), np.int32) for runs in split]
        for run in new:
            if len(run) > RUN_CHARS:
                del self[run]
        return out

    def learn(self, runs: list[bytes]) -> None:
        """Encode runs as one spaced text, which takes far fewer calls, and deal out its ids."""
        words = [r.decode() for r in runs]
        got = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        places = np.searchsorted([a for a, _ in got.offsets], ends).tolist()
        ids = np.array(got.ids, np.int32)
        for run, a, b in zip(runs, [0, *places], places):
            self[run] = ids[a:b].tobytes()


def encode_part(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a text, and for each token its start if a word begins there, else -1."""
    got = tokenizer.encode(text, add_special_tokens=False)
    starts = np.array([a for a, _ in got.offsets], np.int64)
    words = np.array([-1 if w is None else w for w in got.word_ids], np.int64)
    inside = np.zeros(len(starts), bool)
    inside[1:] = words[1:] == words[:-1]
    starts[inside] = -1
    return np.array(got.ids, np.int32), starts


def join(tokenizer: Tokenizer, left: Part, right: Part) -> Part:
    """Tokens of two adjoining texts, from those of each; equal to encoding both as one."""
    (a, a_ids, a_at), (b, b_ids, b_at) = left, right
    text, cut, reach = a + b, len(a), 4 * MARGIN
    while True:
        # Left: the last word start at or before the window's edge. None: the text's start.
        usable = np.flatnonzero((a_at >= 0) & (a_at <= cut - reach))
        keep = usable[-1] if len(usable) else 0
        begin = int(a_at[keep]) if len(usable) else 0
        end = min(len(text), cut + reach)
        ids, at = encode_part(tokenizer, text[begin:end])
        at = np.where(at >= 0, at + begin, -1)
        # Both sides must agree: the window repeats the left tokens before the cut ...
        sure = np.flatnonzero((a_at >= 0) & (a_at <= cut - MARGIN))
        known = max(int(sure[-1]) - keep, 0) if len(sure) else 0
        same = np.array_equal(ids[:known], a_ids[keep : keep + known])
        if same and end == len(text):
            return text, np.concatenate([a_ids[:keep], ids]), np.concatenate([a_at[:keep], at])
        # ... and meets the right tokens at a word start well inside the window.
        shared = np.intersect1d(at[(at >= cut) & (at <= end - MARGIN)], b_at[b_at >= 0] + cut)
        if same and len(shared):
            mine, theirs = np.flatnonzero(at == shared[0])[0], np.flatnonzero(b_at == shared[0] - cut)[0]
            after = b_at[theirs:]
            return (
                text,
                np.concatenate([a_ids[:keep], ids[:mine], b_ids[theirs:]]),
                np.concatenate([a_at[:keep], at[:mine], np.where(after >= 0, after + cut, -1)]),
            )
        reach *= 2


def join_all(tokenizer: Tokenizer, parts: list[Part]) -> np.ndarray:
    """Join neighbours level by level, up to the root of the tree."""
    while len(parts) > 1:
        paired = [join(tokenizer, x, y) for x, y in zip(parts[::2], parts[1::2])]
        parts = paired + parts[len(paired) * 2 :]
    return parts[0][1]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))


def encode(docs: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``doc_id`` and the token ids (``ids``, array of int) of every whole text.

    ``tokenizer_file`` is a tokenizers JSON file the Spark driver can read; it is shipped
    to the executors. Special tokens are not added, truncation and padding are
    off. NULL and empty texts give no ids. Rows with the same ``doc_id`` stay
    separate. Texts up to ``part_chars`` stay in the task that reads them; parts
    of longer ones are spread over the cluster, and only they are shuffled.
    """
    spark = docs.sparkSession
    name = ship(docs, tokenizer_file)
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(load(name))
        for batch in batches:
            for part, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), id_lists(runs.encode(texts))], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(batches):
            for i, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())):
                parts = [text[s : s + part_chars] for s in range(0, len(text), part_chars)]
                n = len(parts)
                # Position in the table's split tells apart rows that share an id.
                cols = [pa.array([doc] * n, pa.int64()), pa.array([k << 32 | i] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(parts, pa.string())]
                yield pa.RecordBatch.from_arrays(cols, ["doc_id", "row", "part", "text"])

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids, starts = encode_part(load(name), text)
                made = [pa.array([ids.tobytes()], pa.binary()), pa.array([starts.astype(np.int32).tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, *made], [*batch.schema.names, "ids", "starts"])

    def whole(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts = [
            (text, np.frombuffer(ids, np.int32), np.frombuffer(starts, np.int32).astype(np.int64))
            for text, ids, starts in zip(*(table.column(c).to_pylist() for c in ("text", "ids", "starts")))
        ]
        return pa.table({"doc_id": table.column("doc_id").slice(0, 1), "ids": id_lists([join_all(load(name), parts)])})

    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    parts = map_arrow(rows.where(is_long), cut, "doc_id long, row long, part int, text string").withColumn("split", F.spark_partition_id())
    spread = parts.repartition(spark.sparkContext.defaultParallelism * 2, "split", "row", "part")
    done = map_arrow(spread, halves, "doc_id long, row long, part int, text string, split int, ids binary, starts binary")
    joined = done.groupBy("split", "row").applyInArrow(whole, "doc_id long, ids array<int>")
    return map_arrow(rows.where(~is_long), short, "doc_id long, ids array<int>").unionByName(joined)


def decoder(tokenizer: Tokenizer) -> Callable[[np.ndarray], str]:
    """The tokenizer's decoding of one array of ids, special tokens kept.

    Without a decoder of its own, a tokenizer puts spaces between its tokens; a
    table of them does the same without a list of numbers for every text.
    """
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    tokens = np.empty(max(vocabulary.values(), default=0) + 1, object)
    for token, i in vocabulary.items():
        tokens[i] = token
    return lambda ids: " ".join(tokens[ids].tolist())


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every row of ``encoded`` (``doc_id``, ``ids``) with the text its ids decode to, as ``decoded``.

    Special tokens are kept. No ids, or NULL, decode to the empty text.
    """
    name = ship(encoded, tokenizer_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = decoder(load(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [decoded(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return map_arrow(encoded.select("doc_id", "ids"), work, "doc_id long, ids array<int>, decoded string")


def ship(df: DataFrame, tokenizer_file: str) -> str:
    """Send the tokenizer's file to the executors; return its name there."""
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    return os.path.basename(tokenizer_file)
