"""Quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms of the statistics and stored as flat arrays, which
a numpy loop over tree levels traverses for all documents of a batch at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.common import judge_texts

#: Labelled documents a model learns from, at most (about).
SAMPLE = 12_000
THRESHOLD = 0.3

#: Character classes whose shares are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "blank": b" \t\r\x0b\x0c",
    "line": b"\n",
    "stop": b".,;:?",
    "exclamation": b"!",
    "bar": b"|",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`~",
    "quote": b"\"'-",
    "other": bytes(range(128, 256)),
}
MEMBERS = np.array([[b in chars for b in range(256)] for chars in CLASSES.values()], float)
STATISTICS = (*CLASSES, "bytes", "words", "word_length", "repeated_next", "longest_run", "distinct", "distinct_lines", "line_words", "shouted", "marked")


def statistics(text: str) -> list[float]:
    """The numbers of ``STATISTICS`` for a whole text."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = MEMBERS @ counts / max(len(data), 1)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    repeated = sum(map(eq, words, words[1:]))
    run = max((sum(1 for _ in same) for _, same in groupby(words)), default=0) if repeated else min(len(words), 1)
    return [
        *shares,
        np.log1p(len(data)),
        np.log1p(len(words)),
        len(data) / n,
        repeated / n,
        run,
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        sum(map(bytes.isupper, words)) / n,
        sum(not w[-1:].isalnum() for w in words) / n,
    ]


@dataclass
class Forest:
    """Boosted trees of one depth, flat: node i of a tree has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # (tree, inner node)
    threshold: np.ndarray  # (tree, inner node): larger values go right
    leaf: np.ndarray  # (tree, leaf)

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2) -> Forest:
        """Boost trees on logistic loss, with splits at histogram borders."""
        borders = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(b, c) for b, c in zip(borders, x.T)], axis=1)
        inner = (1 << depth) - 1
        feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        base = float(np.log(share / (1 - share)))
        score = np.full(len(y), base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            g, h = p - y, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                first, width = (1 << level) - 1, 1 << level
                best = np.full(width, 1e-3)
                for f, border in enumerate(borders):
                    if not len(border):
                        continue
                    cell = (node - first) * (bins + 1) + binned[:, f]
                    left = [np.bincount(cell, w, width * (bins + 1)).reshape(width, -1).cumsum(1) for w in (g, h)]
                    (gl, hl), (gt, ht) = left, (s[:, -1:] for s in left)
                    gain = gl**2 / (hl + 1) + (gt - gl) ** 2 / (ht - hl + 1) - gt**2 / (ht + 1)
                    gain[(hl < 1) | (ht - hl < 1)] = 0
                    at = gain[:, : len(border)].argmax(1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    feature[t, first : first + width][better] = f
                    threshold[t, first : first + width][better] = border[at[better]]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
            ends = node - inner
            leaf[t] = -rate * np.bincount(ends, g, inner + 1) / (np.bincount(ends, h, inner + 1) + 1)
            score += leaf[t, ends]
        return cls(base, feature, threshold, leaf)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def measured(texts: list[str]) -> pa.Array:
    return pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))


def fit(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> Forest | None:
    """Train on documents with a ``quality`` label for which ``learn`` (over ``doc_id``) holds.

    About ``sample`` labelled documents, chosen by a hash of the id, are measured
    and only their statistics reach the driver. Without labels the result is None.
    """
    known = labels.where(learn & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = judge_texts(labelled, lambda texts: [measured(texts)], "x array<double>", ["doc_id", "quality"]).toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values("doc_id", kind="stable")
    return Forest.train(np.array(rows["x"].tolist()), rows["quality"].to_numpy(float))


def score(docs: DataFrame, forest: Forest | None, threshold: float = THRESHOLD, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are measured and nothing but the text decides. NULL and empty
    texts are scored like any other. Without a model every score is 1, so that a
    filter rejects nothing. Rows with the same ``doc_id`` stay separate.
    """

    def judge(texts: list[str]) -> list[pa.Array]:
        p = forest.predict(np.array([statistics(t) for t in texts])) if forest else np.ones(len(texts))
        return [pa.array(p), pa.array((p >= threshold).astype(np.int32))]

    return judge_texts(docs, judge, "score double, predicted int", carry)
