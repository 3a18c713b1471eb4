"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards, labels every position
with language probabilities, and the document's probabilities are their mean. It
is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.common import judge_texts

UNKNOWN = "und"
#: Units in each direction, and bytes of a window that is read at once.
UNITS, WINDOW = 8, 64
#: Windows in a step of the network.
BATCH = 4096
#: Training passages per language, at most, and their length in characters.
PASSAGES, PASSAGE_CHARS = 1_500, 96


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run(steps: np.ndarray, w: np.ndarray, u: np.ndarray, v: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step (step, unit, window) of one direction.

    ``steps`` holds one byte of every window per step; ``w`` the input weights of
    each byte for update gate, reset gate and proposal, ``u`` and ``v`` the
    recurrent ones. ``keep`` collects what the backward pass needs.
    """
    units = v.shape[0]
    h = np.zeros((units, steps.shape[1]), w.dtype)
    out = np.empty((len(steps), *h.shape), w.dtype)
    for t, x in enumerate(steps):
        given = np.take(w, x, axis=0).T
        gates = u @ h
        gates += given[: 2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:units], gates[units:]
        new = v @ (reset * h)
        new += given[2 * units :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((x, h, update, reset, new))
        out[t] = h = h + update * (new - h)
    return out


def run_back(kept: list, u: np.ndarray, v: np.ndarray, dout: np.ndarray, n_bytes: int) -> tuple[np.ndarray, ...]:
    """Gradients of ``w``, ``u`` and ``v``, from those of every state, last step first."""
    units = v.shape[0]
    du, dv = np.zeros_like(u), np.zeros_like(v)
    inputs = []
    dh = np.zeros_like(dout[0])
    for (x, h, update, reset, new), d in zip(reversed(kept), dout[::-1]):
        dh = dh + d
        dnew = dh * update * (1 - new * new)
        back = v.T @ dnew
        dgates = np.concatenate([dh * (new - h) * update * (1 - update), back * h * reset * (1 - reset)])
        inputs.append(np.concatenate([dgates, dnew]))
        du += dgates @ h.T
        dv += dnew @ (reset * h).T
        dh = dh * (1 - update) + back * reset + u.T @ dgates
    read = np.concatenate([k[0] for k in reversed(kept)])
    dw = np.stack([np.bincount(read, row, n_bytes) for row in np.concatenate(inputs, axis=1)], axis=1)
    return dw, du, dv


@dataclass
class Network:
    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def train(cls, texts: list[str], labels: list[str], steps: int = 250, seed: int = 0) -> Network:
        """Fit to passages and their languages, with a label at every byte."""
        languages = sorted(set(labels))
        rng = np.random.default_rng(seed)
        data = np.zeros((len(texts), WINDOW), np.uint8)
        for row, text in zip(data, texts):
            part = text.encode()[:WINDOW]
            row[: len(part)] = np.frombuffer(part, np.uint8)
        target = np.array([languages.index(x) for x in labels])
        shapes = [(256, 3 * UNITS), (2 * UNITS, UNITS), (UNITS, UNITS)] * 2 + [(len(languages), 2 * UNITS), (len(languages), 1)]
        weights = [(rng.normal(size=s) * (0.3 if s[0] == 256 else s[-1] ** -0.5)).astype(np.float32) for s in shapes]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(data), 128)
            x = data[rows].T.astype(np.intp)
            ahead, behind = [], []
            wf, uf, vf, wb, ub, vb, o, b = weights
            states = np.concatenate([run(x, wf, uf, vf, ahead), run(x[::-1], wb, ub, vb, behind)[::-1]], axis=1)
            dz = softmax(o @ states + b)
            dz[:, target[rows], np.arange(len(rows))] -= 1
            dz *= (x > 0)[:, None] / max((x > 0).sum(), 1)
            dstates = o.T @ dz
            grads = [
                *run_back(ahead, uf, vf, dstates[:, :UNITS], 256),
                *run_back(behind, ub, vb, dstates[::-1, UNITS:], 256),
                np.einsum("tlb,tub->lu", dz, states),
                dz.sum((0, 2))[:, None],
            ]
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                weights[i] = (weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return cls(languages, weights)

    def read(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text (a row each; zeros for the empty text)."""
        parts = [t.encode() for t in texts]
        sizes = np.array([len(p) for p in parts])
        windows = -(-sizes // WINDOW)
        data = np.frombuffer(b"".join(p.ljust(n * WINDOW, b"\0") for p, n in zip(parts, windows)), np.uint8).reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        total = np.zeros((len(texts), len(self.languages)))
        wf, uf, vf, wb, ub, vb, o, b = self.weights
        for start in range(0, len(data), BATCH):
            x = np.ascontiguousarray(data[start : start + BATCH].T).astype(np.intp)
            ahead, behind = run(x, wf, uf, vf), run(x[::-1], wb, ub, vb)[::-1]
            z = o[:, :UNITS] @ ahead
            z += o[:, UNITS:] @ behind
            z += b
            p = softmax(z)
            p *= (x > 0)[:, None]
            np.add.at(total, owner[start : start + BATCH], p.sum(0, dtype=np.float64).T)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-300)


def softmax(z: np.ndarray) -> np.ndarray:
    """Over the second of three axes, in place."""
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def fit(docs: DataFrame, learn: Column, passages: int = PASSAGES) -> Network | None:
    """Train on passages of documents with a ``lang`` for which ``learn`` holds.

    Up to about ``passages`` documents of each language, chosen by a hash of the
    id, give one passage each: the driver sees no more text than that, however
    large the table. Without any labelled text the result is None.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, passages / n)))), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0))
    begin = (F.pmod(F.xxhash64("doc_id", F.lit(1)), room + 1) + 1).cast("int")
    rows = known.where(draw < share).select("doc_id", "lang", F.substr("text", begin, F.lit(PASSAGE_CHARS)).alias("text")).toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return Network.train(rows["text"].tolist(), rows["lang"].tolist())


def predict(docs: DataFrame, network: Network | None, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, ``lang_pred`` and ``score`` (its probability) for the whole text of every document.

    Only ``text`` decides. A NULL text, or one without any letter, is ``und``
    with score 0, and so is every text if there is no network. Rows with the same
    ``doc_id`` stay separate.
    """

    def judge(texts: list[str]) -> list[pa.Array]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if network is not None and any(map(str.isalpha, t))]
        if rows:
            p = network.read([texts[i] for i in rows])
            scores[rows] = p.max(1)
            for i, best in zip(rows, p.argmax(1)):
                names[i] = network.languages[best]
        return [pa.array(names), pa.array(scores)]

    return judge_texts(docs, judge, "lang_pred string, score double", carry)
