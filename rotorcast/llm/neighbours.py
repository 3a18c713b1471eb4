"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts, a small
classifier learns to tell the parts apart, and every vector is stored under its
most probable part. A query is compared exactly with all vectors of its several
most probable parts: as many as hold a given share of the probability, which is
also about the recall. Clustered vectors need few parts, shapeless ones many.

Nearness is the inner product, which favours long vectors. Parts hold vectors of like
directions, and a second classifier learns in which of them a query's answers are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.llm.common import map_arrow, stored

#: Vectors the partitions are learned from, at most.
SAMPLE = 6_000
#: Neighbours of each vector in the sample's graph.
DEGREE = 12
#: Sample vectors a part needs to be told apart from the others.
PART_ROWS = 200
#: Vectors compared at once: candidates and queries of one task.
BLOCK = 8_192
#: Pairs of vectors whose exact product is computed at once.
PAIRS = 1 << 15


def graph(asked: np.ndarray, x: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` rows of ``x`` nearest to each of ``asked`` by inner product, except the one of its own number, in blocks."""
    found = []
    for start in range(0, len(x), 1024):
        near = asked[start : start + 1024] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, min(degree, len(x) - 1) - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A part for each row, of nearly equal sizes, so that few graph edges are cut.

    Starts from halves of halves along each piece's main direction, then moves
    rows to the part most of their neighbours are in while it has room.
    """
    label = np.zeros(len(x), np.int64)
    todo = [(np.arange(len(x)), 0, parts)]
    while todo:
        rows, first, n = todo.pop()
        if n == 1 or len(rows) < 2:
            label[rows] = first
            continue
        centred = x[rows] - x[rows].mean(0)
        axis = rng.normal(size=x.shape[1])
        for _ in range(10):
            axis = centred.T @ (centred @ axis)
            axis /= np.linalg.norm(axis) + 1e-30
        order, left = np.argsort(centred @ axis, kind="stable"), n // 2
        cut = len(rows) * left // n
        todo += [(rows[order[:cut]], first, left), (rows[order[cut:]], first + left, n - left)]
    room = int(np.ceil(1.15 * len(x) / parts))
    size = np.bincount(label, minlength=parts)
    for _ in range(8):
        votes = np.zeros((len(x), parts), np.int32)
        for column in near.T:
            np.add.at(votes, (np.arange(len(x)), label[column]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), label]
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[best[i]] < room:
                size[label[i]] -= 1
                size[best[i]] += 1
                label[i] = best[i]
    return label


def train_router(x: np.ndarray, around: np.ndarray, parts: int, rng: np.random.Generator, steps: int = 600) -> tuple[np.ndarray, ...]:
    """A network with one hidden layer that predicts the parts ``around`` a vector."""
    hidden = 96
    w1, b1 = rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden)
    w2, b2 = rng.normal(size=(hidden, parts)) / np.sqrt(hidden), np.zeros(parts)
    weights = [w1, b1, w2, b2]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        target = np.zeros((len(rows), parts))
        np.add.at(target, (np.arange(len(rows))[:, None], around[rows]), 1 / around.shape[1])
        h = np.maximum(x[rows] @ weights[0] + weights[1], 0)
        z = h @ weights[2] + weights[3]
        p = np.exp(z - z.max(1, keepdims=True))
        dz = (p / p.sum(1, keepdims=True) - target) / len(rows)
        dh = (dz @ weights[2].T) * (h > 0)
        for i, g in enumerate((x[rows].T @ dh, dh.sum(0), h.T @ dz, dz.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(weights)


def route(x: np.ndarray, router: tuple[np.ndarray, ...], share: float) -> list[np.ndarray]:
    """For each row its most probable parts, the most probable first, until they hold ``share`` of the probability."""
    w1, b1, w2, b2 = router
    z = np.maximum(x @ w1 + b1, 0) @ w2 + b2
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    order = np.argsort(-p, axis=1, kind="stable")
    ranked = np.take_along_axis(p, order, 1)
    several = np.maximum((np.cumsum(ranked, 1) - ranked < share).sum(1), 1)
    return [row[:n].astype(np.int32) for row, n in zip(order, several)]


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_pairs(q: np.ndarray, v: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``q`` its ``k`` nearest of ``v``, ties to the smaller id: number of the query, id and score."""
    rough = q @ v.T
    k = min(k, len(v))
    # The last place's score, less what two ways to add up a product can differ by.
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max()
    least = np.partition(rough, len(v) - k, axis=1)[:, len(v) - k] - slack
    row, at = np.nonzero(rough >= least[:, None])
    score = np.concatenate([np.einsum("ij,ij->i", v[at[i : i + PAIRS]], q[row[i : i + PAIRS]]) for i in range(0, len(row), PAIRS)])
    order = np.lexsort((ids[at], -score, row))
    begins = np.searchsorted(row, np.arange(len(q)))
    first = order[np.arange(len(row)) - begins[row] < k]
    return row[first], ids[at[first]], score[first]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a vector of finite, not all zero components, as ``id`` and ``v``."""
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
    )


def search(vectors: DataFrame, every: int, k: int = 20, share: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``every``.

    Nearness is the inner product in double precision. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id; a query
    with fewer candidates gets them all. Vectors that are NULL, zero or hold a
    NULL or non-finite component take no part. Vectors with another number
    of components than most take no part either. Rows that share an id and a vector
    are one; rows that share an id alone are all listed.

    Parts are learned from at most ``SAMPLE`` vectors, which also sets their
    number, but every vector is stored in a part. Copies of a vector are compared once: of equal vectors only
    the ``k + 1`` smallest ids can be among anyone's nearest, so a vector held by
    a third of all rows costs no more than another. Parts larger than a block,
    and their queries, are spread over several tasks.
    """
    rows = usable(vectors, id_column, vector_column)
    least = rows.withColumn("n", F.dense_rank().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    asked = rows.where(F.col("id") % every == 0).distinct()
    distinct = least.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("own", F.col("ids")[0])
    distinct = stored(distinct.join(asked.select("v", F.lit(True).alias("asked")).distinct(), "v", "left"), "neighbours")

    sample = distinct.orderBy(F.xxhash64("own"), "own").limit(SAMPLE).select("v").toPandas()["v"]
    dims = sample.map(len).mode()
    dim = int(dims[0]) if len(dims) else 0
    x = np.array([v for v in sample if len(v) == dim], float).reshape(-1, dim or 1)
    parts = max(len(x) // PART_ROWS, 1)
    rng = np.random.default_rng(0)
    store = ask = (np.zeros((dim, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1))
    if parts > 1:
        directions = unit(x)
        near = graph(directions, directions, DEGREE)
        label = balanced_parts(directions, near, parts, rng)
        store = train_router(directions, np.column_stack([label, label[near]]), parts, rng)
        ask = train_router(directions, label[graph(directions, x, DEGREE)], parts, rng)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = unit(batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim))
                own = [p[0] for p in route(v, store, 0.0)]
                yield batch.append_column("part", pa.array(own, pa.int32())).append_column("parts", pa.array(route(v, ask, share), pa.list_(pa.int32())))

    placed = map_arrow(distinct.where(F.size("v") == dim).select("own", "v", "asked"), deal, "own long, v array<double>, asked boolean, part int, parts array<int>")
    placed = stored(placed, "neighbours")
    candidates = placed.select("own", "v", "part")
    queries = placed.where("asked").select("own", "v", F.explode("parts").alias("part"))

    # Blocks of each part; there are at most SAMPLE / PART_ROWS parts.
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = F.broadcast(blocks(candidates, "c").join(blocks(queries, "q"), "part"))

    def spread(side: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        """Each row goes to one block of its own side and meets all blocks of the other."""
        one = F.pmod(F.xxhash64("own"), F.col(own)).cast("int").alias(own)
        return side.join(sizes, "part").select("own", "v", "part", one, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), F.lit(query).alias("query"))

    def compare(table: pa.Table) -> pa.Table:
        own = table.column("own").to_numpy()
        v = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        is_query = table.column("query").to_numpy()
        c, cv, found = own[~is_query], v[~is_query], []
        for start in range(0, int(is_query.sum()), 512):
            q, qv = own[is_query][start : start + 512], v[is_query][start : start + 512]
            if len(c):
                row, near, score = nearest_pairs(qv, cv, c, k + 1)
                found.append((q[row], near, score))
        if not found:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        return pa.table(dict(zip(("asker", "own", "score"), map(np.concatenate, zip(*found)))))

    both = spread(candidates, "c", "q", False).unionByName(spread(queries, "q", "c", True))
    near = both.groupBy("part", "c", "q").applyInArrow(compare, "asker long, own long, score double")

    def nearest(df: DataFrame, by: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("score"), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    named = nearest(near, "asker", "own", k + 1).join(distinct.select("own", "ids"), "own")
    ranked = nearest(named.select("asker", "score", F.explode("ids").alias("vec_id")), "asker", "vec_id", k + 1)
    lists = ranked.groupBy("asker").agg(F.collect_list(F.struct("score", "vec_id")).alias("near"))
    # Back to every query's own id: copies share a list, from which each drops itself.
    of = asked.join(distinct.where("asked").select("v", F.col("own").alias("asker")), "v").select(F.col("id").alias("query_id"), "asker")
    found = of.join(lists, "asker").select("query_id", F.inline("near")).where("vec_id != query_id")
    return nearest(found, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
