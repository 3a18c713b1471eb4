"""Debounce of fault predictions as a blocked parallel scan.

The scheduler is a small state machine per motor: ``(scheduled, last, count)``.
For a class ``x`` it acts only when ``scheduled == (x == 0)``; then a new class
sets ``last = x, count = 1``, an equal class raises the count, and the fourth
equal reading flips ``scheduled`` (an alert when it turns true, a silent
re-arm when it turns false). Healthy readings between faults do not reset the
count; another fault restarts it.

Because the result depends on every earlier reading of the motor, the fold is
sequential per motor, and one busy motor may hold a large share of all rows.
Rather than collect a motor's history, the scan cuts each motor's ordered
readings into bounded blocks of the order column and runs in three passes:

1. per block, the block's transition table: the end state and last fault reset
   for each of the 24 possible start codes (an Arrow pass over sorted blocks);
2. per motor, a streaming fold over its block tables in block order (an
   Arrow pass over partitions sorted by motor and block; a motor has at most
   ``max_blocks`` blocks) that gives each block its start state, row offset
   and carried run and reset;
3. per block again, the fold from that start state, emitting one row per
   reading with the state before and after it.

The input is checkpointed once; passes 1 and 3 each hash it by ``(key,
block)`` (pass 1 moves only the columns it reads), and pass 2 moves one
summary row per block. No group larger than one block or ``max_blocks``
summaries is built, and when every key fits in one block only pass 3 runs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotorcast.config import CLEAR_AFTER, FIRE_AFTER, ship_package

# State codes: code = scheduled * 12 + last * 4 + count (count 0..3).
N_CODES = 24


def encode_state(scheduled: bool, last: int, count: int) -> int:
    return int(bool(scheduled)) * 12 + int(last) * 4 + int(count)


def decode_state(code: int) -> tuple[bool, int, int]:
    return bool(code // 12), (code % 12) // 4, code % 4


def _tables():
    nxt, fire, rearm, reset = [], [], [], []
    for code in range(N_CODES):
        sched, last, count = decode_state(code)
        for x in range(3):
            f = ra = rs = False
            s2, l2, c2 = sched, last, count
            if sched == (x == 0):
                if x != last:
                    l2, c2 = x, 1
                    rs = not sched
                elif count <= (FIRE_AFTER if not sched else CLEAR_AFTER) - 2:
                    c2 = count + 1
                else:
                    s2 = not sched
                    f = s2
                    ra = not s2
            nxt.append(encode_state(s2, l2, c2))
            fire.append(f)
            rearm.append(ra)
            reset.append(rs)
    return nxt, fire, rearm, reset


NEXT, FIRE, REARM, FAULT_RESET = _tables()

# Codes the scheduler can reach from (false, 0, 0).
REACHABLE = frozenset(
    encode_state(s, l, c)
    for s, l, c in [
        (False, 0, 0), (False, 0, 3), (False, 1, 1), (False, 1, 2), (False, 1, 3),
        (False, 2, 1), (False, 2, 2), (False, 2, 3), (True, 1, 3), (True, 2, 3),
        (True, 0, 1), (True, 0, 2), (True, 0, 3),
    ]
)


def step(code: int, x: int) -> int:
    return NEXT[code * 3 + x]


def fold(classes, code: int = 0):
    """Reference fold over a sequence of classes: returns (alert positions, final code)."""
    alerts = []
    for i, x in enumerate(classes):
        t = code * 3 + x
        if FIRE[t]:
            alerts.append(i)
        code = NEXT[t]
    return alerts, code


# ---------------------------------------------------------------- pass 1

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("blk", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("end_code", T.ArrayType(T.IntegerType())),
        T.StructField("rs_idx", T.ArrayType(T.LongType())),
        T.StructField("rs_seq", T.ArrayType(T.LongType())),
        T.StructField("rs_millis", T.ArrayType(T.LongType())),
        T.StructField("first_x", T.IntegerType()),
        T.StructField("last_x", T.IntegerType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_millis", T.LongType()),
        T.StructField("chg_idx", T.LongType()),
        T.StructField("chg_seq", T.LongType()),
        T.StructField("chg_millis", T.LongType()),
    ]
)


class _BlockTable:
    """Transition table of one block for all 24 start codes, built row by row.

    Paths from different start codes merge quickly, so the 24-code vector is
    interned and each (vector, class) transition is computed once.
    """

    _memo: dict = {}
    _vec_ids: dict = {}
    _vecs: list = []

    def __init__(self, key, blk):
        self.key, self.blk = key, blk
        self.vec = self._intern(tuple(range(N_CODES)))
        self.rs_idx = [-1] * N_CODES
        self.rs_seq = [None] * N_CODES
        self.rs_millis = [None] * N_CODES
        self.n = 0
        self.first_x = self.last_x = None
        self.first_seq = self.first_millis = None
        self.chg = (-1, None, None)

    @classmethod
    def _intern(cls, vec):
        vid = cls._vec_ids.get(vec)
        if vid is None:
            vid = len(cls._vecs)
            cls._vec_ids[vec] = vid
            cls._vecs.append(vec)
        return vid

    @classmethod
    def _move(cls, vid, x):
        hit = cls._memo.get((vid, x))
        if hit is None:
            vec = cls._vecs[vid]
            new = tuple(NEXT[c * 3 + x] for c in vec)
            mask = [s for s, c in enumerate(vec) if FAULT_RESET[c * 3 + x]]
            hit = (cls._intern(new), mask)
            cls._memo[(vid, x)] = hit
        return hit

    def add(self, x, seq, millis):
        i = self.n
        if i == 0:
            self.first_x, self.first_seq, self.first_millis = x, seq, millis
        elif x != self.last_x:
            self.chg = (i, seq, millis)
        self.vec, mask = self._move(self.vec, x)
        for s in mask:
            self.rs_idx[s] = i
            self.rs_seq[s] = seq
            self.rs_millis[s] = millis
        self.last_x = x
        self.n = i + 1

    def row(self):
        return (
            self.key, self.blk, self.n, list(self._vecs[self.vec]), self.rs_idx,
            self.rs_seq, self.rs_millis, self.first_x, self.last_x, self.first_seq,
            self.first_millis, self.chg[0], self.chg[1], self.chg[2],
        )


def _pylist(arr):
    """Python values of an Arrow column; numeric columns without NULLs go through numpy."""
    if arr.null_count == 0 and (pa.types.is_integer(arr.type) or pa.types.is_floating(arr.type)):
        return arr.to_numpy().tolist()
    return arr.to_pylist()


def _rows(batches, cols):
    for rb in batches:
        data = [_pylist(rb.column(c)) for c in cols]
        yield from zip(*data)


def _summaries(batches):
    out = []
    cur = None
    for key, blk, x, seq, millis in _rows(batches, ["key", "blk", "x", "seq", "millis"]):
        if cur is None or key != cur.key or blk != cur.blk:
            if cur is not None:
                out.append(cur.row())
            cur = _BlockTable(key, blk)
        cur.add(x, seq, millis)
        if len(out) >= 4096:
            yield _to_batch(out, _SUMMARY_SCHEMA)
            out = []
    if cur is not None:
        out.append(cur.row())
    if out:
        yield _to_batch(out, _SUMMARY_SCHEMA)


def _arrow_type(dt):
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(dt)


def _to_batch(rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    arrays = [pa.array(list(c), type=_arrow_type(f.dataType)) for c, f in zip(cols, schema.fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])


# ---------------------------------------------------------------- pass 2

_CARRY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("blk", T.LongType()),
        T.StructField("start_code", T.IntegerType()),
        T.StructField("start_rank", T.LongType()),
        T.StructField("c_rs_seq", T.LongType()),
        T.StructField("c_rs_millis", T.LongType()),
        T.StructField("c_rs_rank", T.LongType()),
        T.StructField("c_prev_x", T.IntegerType()),
        T.StructField("c_run_seq", T.LongType()),
        T.StructField("c_run_millis", T.LongType()),
        T.StructField("c_run_rank", T.LongType()),
    ]
)


def _carry(batches):
    """Fold each key's block tables in block order (rows arrive sorted by key, block).

    Streams through the partition: only the running state of the current key
    is held, never a key's list of blocks.
    """
    cols = [
        "key", "blk", "n", "end_code", "rs_idx", "rs_seq", "rs_millis", "first_x", "last_x",
        "first_seq", "first_millis", "chg_idx", "chg_seq", "chg_millis", "init_code",
    ]
    out = []
    cur = None
    for (key, blk, n, end_code, rs_idx, rs_seq, rs_millis, first_x, last_x, first_seq,
         first_millis, chg_idx, chg_seq, chg_millis, init_code) in _rows(batches, cols):
        if key != cur:
            cur = key
            code = 0 if init_code is None else int(init_code)
            rank = 0
            rs = (None, None, None)
            prev_x = None
            run = (None, None, None)
        out.append((key, blk, code, rank, rs[0], rs[1], rs[2], prev_x, run[0], run[1], run[2]))
        idx = rs_idx[code]
        if idx >= 0:
            rs = (rs_seq[code], rs_millis[code], rank + idx)
        if chg_idx >= 0:
            run = (chg_seq, chg_millis, rank + chg_idx)
        elif prev_x is None or first_x != prev_x:
            run = (first_seq, first_millis, rank)
        code = end_code[code]
        rank += n
        prev_x = last_x
        if len(out) >= 8192:
            yield _to_batch(out, _CARRY_SCHEMA)
            out = []
    if out:
        yield _to_batch(out, _CARRY_SCHEMA)


# ---------------------------------------------------------------- pass 3

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("o1", T.LongType()),
        T.StructField("o2", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("millis", T.LongType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("rank", T.LongType()),
        T.StructField("code_before", T.IntegerType()),
        T.StructField("code_after", T.IntegerType()),
        T.StructField("fired", T.BooleanType()),
        T.StructField("rearmed", T.BooleanType()),
        T.StructField("rs_seq", T.LongType()),
        T.StructField("rs_millis", T.LongType()),
        T.StructField("rs_rank", T.LongType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("run_millis", T.LongType()),
        T.StructField("run_rank", T.LongType()),
    ]
)


def _emit(batches):
    cols = [
        "key", "blk", "o1", "o2", "seq", "millis", "x", "start_code", "start_rank",
        "c_rs_seq", "c_rs_millis", "c_rs_rank", "c_prev_x", "c_run_seq", "c_run_millis", "c_run_rank",
    ]
    out = []
    cur = None
    for (key, blk, o1, o2, seq, millis, x, sc, sr, rsq, rsm, rsr, px, rnq, rnm, rnr) in _rows(batches, cols):
        if cur != (key, blk):
            cur = (key, blk)
            code, rank = sc, sr
            rs = (rsq, rsm, rsr)
            prev_x = px
            run = (rnq, rnm, rnr)
        t = code * 3 + x
        if FAULT_RESET[t]:
            rs = (seq, millis, rank)
        if prev_x is None or x != prev_x:
            run = (seq, millis, rank)
        after = NEXT[t]
        out.append((key, o1, o2, seq, millis, x, rank, code, after, FIRE[t], REARM[t], rs[0], rs[1], rs[2], run[0], run[1], run[2]))
        code = after
        rank += 1
        prev_x = x
        if len(out) >= 8192:
            yield _to_batch(out, SCAN_SCHEMA)
            out = []
    if out:
        yield _to_batch(out, SCAN_SCHEMA)


# ---------------------------------------------------------------- the scan

def block_edges(df: DataFrame, order_col: str = "o1", max_blocks: int = 4096, rows_per_block: int = 1 << 17) -> list[float]:
    """Inner edges that cut the order column into blocks; none when every key fits in one.

    The edges are quantiles of the rows of all keys with more than
    ``rows_per_block`` rows, so such a key has about that many rows in a block
    at most, however unevenly its order values lie: one reading from 1970 moves
    no edge. There are never more than ``max_blocks`` blocks.
    """
    busy = df.groupBy("key").count().where(F.col("count") > rows_per_block)
    total = busy.agg(F.sum("count")).first()[0]
    if total is None:
        return []
    blocks = min(max_blocks, -(-int(total) // rows_per_block) + 1)
    rows = df.join(busy.select("key"), "key", "left_semi")
    cuts = rows.select(F.col(order_col).cast("double").alias("o")).approxQuantile("o", [i / blocks for i in range(1, blocks)], 0.25 / blocks)
    return sorted(set(cuts))


def in_blocks(df: DataFrame, edges: list[float], order_col: str = "o1") -> DataFrame:
    """Add ``blk``, the number of the block each row's order value falls in."""
    if not edges:
        return df.withColumn("blk", F.lit(0).cast("long"))
    inf = float("inf")
    cut = Bucketizer(splits=[-inf, *edges, inf], inputCol="_o", outputCol="_b")
    return cut.transform(df.withColumn("_o", F.col(order_col).cast("double"))).withColumn("blk", F.col("_b").cast("long")).drop("_o", "_b")


def debounce_scan(
    df: DataFrame,
    init: DataFrame | None = None,
    max_blocks: int = 4096,
    rows_per_block: int = 1 << 17,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the debounce over ``df`` and return one row per reading (``SCAN_SCHEMA``).

    ``df`` has columns ``key`` (string), ``o1`` and ``o2`` (the order, o1 not
    NULL), ``seq``, ``millis`` (nullable longs) and ``x`` (class 0, 1 or 2), one
    row per reading. ``init`` optionally gives ``(key, init_code)`` start codes;
    keys without one start from ``(false, 0, 0)``. Rows with a NULL key belong
    to no motor and are not debounced.
    """
    spark = df.sparkSession
    ship_package(spark)
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(
        F.col("key").cast("string"), F.col("o1").cast("long"), F.col("o2").cast("long"),
        F.col("seq").cast("long"), F.col("millis").cast("long"), F.col("x").cast("int"),
    ).where(F.col("key").isNotNull())
    # Written once to the checkpoint folder: the search for edges and the passes read it back.
    base = base.checkpoint(eager=True)
    edges = block_edges(base, "o1", max_blocks, rows_per_block)
    blocks = in_blocks(base, edges)
    blocks = blocks.repartition(nparts, "key", "blk").sortWithinPartitions("key", "blk", "o1", "o2")
    cols = [
        "key", "blk", "o1", "o2", "seq", "millis", "x", "start_code", "start_rank",
        "c_rs_seq", "c_rs_millis", "c_rs_rank", "c_prev_x", "c_run_seq", "c_run_millis", "c_run_rank",
    ]
    if not edges:
        # One block per key: every block starts from the key's initial state.
        start = F.lit(0)
        if init is not None:
            blocks = blocks.join(init.select("key", F.col("init_code").cast("int").alias("_init")), "key", "left")
            blocks = blocks.sortWithinPartitions("key", "blk", "o1", "o2")
            start = F.coalesce(F.col("_init"), F.lit(0))
        nul = F.lit(None)
        first = blocks.select(
            "key", "blk", "o1", "o2", "seq", "millis", "x", start.cast("int").alias("start_code"),
            F.lit(0).cast("long").alias("start_rank"), nul.cast("long").alias("c_rs_seq"),
            nul.cast("long").alias("c_rs_millis"), nul.cast("long").alias("c_rs_rank"),
            nul.cast("int").alias("c_prev_x"), nul.cast("long").alias("c_run_seq"),
            nul.cast("long").alias("c_run_millis"), nul.cast("long").alias("c_run_rank"),
        )
        return first.mapInArrow(_emit, SCAN_SCHEMA)

    summaries = blocks.select("key", "blk", "x", "seq", "millis").mapInArrow(_summaries, _SUMMARY_SCHEMA)
    if init is not None:
        summaries = summaries.join(init.select("key", F.col("init_code").cast("int")), "key", "left")
    else:
        summaries = summaries.withColumn("init_code", F.lit(None).cast("int"))
    carry = (
        summaries.repartition(nparts, "key").sortWithinPartitions("key", "blk")
        .select("key", "blk", "n", "end_code", "rs_idx", "rs_seq", "rs_millis", "first_x", "last_x",
                "first_seq", "first_millis", "chg_idx", "chg_seq", "chg_millis", "init_code")
        .mapInArrow(_carry, _CARRY_SCHEMA)
    )

    joined = blocks.join(carry, ["key", "blk"], "inner").sortWithinPartitions("key", "blk", "o1", "o2")
    return joined.select(*cols).mapInArrow(_emit, SCAN_SCHEMA)


def scheduled_col(code):
    return (code >= F.lit(12))


def last_col(code):
    return ((code % 12) / 4).cast("int")


def count_col(code):
    return (code % 4).cast("int")


def state_code_col(scheduled, last, count):
    return (F.when(scheduled, 12).otherwise(0) + last * 4 + count).cast("int")
