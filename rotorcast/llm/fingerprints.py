"""Fixed-size digests of whole texts that can be compared without the texts.

A digest counts hashed byte triplets in buckets and keeps, for each bucket, the
quartile its count falls in, together with the text's length on a log scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.common import SLICE_CHARS, map_arrow

BUCKETS = 256
#: Hexadecimal digits of the length, before those of the buckets.
HEAD = 2
#: Largest difference: three steps in every bucket.
WORST = 3 * BUCKETS


def digest(text: str) -> str:
    """The digest of a text: two digits for its length, then two bits per bucket.

    Equal texts have equal digests. Texts below three bytes have no triplet and
    get all-zero buckets.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    length = min(255, round(8 * np.log2(1 + len(data))))
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(data) - 2, 0), SLICE_CHARS):
        part = data[start : start + SLICE_CHARS + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> 24, minlength=BUCKETS)
    ranked = np.sort(counts)
    cuts = ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    levels = (counts[:, None] > cuts).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = levels[:, 0] << 6 | levels[:, 1] << 4 | levels[:, 2] << 2 | levels[:, 3]
    return f"{length:0{HEAD}x}" + packed.tobytes().hex()


def with_digests(df: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and a digest column for each text column.

    ``texts`` maps text columns to names of digest columns. NULL counts as
    empty. Each row is digested on its own, however many rows are alike.
    """
    names = list(texts)
    rows = df.select(*keep, *names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)]), *(f"`{t}` string" for t in texts.values())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([digest(t.as_py() or "") for t in batch.column(name)], pa.string()) for name in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *made], [*keep, *texts.values()])

    return map_arrow(rows, work, schema)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two digests, from 0 (nothing alike) to 1 (equal digests).

    The difference adds the steps between the buckets' quartiles and, beyond
    one step, those between the lengths; it is bounded, and so is the score.
    NULL if either digest is NULL.
    """

    def read(x: Column) -> tuple[Column, list[Column]]:
        # The length, and the buckets' two-bit levels in words of 32 bits.
        words = [F.conv(F.substring(x, HEAD + 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BUCKETS // 16)]
        return F.conv(F.substring(x, 1, HEAD), 16, 10).cast("int"), words

    (la, wa), (lb, wb) = read(a), read(b)
    low = F.lit(0x55555555)
    steps = F.lit(0)
    for p, q in zip(wa, wb):
        # |p - q| per two-bit field, from its high and low bits: thermometer codes
        # turn each level into as many ones, so that XOR counts the steps.
        codes = []
        for w in (p, q):
            high, one = F.shiftright(w, 1).bitwiseAND(low), w.bitwiseAND(low)
            codes.append((high.bitwiseOR(one), high, high.bitwiseAND(one)))
        for x, y in zip(*codes):
            steps = steps + F.bit_count(x.bitwiseXOR(y))
    apart = steps + F.greatest(F.abs(la - lb) - 1, F.lit(0))
    return F.greatest(F.lit(0.0), 1.0 - apart / F.lit(float(WORST)))
