"""Newest payload per motor and batch: the reading the streaming scorer evaluates.

The pick is an aggregate (``max_by`` over an ordering struct), so it combines
map-side before the shuffle and a busy motor costs one partial row per task
and batch. Exact copies of a message pick the same winner, so no de-duplication
is needed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_index(millis: Column, batch_ms: int) -> Column:
    """Batch number of an epoch-millisecond time: floor(millis / batch_ms)."""
    return F.floor(millis / F.lit(batch_ms)).cast("long")


def arrival_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_day(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def newest(df: DataFrame, keys: list[str], order: list[Column], keep: list[str]) -> DataFrame:
    """One row per ``keys`` group: the ``keep`` columns of the row greatest by ``order``."""
    win = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*order)).alias("_w")
    g = df.groupBy(*keys).agg(win)
    return g.select(*keys, *[F.col("_w")[c].alias(c) for c in keep])


def newest_payload_per_batch(decoded: DataFrame, batch_ms: int = 3000, by: str = "arrival") -> DataFrame:
    """Per motor and batch, the message with the greatest payload time, ties to the greatest seq.

    ``decoded`` has ``motor_id, seq, millis`` and, for ``by="arrival"``,
    ``arrived_at``. Batches are cut by arrival time (the stream's micro-batches)
    or, with ``by="payload"``, by the payload time (a missing one counts as 0).
    """
    t = F.coalesce(F.col("millis"), F.lit(0))
    if by == "arrival":
        b = batch_index(arrival_millis(F.col("arrived_at")), batch_ms)
    elif by == "payload":
        b = batch_index(t, batch_ms)
    else:
        raise ValueError(by)
    df = decoded.where(F.col("motor_id").isNotNull()).withColumn("_b", b).withColumn("_t", t)
    out = newest(df, ["motor_id", "_b"], [F.col("_t"), F.col("seq")], ["seq", "millis"])
    return out.select("motor_id", (F.col("_b") * F.lit(batch_ms)).alias("batch_start_ms"), "seq", "millis")
