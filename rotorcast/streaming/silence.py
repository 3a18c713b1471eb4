"""Motors that stop reporting, found while their silence lasts.

The stream keeps each motor's times of contact: spans in which no two arrivals are
further apart than the limit. Spans can be put together in any order and more than
once, so late arrivals split a silence, and a micro-batch that runs again after a
failure changes nothing. What lies between two spans, or after the last one, is a
silence; the newest arrival of any motor is the clock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorcast.config import table_path, work_dir
from rotorcast.schemas import MESSAGES
from rotorcast.streaming.common import exists, read_stream, run_to_end

#: Silence that is reported: six hours.
LIMIT_MS = 21_600_000
#: Micro-batches after which all spans are put together and stored as one state.
MERGE_EVERY = 50

_SPANS = "motor_id string, since timestamp, until timestamp"


def contact_spans(spans: DataFrame, limit_ms: int = LIMIT_MS) -> DataFrame:
    """``spans`` (``motor_id``, ``since``, ``until``) with those of a motor joined that are at most ``limit_ms`` apart."""
    order = Window.partitionBy("motor_id").orderBy("since", "until")
    reach = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("since") - F.unix_micros(reach) > limit_ms * 1000, F.lit(True))
    numbered = spans.withColumn("_new", apart.cast("int")).withColumn("_n", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("motor_id", "_n").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_n")


def arrivals(messages: DataFrame, limit_ms: int = LIMIT_MS) -> DataFrame:
    """The first and last arrival of each motor in each stretch of ``limit_ms``.

    Arrivals within one stretch are never a silence apart, so a busy motor costs a
    few rows. Messages without a key count as those of a motor without a name.
    """
    stretch = F.floor(F.unix_micros("arrived_at") / F.lit(limit_ms * 1000))
    return messages.groupBy(F.col("key").alias("motor_id"), stretch.alias("_stretch")).agg(F.min("arrived_at").alias("since"), F.max("arrived_at").alias("until")).drop("_stretch")


def stored_spans(spark: SparkSession, root: str) -> DataFrame:
    """All spans below ``root``: the newest joint state, and those of later micro-batches."""
    def table(name: str) -> DataFrame:
        schema = _SPANS + ", epoch bigint"
        path = f"{root}/{name}"
        return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)

    merged = table("merged")
    newest = merged.agg(F.max("epoch")).first()[0]
    newest = -1 if newest is None else newest
    return merged.where(F.col("epoch") == newest).unionByName(table("spans").where(F.col("epoch") > newest)).drop("epoch")


def silences(spark: SparkSession, root: str, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Every silence known so far: ``motor_id``, ``silent_from`` and ``back_at`` (NULL while it lasts)."""
    spans = contact_spans(stored_spans(spark, root), limit_ms)
    now = spans.agg(F.max(F.unix_micros("until"))).first()[0]
    back = F.lead("since").over(Window.partitionBy("motor_id").orderBy("since"))
    ends = spans.where("motor_id IS NOT NULL").select("motor_id", F.col("until").alias("silent_from"), back.alias("back_at"))
    lasting = F.lit(now) - F.unix_micros("silent_from") > limit_ms * 1000
    return ends.where(F.col("back_at").isNotNull() | lasting)


def silence_writer(root: str, limit_ms: int = LIMIT_MS, merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that adds a micro-batch of messages to the spans below ``root``."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        number = F.lit(epoch).cast("long").alias("epoch")
        contact_spans(arrivals(batch, limit_ms), limit_ms).select("*", number).write.mode("append").partitionBy("epoch").parquet(root + "/spans")
        if epoch % merge_every == merge_every - 1:
            contact_spans(stored_spans(spark, root), limit_ms).select("*", number).write.mode("append").partitionBy("epoch").parquet(root + "/merged")

    return write


def run_silence_stream(spark: SparkSession, messages: DataFrame, root: str, limit_ms: int = LIMIT_MS, **trigger) -> None:
    """Follow a stream of messages; ``silences(spark, root)`` can be read at any time.

    By default all messages that are there are read and the stream ends. A restart with the
    same ``root`` goes on where the last run stopped.
    """
    query = (
        messages.writeStream.foreachBatch(silence_writer(root, limit_ms))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    run_to_end(query)


def silent_motors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motors without any message for more than six hours, with the time they came back."""
    root = work_dir(spark, "silence_stream")
    messages = read_stream(spark, table_path(tables_dir, "messages"), MESSAGES).where(F.col("topic") == F.lit("ingest"))
    run_silence_stream(spark, messages.select("key", "arrived_at"), root)
    return silences(spark, root)
