"""The message log of topic ``ingest``: batch and streaming reads.

A message is one row of ``(offset, topic, partition, key, value, arrived_at)``.
Rows equal in ``(topic, partition, offset)`` are copies of one message (a
re-delivery), so any count over messages first removes those copies; the
newest-payload picks are idempotent and need no such step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import INGEST_TOPIC
from rotorcast.operators.decode import decode_payloads
from rotorcast.schemas import MESSAGES

IDENTITY = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, path: str, topic: str = INGEST_TOPIC) -> DataFrame:
    """Read the message log with its fixed schema, keeping one topic."""
    df = spark.read.schema(MESSAGES).parquet(path)
    return df.where(F.col("topic") == F.lit(topic))


def broker_messages(records: DataFrame, topic: str = INGEST_TOPIC) -> DataFrame:
    """Message log rows of one topic, from records as a broker delivers them.

    ``records`` (batch or stream) has ``topic``, ``partition``, ``offset``, binary
    ``key`` and ``value`` and ``timestamp``. Keys are read as UTF-8, with U+FFFD for
    bytes that are none; case and blanks stay, and a NULL key stays NULL.
    """
    return records.where(F.col("topic") == F.lit(topic)).select(
        "offset",
        "topic",
        "partition",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        "value",
        F.col("timestamp").alias("arrived_at"),
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep one row per message identity (topic, partition, offset).

    Copies are exact, so a distinct over the selected columns removes them
    with a hash aggregate instead of a sort.
    """
    return df.distinct()


def decoded_messages(
    messages: DataFrame, with_arrival: bool = False, dedupe: bool = True, keep_value: bool = False
) -> DataFrame:
    """Decode messages into ``(partition, seq, motor_id, [arrived_at], payload, error)``.

    Copies are removed on the raw bytes, which are smaller than the decoded
    struct, so the single shuffle moves as little as possible.
    """
    cols = ["topic", "partition", "offset", "key", "value"] + (["arrived_at"] if with_arrival else [])
    df = messages.select(*cols)
    if dedupe:
        df = distinct_messages(df)
    df = df.select(
        "partition",
        F.col("offset").alias("seq"),
        F.col("key").alias("motor_id"),
        *(["arrived_at"] if with_arrival else []),
        "value",
    )
    return decode_payloads(df, keep_value=keep_value, shuffled=dedupe)
