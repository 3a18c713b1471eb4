"""Jobs over the message log: decode, explode, profile, newest payloads, scoring.

Each job takes a Spark session and the folder of stored tables and returns a
DataFrame. Decoding is one narrow Arrow pass per job. Copies of a message
(equal topic, partition and offset) are removed where a result depends on
them: on the small projection a job needs (features, metric names, lags),
or on the raw bytes when the job returns whole payloads or metric rows.
Newest-payload picks are idempotent and skip that step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import DAY_MS, FEATURES, table_path, work_dir
from rotorcast.functions.alerts import time_to_failure
from rotorcast.functions.features import feature_columns
from rotorcast.operators import telemetry as TL
from rotorcast.operators.forest import hard_vote, load_stored_forest
from rotorcast.operators.newest import newest, newest_payload_per_batch as newest_per_batch, utc_hour
from rotorcast.schemas import MODEL_NODES, TELEMETRY
from rotorcast.sources.messages import IDENTITY, decoded_messages, read_messages
from rotorcast.sources.sinks import write_table
from rotorcast.sources.telemetry_table import append_telemetry as keyed_append
from rotorcast.sources.telemetry_table import create_telemetry_table
from rotorcast.sources.telemetry_table import rebuild_telemetry_table as rebuild

#: So many messages share a task where copies are removed, which bounds its memory whatever the log's length.
MESSAGES_PER_TASK = 250_000


def _messages(spark, tables_dir):
    return read_messages(spark, table_path(tables_dir, "messages"))


def _decoded(spark, tables_dir, **kw):
    return decoded_messages(_messages(spark, tables_dir), **kw)


def _good(spark, tables_dir, **kw):
    return _decoded(spark, tables_dir, **kw).where(F.col("error").isNull())


def _decoded_late_dedupe(spark, tables_dir, **kw):
    """Decoded messages, copies not yet removed: the caller removes them on its
    small projection, so the raw log is never shuffled."""
    return _decoded(spark, tables_dir, dedupe=False, **kw)


def read_forest(spark: SparkSession, tables_dir: str) -> dict:
    nodes = spark.read.schema(MODEL_NODES).parquet(table_path(tables_dir, "model_nodes"))
    return load_stored_forest(nodes)


def read_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TELEMETRY).parquet(table_path(tables_dir, "telemetry"))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message decoded: payload struct, or NULL with an error text."""
    return _decoded(spark, tables_dir).select("partition", "seq", "motor_id", "payload", "error")


def decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with their raw bytes; written as a quarantine table."""
    bad = _decoded_late_dedupe(spark, tables_dir, keep_value=True).where(F.col("error").isNotNull())
    bad = bad.select("partition", "seq", "motor_id", "value", "error").distinct()
    return write_table(bad, work_dir(spark, "decode_quarantine") + "/quarantine")


def explode_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One telemetry row per metric entry of every decoded payload."""
    return TL.explode_telemetry(_good(spark, tables_dir))


def _features(spark, tables_dir):
    good = _decoded_late_dedupe(spark, tables_dir).where(F.col("error").isNull())
    return TL.pivot_features(good).distinct()


def pivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorer's six features of every decoded payload."""
    return _features(spark, tables_dir)


def live_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorer's six features of every decoded payload, with its ``arrived_at``."""
    good = _decoded_late_dedupe(spark, tables_dir, with_arrival=True).where(F.col("error").isNull())
    return good.select("partition", "seq", "arrived_at", *feature_columns(F.col("payload.metric"), FEATURES)).distinct()


def metric_name_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric names and types across decoded payloads, and which the scorer reads."""
    good = _decoded_late_dedupe(spark, tables_dir).where(F.col("error").isNull())
    tasks = max(spark.sparkContext.defaultParallelism, _messages(spark, tables_dir).count() // MESSAGES_PER_TASK)
    return TL.metric_profile(good, partitions=tasks)


def stored_vs_scored_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric entries whose stored value differs from the scored value."""
    good = _decoded_late_dedupe(spark, tables_dir).where(F.col("error").isNull())
    return TL.stored_vs_scored(good).distinct()


def _newest_input(spark, tables_dir):
    d = _decoded(spark, tables_dir, with_arrival=True, dedupe=False).where(F.col("error").isNull())
    return d.select("motor_id", "seq", F.col("payload.timestamp").alias("millis"), "arrived_at", "payload")


def newest_payload_per_batch(spark: SparkSession, tables_dir: str, batch_ms: int = 3000) -> DataFrame:
    """Each motor's newest payload in every 3-second arrival batch."""
    return newest_per_batch(_newest_input(spark, tables_dir), batch_ms, by="arrival")


def newest_payload_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motor's newest payload per UTC day of payload time."""
    return newest_per_batch(_newest_input(spark, tables_dir), DAY_MS, by="payload")


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of messages with the same key and identical bytes under different offsets.

    Candidate groups are found on (key, 64-bit hash, length) without moving
    any bytes; only the candidates' messages are then grouped exactly by their
    bytes, so a hash collision can never merge different payloads.
    """
    m = _messages(spark, tables_dir).where(F.col("key").isNotNull())
    m = m.select(*IDENTITY, "key", "value", "arrived_at").withColumn("_h", F.xxhash64("value")).withColumn(
        "_len", F.length("value")
    )
    cand = (
        m.select(*IDENTITY, "key", "_h", "_len").distinct()
        .groupBy("key", "_h", "_len").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2).select("key", "_h", "_len")
    )
    m = m.join(cand, ["key", "_h", "_len"], "left_semi")
    one = m.distinct()
    g = one.groupBy("key", "value").agg(
        F.min("offset").alias("first_seq"),
        F.max("offset").alias("last_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("key").alias("motor_id"), "first_seq", "last_seq", "copies", "first_arrival", "last_arrival"
    )


def payload_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per motor: how late payloads arrive after their own timestamp."""
    d = _decoded_late_dedupe(spark, tables_dir, with_arrival=True)
    d = d.where(F.col("error").isNull() & F.col("motor_id").isNotNull())
    # Sensors may send any 64-bit number as their time: a lag too long for one is NULL but still late.
    arrived, ts = F.unix_millis("arrived_at"), F.col("payload.timestamp")
    lag = F.try_subtract(arrived, ts)
    d = d.select("partition", "seq", "motor_id", F.col("payload.timestamp").alias("ts"), lag.alias("lag_ms"), (ts < arrived - 60000).alias("late"), (ts > arrived).alias("early"))
    d = d.distinct()
    return d.groupBy("motor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("ts").alias("timed"),
        F.count_if("late").alias("late"),
        F.count_if("early").alias("early"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def approx_distinct_motors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact messages and estimated distinct motors per arrival hour."""
    m = _messages(spark, tables_dir).select(*IDENTITY, "key", "arrived_at").distinct()
    return m.groupBy(utc_hour(F.col("arrived_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("key", 0.01).alias("motors"),
    )


def predict_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-vote forest class of every decoded payload, with the vote counts."""
    forest = read_forest(spark, tables_dir)
    feats = _features(spark, tables_dir)
    scored = hard_vote(feats, forest, list(FEATURES))
    return scored.select("partition", "seq", "motor_id", "millis", "state", "votes_0", "votes_1", "votes_2")


def score_newest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motor's current state: the forest's vote on its newest decodable payload."""
    forest = read_forest(spark, tables_dir)
    d = _newest_input(spark, tables_dir).where(F.col("motor_id").isNotNull())
    d = d.select("motor_id", "seq", "millis", F.coalesce(F.col("millis"), F.lit(0)).alias("_t"), *TL.feature_columns_of("payload"))
    top = newest(d, ["motor_id"], [F.col("_t"), F.col("seq")], ["seq", "millis", *FEATURES])
    scored = hard_vote(top, forest, list(FEATURES))
    return scored.select("motor_id", "seq", "millis", "state", time_to_failure(F.col("state")).alias("ttf_ms"))


def _append(spark, tables_dir):
    run = work_dir(spark, "telemetry_table")
    name = "telemetry_" + run.rsplit("/", 1)[-1]
    create_telemetry_table(spark, name, run + "/telemetry", source=read_telemetry(spark, tables_dir))
    rows = TL.explode_telemetry(_good(spark, tables_dir))
    return keyed_append(spark, name, rows)


def append_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry table after inserting every exploded message row under its key."""
    table, _rejects = _append(spark, tables_dir)
    return table


def telemetry_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded message rows the keyed insert refuses, with the reason."""
    _table, rejects = _append(spark, tables_dir)
    return rejects


def rebuild_telemetry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored telemetry table after it was dropped, created anew and loaded from the message log."""
    name = f"rotorcast.telemetry_{uuid.uuid4().hex}"
    rebuild(spark, name, read_telemetry(spark, tables_dir).select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("seq"), F.lit(0).alias("pos"), "*"))
    table, rejects = rebuild(spark, name, explode_telemetry(spark, tables_dir))
    write_table(rejects, work_dir(spark, "rebuilt_telemetry") + "/rejects")
    return table
