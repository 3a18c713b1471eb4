"""Awkward input: lagging partitions, broken text, silent motors, unreachable snapshots, refused lines."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from rotorcast.config import work_dir
from rotorcast.functions.codec import Payload
from rotorcast.operators import scheduler as S
from rotorcast.operators import training as TR
from rotorcast.operators.debounce import block_edges, in_blocks
from rotorcast.operators.decode import decode_payloads
from rotorcast.schemas import MESSAGES
from rotorcast.sources.messages import broker_messages
from rotorcast.sources.telemetry_table import create_telemetry_table
from rotorcast.streaming import alerting, ingest
from rotorcast.streaming.common import run_to_end, started_for

NOON = 1_772_539_200_000


def payload(millis: int, *metrics: dict) -> bytes:
    msg = Payload()
    msg.timestamp = millis
    for m in metrics:
        msg.metric.add(**m)
    return msg.SerializeToString()


def log(spark, rows):
    """Messages from (offset, partition, key, value, arrival in seconds after noon)."""
    made = [(o, "ingest", p, k, bytearray(v), NOON / 1000 + s) for o, p, k, v, s in rows]
    df = spark.createDataFrame(made, "offset long, topic string, partition int, key string, value binary, at double")
    return df.withColumn("arrived_at", F.timestamp_seconds("at")).select(*MESSAGES.names)


def test_newest_window_stream_keeps_a_partition_an_hour_behind(spark):
    root = work_dir(spark, "test_lagging_partition")
    ahead = log(spark, [(i, 0, "a", payload(NOON + i, {"name": "speed", "type": 0}), 3600 + 3 * i) for i in range(6)])
    behind = log(spark, [(i, 1, "b", payload(NOON + i, {"name": "speed", "type": 0}), 3 * i) for i in range(6)])
    seen = {}

    def keep(batch, _epoch):
        seen.update({(r.motor_id, r.batch_start_ms): r.seq for r in batch.collect()})

    # The partition that lags arrives later, after a restart.
    for df in (ahead, behind):
        df.coalesce(1).write.mode("append").parquet(root + "/input")
        stream = spark.readStream.schema(MESSAGES).parquet(root + "/input")
        query = ingest.newest_window_stream(stream).writeStream.outputMode("update").foreachBatch(keep)
        run_to_end(query.option("checkpointLocation", root + "/checkpoint").trigger(availableNow=True).start())
    assert sorted(seen) == sorted([("a", NOON + 3_600_000 + 3000 * i) for i in range(6)] + [("b", NOON + 3000 * i) for i in range(6)])


def test_broken_text_and_all_value_slots_decode(spark):
    slots = [
        {"name": "d", "type": 0, "double_value": 1.5}, {"name": "f", "type": 1, "float_value": 2.5}, {"name": "l", "type": 2, "long_value": -(1 << 63)},
        {"name": "i", "type": 3, "int_value": -7}, {"name": "b", "type": 4, "bool_value": True}, {"name": "s", "type": 5, "string_value": "text"},
        {"name": "y", "type": 6, "bytes_value": b"\xff\x00"},
    ]
    msg = Payload.FromString(payload(5, *slots))
    msg.position.latitude, msg.position.longitude, msg.body = 1.0, 2.0, b"body"
    good = msg.SerializeToString()
    # Corrupted for the test: one byte of the name and of the text is no UTF-8.
    bad = payload(6, {"name": "nameX", "type": 5, "string_value": "textX"}).replace(b"X", b"\xff")
    rows = {r.n: r for r in decode_payloads(spark.createDataFrame([(1, good), (2, bad)], "n int, value binary")).collect()}
    first = rows[1].payload
    assert (first.timestamp, first.position.latitude, first.position.longitude, bytes(first.body)) == (5, 1.0, 2.0, b"body")
    values = [next(v for v in list(m.asDict().values())[2:] if v is not None) for m in first.metric]
    assert values[:6] == [1.5, 2.5, -(1 << 63), -7, True, "text"] and bytes(values[6]) == b"\xff\x00"
    if rows[2].error is None:
        assert [(m.name, m.string_value) for m in rows[2].payload.metric] == [("name�", "text�")]
    assert (rows[2].payload is None) == (rows[2].error is not None)


def test_silent_motor_is_alerted_while_the_stream_runs(spark):
    root = work_dir(spark, "test_silent_motor")
    rows = [(w, "m", w, NOON, NOON, 2) for w in range(4)]
    spark.createDataFrame(rows, "w long, motor_id string, seq long, millis long, t long, state int").coalesce(1).write.parquet(root + "/input")

    def start(**trigger):
        scored = spark.readStream.schema("w long, motor_id string, seq long, millis long, t long, state int").parquet(root + "/input")
        out = alerting.window_alert_stream(scored, 500 if "processingTime" in trigger else None).writeStream
        with started_for(spark, trigger):
            return out.foreachBatch(alerting.alert_outbox_writer(root + "/outbox")).option("checkpointLocation", root + "/checkpoint").trigger(**trigger).start()

    live = start(processingTime="500 milliseconds")
    try:
        for _ in range(60):
            time.sleep(0.5)
            sent = alerting._read(spark, root + "/outbox", alerting.OUTBOX_SCHEMA).count()
            if sent:
                break
    finally:
        live.stop()
    assert sent == 1
    run_to_end(start(availableNow=True))
    assert alerting.finish_alert_branch(spark, root).count() == 1


def test_replaced_table_starts_afresh(spark):
    root, name = work_dir(spark, "test_replace"), f"telemetry_replaced_{time.time_ns()}"
    old = spark.createDataFrame([(1, "m", "speed", 1.0)], "millis long, motor_id string, metric string, value float")
    assert create_telemetry_table(spark, name, root, source=old).count() == 1
    assert create_telemetry_table(spark, name, root, replace=True).count() == 0


def test_one_old_reading_does_not_gather_a_busy_motor(spark):
    rows = spark.range(4000).select(F.lit("busy").alias("key"), (F.col("id") + NOON).alias("o1")).unionByName(spark.createDataFrame([("busy", 0), ("calm", 5)], "key string, o1 long"))
    edges = block_edges(rows, rows_per_block=100)
    sizes = in_blocks(rows, edges).groupBy("key", "blk").count().agg(F.max("count")).first()[0]
    assert sizes <= 150
    assert block_edges(rows) == []


@pytest.mark.parametrize("state", [(False, 0, 5), (True, 3, 0), (False, -1, 3)])
def test_snapshot_values_outside_their_ranges_are_refused(spark, state):
    snapshot = spark.createDataFrame([("m", *state)], "motor_id string, scheduled boolean, last_state int, count int")
    with pytest.raises(Exception, match="not reachable"):
        S.snapshot_codes(snapshot).collect()


def test_trained_and_refused_lines_are_all_lines(spark, tables):
    lines = spark.read.parquet(f"{tables}/training_text.parquet")
    parsed = TR.parse_lines(lines)
    trained = TR.core_training_rows(TR.parsed_rows(parsed))
    refused = TR.refused_lines(parsed, labels=[0.0, 1.0, 2.0])
    assert trained.count() + refused.count() == lines.count()
    assert refused.select("line").exceptAll(lines.select(F.col("value").alias("line"))).count() == 0


def test_broker_records_become_messages(spark):
    rows = [("ingest", 0, 1, b"MTR 1 ", b"x"), ("ingest", 0, 2, b"m\xff", None), ("ingest", 1, 3, None, b""), ("model", 0, 4, b"m", b"x")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary").withColumn("timestamp", F.timestamp_seconds(F.lit(1)))
    got = broker_messages(records)
    assert got.columns == MESSAGES.names
    assert {(r.offset, r.key) for r in got.collect()} == {(1, "MTR 1 "), (2, "m�"), (3, None)}
