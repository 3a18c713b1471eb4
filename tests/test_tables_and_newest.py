"""Keyed telemetry inserts and the newest-payload rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rotorcast.config import work_dir
from rotorcast.operators.newest import newest_payload_per_batch
from rotorcast.sources.telemetry_table import append_telemetry, create_telemetry_table


def test_keyed_insert_rejects_and_is_idempotent(spark):
    run = work_dir(spark, "test_table")
    name = "telemetry_test_" + run.rsplit("/", 1)[-1]
    stored = spark.createDataFrame([(1000, "m1", "speed", 1.0)], "millis long, motor_id string, metric string, value float")
    create_telemetry_table(spark, name, run + "/t", source=stored)
    new = spark.createDataFrame(
        [
            (0, 1, 0, "m1", 1000, "speed", 2.0),
            (0, 2, 0, "m1", 2000, "speed", 3.0),
            (0, 3, 0, "m1", 2000, "speed", 4.0),
            (0, 4, 0, None, 2000, "speed", 5.0),
            (0, 5, 0, "m1", None, "speed", 6.0),
            (0, 6, 0, "M1", 2000, "speed", float("nan")),
            (0, 7, 0, "m1 ", 2000, "speed", None),
        ],
        "partition int, seq long, pos int, motor_id string, millis long, metric string, value float",
    )
    table, rejects = append_telemetry(spark, name, new)
    reasons = {r.seq: r.reason for r in rejects.collect()}
    assert reasons == {1: "already_stored", 3: "repeated_key", 4: "null_key", 5: "null_key"}
    assert table.count() == 4
    assert table.where((F.col("motor_id") == "m1") & (F.col("millis") == 1000)).first().value == 1.0
    table2, rejects2 = append_telemetry(spark, name, new)
    assert table2.count() == 4
    assert {r.reason for r in rejects2.collect()} == {"already_stored", "null_key"}
    with pytest.raises(Exception):
        append_telemetry(spark, name, new, strict=True)


def test_newest_payload_rules(spark):
    rows = [
        ("a", 1, 20, 0), ("a", 2, 10, 0),
        ("b", 1, 20, 0), ("b", 2, 20, 0),
        ("c", 1, 5, 0), ("c", 2, None, 0),
        ("d", 1, None, 0),
        (None, 9, 99, 0),
    ]
    df = spark.createDataFrame(rows, "motor_id string, seq long, millis long, t long").withColumn(
        "arrived_at", F.timestamp_millis(F.lit(1000))
    )
    got = {r.motor_id: (r.seq, r.millis) for r in newest_payload_per_batch(df, 3000).collect()}
    assert got == {"a": (1, 20), "b": (2, 20), "c": (1, 5), "d": (1, None)}


def test_outbox_delivery_uses_the_callers_publisher(spark, tmp_path):
    import json
    import os

    from rotorcast.functions.alerts import deliver_outbox, maintenance_events, outbox_rows

    alerts = spark.createDataFrame([("m1", 5, 1000, 2), ("m2", 7, None, 1)], "motor_id string, seq long, millis long, state int")
    box = outbox_rows(maintenance_events(alerts))
    out_dir = str(tmp_path)

    def factory():
        def publish(topic, payload, qos, retained):
            name = os.path.join(out_dir, f"{topic.replace('/', '_')}.json")
            with open(name, "w") as fh:
                fh.write(json.dumps({"topic": topic, "payload": payload.decode("utf-8"), "qos": qos, "retained": retained}))

        return publish

    deliver_outbox(box, factory)
    sent = {f: json.load(open(os.path.join(out_dir, f))) for f in os.listdir(out_dir)}
    assert set(sent) == {"m1_alerts.json", "m2_alerts.json"}
    m1 = json.loads(sent["m1_alerts.json"]["payload"])
    assert (m1["timestamp"], m1["details"]["start"], m1["details"]["end"]) == (1000, 1000, 7201000)
    assert sent["m2_alerts.json"]["qos"] == 0 and sent["m2_alerts.json"]["retained"] is False
    m2 = json.loads(sent["m2_alerts.json"]["payload"])
    assert (m2["timestamp"], m2["details"]["start"], m2["details"]["end"]) == (0, 14400000, 18000000)
    assert list(m1) == ["id", "description", "timestamp", "type", "details"]
