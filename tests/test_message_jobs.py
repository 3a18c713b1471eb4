"""Message jobs against SQL over a plain-Python decode of the same log.

The log is decoded row by row with the codec (outside Spark) into a metric
table; DuckDB then states each job's result. This checks every Spark column
rule after the decoder: copies, stored and scored values, newest picks, lags,
profiles and the keyed-insert rejects.
"""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rotorcast.functions import codec
from rotorcast.operators import telemetry as TL
from rotorcast.plans import messages as M
from tests.compare import assert_same

SLOTS = ["double_value", "float_value", "long_value", "int_value", "bool_value", "string_value", "bytes_value"]
TYPES = ["DOUBLE", "FLOAT", "INT64", "INT32", "BOOL", "STRING", "BYTES"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return tables, build_log(tables)


def build_log(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW telemetry AS SELECT * FROM read_parquet('{tables}/telemetry.parquet')")
    raw = con.execute(
        f"SELECT DISTINCT \"partition\", \"offset\" AS seq, key AS motor_id, value, arrived_at FROM read_parquet('{tables}/messages.parquet') WHERE topic = 'ingest'"
    ).fetchdf()
    msgs, mets = [], []
    for p, seq, key, value, arrived in raw.itertuples(index=False):
        msg, err = codec.decode(None if value is None or value is pd.NA else bytes(value))
        ts = msg.timestamp if msg is not None and msg.HasField("timestamp") else None
        key = None if key is None or key is pd.NA else key
        msgs.append((p, seq, key, arrived, ts, err))
        if msg is None:
            continue
        for pos, m in enumerate(msg.metric):
            d = m.double_value if m.HasField("double_value") else None
            f = m.float_value if m.HasField("float_value") else None
            with np.errstate(over="ignore"):
                stored = np.float32(d) if TYPES[m.type] == "DOUBLE" and d is not None else (np.float32(f) if TYPES[m.type] != "DOUBLE" and f is not None else None)
            with np.errstate(over="ignore"):
                scored32 = float(np.float32(0.0 if d is None else d))
            mets.append((p, seq, pos, key, ts, m.name, TYPES[m.type], d, None if stored is None else float(stored), scored32))
    # Arrow keeps NULL and NaN apart, which pandas float columns would merge.
    msg_cols = list(zip(*msgs)) if msgs else [[]] * 6
    con.register("msgs", pa.table({
        "partition": pa.array(msg_cols[0], pa.int32()), "seq": pa.array(msg_cols[1], pa.int64()),
        "motor_id": pa.array(msg_cols[2], pa.string()),
        "arrived_at": pa.array([pd.Timestamp(t).tz_convert("UTC").to_pydatetime() for t in msg_cols[3]], pa.timestamp("us", tz="UTC")),
        "ts": pa.array(msg_cols[4], pa.int64()), "error": pa.array(msg_cols[5], pa.string()),
    }))
    met_cols = list(zip(*mets))
    con.register("mets", pa.table({
        "partition": pa.array(met_cols[0], pa.int32()), "seq": pa.array(met_cols[1], pa.int64()),
        "pos": pa.array(met_cols[2], pa.int32()), "motor_id": pa.array(met_cols[3], pa.string()),
        "ts": pa.array(met_cols[4], pa.int64()), "name": pa.array(met_cols[5], pa.string()),
        "type": pa.array(met_cols[6], pa.string()), "dv": pa.array(met_cols[7], pa.float64()),
        "stored": pa.array(met_cols[8], pa.float64()), "scored32": pa.array(met_cols[9], pa.float64()),
    }))
    return con


def test_decode_errors(spark, log):
    tables, con = log
    sql = "SELECT \"partition\", seq FROM msgs WHERE error IS NOT NULL"
    assert_same(M.decode_errors(spark, tables).select("partition", "seq"), con, sql)


def test_explode_telemetry(spark, log):
    tables, con = log
    sql = "SELECT \"partition\", seq, pos, motor_id, ts AS millis, name AS metric, stored AS value FROM mets"
    assert_same(M.explode_telemetry(spark, tables), con, sql)


def test_pivot_features(spark, log):
    tables, con = log
    feats = ", ".join(
        f"coalesce((SELECT dv FROM mets x WHERE x.\"partition\" = m.\"partition\" AND x.seq = m.seq AND x.name = '{n}' ORDER BY pos DESC LIMIT 1), 0.0) AS {n}"
        for n in ["speed", "voltage", "current", "temp", "noise", "vibration"]
    )
    sql = f"SELECT \"partition\", seq, motor_id, ts AS millis, {feats} FROM msgs m WHERE error IS NULL"
    assert_same(M.pivot_features(spark, tables), con, sql)


def test_metric_name_profile(spark, log):
    tables, con = log
    sql = """SELECT name AS metric, type, count(*) AS entries, count(DISTINCT ("partition", seq)) AS messages,
                    count(DISTINCT motor_id) AS motors,
                    name IN ('speed', 'voltage', 'current', 'temp', 'noise', 'vibration') AS scored
             FROM mets GROUP BY name, type"""
    assert_same(M.metric_name_profile(spark, tables), con, sql)


def test_stored_vs_scored(spark, log):
    tables, con = log
    sql = """SELECT * FROM (
               SELECT "partition", seq, pos, motor_id, name AS metric, type, stored AS stored_value,
                      coalesce(dv, 0.0) AS scored_value, scored32,
                      EXISTS (SELECT 1 FROM mets y WHERE y."partition" = x."partition" AND y.seq = x.seq AND y.name = x.name AND y.pos > x.pos) AS shadowed
               FROM mets x WHERE name IN ('speed', 'voltage', 'current', 'temp', 'noise', 'vibration'))
             WHERE shadowed OR stored_value IS NULL
                OR NOT (stored_value = scored32 OR (isnan(stored_value) AND isnan(scored32)))"""
    got = M.stored_vs_scored_values(spark, tables)
    assert got.count() == con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


@pytest.mark.parametrize("batch", ["arrival", "day"])
def test_newest_payload(spark, log, batch):
    tables, con = log
    if batch == "arrival":
        b, job = "epoch_ms(arrived_at) // 3000", M.newest_payload_per_batch
        width = 3000
    else:
        b, job = "coalesce(ts, 0) // 86400000", M.newest_payload_per_day
        width = 86400000
    sql = f"""SELECT motor_id, b * {width} AS batch_start_ms, seq, ts AS millis FROM (
                SELECT *, {b} AS b, row_number() OVER (PARTITION BY motor_id, {b} ORDER BY coalesce(ts, 0) DESC, seq DESC) AS k
                FROM msgs WHERE error IS NULL AND motor_id IS NOT NULL) WHERE k = 1"""
    assert_same(job(spark, tables), con, sql)


def test_payload_arrival_lag(spark, log):
    tables, con = log
    sql = """SELECT motor_id, count(*) AS messages, count(ts) AS timed,
                    count(*) FILTER (WHERE epoch_ms(arrived_at) - ts > 60000) AS late,
                    count(*) FILTER (WHERE epoch_ms(arrived_at) - ts < 0) AS early,
                    max(epoch_ms(arrived_at) - ts) AS max_lag_ms
             FROM msgs WHERE error IS NULL AND motor_id IS NOT NULL GROUP BY motor_id"""
    assert_same(M.payload_arrival_lag(spark, tables), con, sql)


def test_telemetry_key_rejects(spark, log):
    tables, con = log
    sql = """WITH k AS (
               SELECT m.*, EXISTS (SELECT 1 FROM telemetry t WHERE t.motor_id = m.motor_id AND t.metric = m.name AND t.millis = m.ts) AS in_table,
                      row_number() OVER (PARTITION BY motor_id, name, ts ORDER BY seq, pos, "partition") AS rn
               FROM mets m)
             SELECT "partition", seq, pos,
                    CASE WHEN motor_id IS NULL OR ts IS NULL THEN 'null_key' WHEN in_table THEN 'already_stored' ELSE 'repeated_key' END AS reason
             FROM k WHERE motor_id IS NULL OR ts IS NULL OR in_table OR rn > 1"""
    assert_same(M.telemetry_key_rejects(spark, tables).select("partition", "seq", "pos", "reason"), con, sql)


def test_metric_profile_shuffles_one_row_per_message(spark):
    rows = [(0, 1, "a", ["speed", "speed", "x"]), (0, 1, "a", ["speed", "speed", "x"]), (0, 2, None, ["x", None]), (1, 2, "b", ["speed"]), (1, 3, "b", [])]
    sent = spark.createDataFrame(rows, "partition int, seq long, motor_id string, names array<string>")
    metrics = F.transform("names", lambda n: F.struct(n.alias("name"), F.lit("DOUBLE").alias("type")))
    found = TL.metric_profile(sent.select("partition", "seq", "motor_id", F.struct(metrics.alias("metric")).alias("payload")))
    assert {r.metric: (r.entries, r.messages, r.motors, r.scored) for r in found.collect()} == {"speed": (3, 2, 2, True), "x": (2, 2, 1, False), None: (1, 1, 0, False)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression")
