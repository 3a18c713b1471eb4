"""Streams equal their batch jobs, across micro-batches and restarts from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rotorcast.config import work_dir
from rotorcast.operators import scheduler as S
from rotorcast.operators import telemetry as TL
from rotorcast.operators.decode import decode_payloads
from rotorcast.operators.forest import Node, hard_vote, hard_vote_batches
from rotorcast.schemas import MESSAGES, STATE_PREDICTIONS
from rotorcast.sources.messages import decoded_messages
from rotorcast.sources.telemetry_table import append_telemetry as keyed_append
from rotorcast.sources.telemetry_table import create_telemetry_table
from rotorcast.streaming import alerting, ingest
from rotorcast.streaming.common import read_stream, run_to_end


def _split(spark, src, schema, order, parts, out):
    """Write a table as ``parts`` Parquet files in ``order`` ranges, one per micro-batch."""
    df = spark.read.schema(schema).parquet(src)
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(f"{out}/part={i:03d}")
    return out


def test_debounce_stream_restarts_like_batch(spark, tables):
    root = work_dir(spark, "test_debounce_stream")
    src = _split(spark, f"{tables}/state_predictions.parquet", STATE_PREDICTIONS, "seq", 4, root + "/input")
    run = alerting.AlertRun(root + "/run")

    def once(max_files):
        preds = spark.readStream.schema(STATE_PREDICTIONS).option("maxFilesPerTrigger", max_files).parquet(src + "/*")
        q = (
            alerting.debounce_stream(preds).writeStream.outputMode("append")
            .foreachBatch(alerting.alert_batch_writer(run))
            .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
        )
        run_to_end(q)

    once(1)
    once(2)
    got = sorted(tuple(r) for r in spark.read.parquet(run.alerts).collect())
    preds = spark.read.schema(STATE_PREDICTIONS).parquet(f"{tables}/state_predictions.parquet")
    want = sorted(tuple(r) for r in S.alerts(S.scan_predictions(S.valid_predictions(S.distinct_predictions(preds)))).collect())
    assert got == want
    status = {r.motor_id: (r.scheduled, r.last_state, r["count"], r.alerts, r.last_seq) for r in alerting.motor_status_from_checkpoint(spark, run.checkpoint).collect()}
    batch = {r.motor_id: (r.scheduled, r.last_state, r["count"], r.alerts, r.last_seq) for r in S.motor_status(S.scan_predictions(S.valid_predictions(S.distinct_predictions(preds)))).collect()}
    assert status == batch


def test_ingest_stream_restart_and_replay(spark, tables):
    root = work_dir(spark, "test_ingest_stream")
    src = _split(spark, f"{tables}/messages.parquet", MESSAGES, "offset", 3, root + "/input")
    run = ingest.new_ingest_run(spark, tables, root + "/run")

    def once():
        msgs = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        run_to_end(ingest.start_ingest(spark, msgs.where(F.col("topic") == "ingest"), run))
        spark.catalog.refreshTable(run.table)

    once()
    # Re-reading the whole log as new files must add nothing.
    spark.read.parquet(src + "/*").write.parquet(src + "/part=999")
    once()
    got = spark.table(run.table)
    name = "telemetry_batch_" + root.rsplit("/", 1)[-1]
    create_telemetry_table(spark, name, root + "/batch", source=spark.read.parquet(f"{tables}/telemetry.parquet"))
    rows = TL.explode_telemetry(decoded_messages(spark.read.schema(MESSAGES).parquet(f"{tables}/messages.parquet")).where("error is null"))
    want, rejects = keyed_append(spark, name, rows)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    stream_rejects = spark.read.parquet(run.rejects)
    assert stream_rejects.count() == rejects.count()
    assert stream_rejects.select("partition", "seq", "pos", "reason").exceptAll(rejects.select("partition", "seq", "pos", "reason")).count() == 0
    assert os.path.basename(src) == "input"


def test_alert_stream_equals_batch_composition(spark, tables):
    from rotorcast.config import FEATURES
    from rotorcast.operators.forest import hard_vote, load_stored_forest
    from rotorcast.operators.newest import newest
    from rotorcast.schemas import MODEL_NODES

    got = {(r.motor_id, r.seq) for r in alerting.maintenance_alert_stream(spark, tables).collect()}
    forest = load_stored_forest(spark.read.schema(MODEL_NODES).parquet(f"{tables}/model_nodes.parquet"))
    d = decoded_messages(spark.read.schema(MESSAGES).parquet(f"{tables}/messages.parquet").where("topic = 'ingest'"), with_arrival=True)
    d = d.where("error is null and motor_id is not null").select(
        "motor_id", "seq", F.col("payload.timestamp").alias("millis"),
        F.floor(F.unix_millis("arrived_at") / 3000).cast("long").alias("w"),
        F.coalesce(F.col("payload.timestamp"), F.lit(0)).alias("t"), *TL.feature_columns_of("payload"),
    )
    top = newest(d, ["motor_id", "w"], [F.col("t"), F.col("seq")], ["seq", "millis", *FEATURES])
    scored = hard_vote(top, forest, list(FEATURES))
    scan = S.scan_predictions(scored.select("motor_id", "w", "seq", "millis", "state"), order=("w", "seq"))
    want = {(r.motor_id, r.seq) for r in S.alerts(scan).collect()}
    assert got == want


def test_profile_and_newest_streams_across_batches(spark, tables):
    from rotorcast.operators.newest import newest_payload_per_batch

    root = work_dir(spark, "test_profile_stream")
    src = _split(spark, f"{tables}/messages.parquet", MESSAGES, "offset", 4, root + "/input")
    # Copies of every message arrive again in a later micro-batch.
    spark.read.parquet(src + "/part=001").write.parquet(src + "/part=998")

    def stream():
        return spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(src + "/*").where("topic = 'ingest'")

    prof_root = root + "/profile"
    run_to_end(
        stream().writeStream.foreachBatch(ingest.profile_batch_writer(prof_root))
        .option("checkpointLocation", prof_root + "/checkpoint").trigger(availableNow=True).start()
    )
    got = ingest.profile_table(spark, prof_root)
    batch_msgs = spark.read.schema(MESSAGES).parquet(f"{tables}/messages.parquet")
    want = TL.metric_profile(decoded_messages(batch_msgs).where("error is null"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0

    win_root = root + "/newest"
    out = ingest.newest_window_stream(stream())

    def write(batch, epoch_id):
        from rotorcast.sources.sinks import insert_new

        insert_new(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), win_root + "/updates", ["epoch", "motor_id", "batch_start_ms"])

    run_to_end(
        out.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", win_root + "/checkpoint").trigger(availableNow=True).start()
    )
    upd = spark.read.parquet(win_root + "/updates")
    last = upd.groupBy("motor_id", "batch_start_ms").agg(F.max_by(F.struct("seq", "millis"), "epoch").alias("v"))
    got2 = last.select("motor_id", "batch_start_ms", F.col("v.seq").alias("seq"), F.col("v.millis").alias("millis"))
    d = decoded_messages(batch_msgs, with_arrival=True, dedupe=False).where("error is null")
    want2 = newest_payload_per_batch(d.select("motor_id", "seq", F.col("payload.timestamp").alias("millis"), "arrived_at"), 3000)
    assert got2.count() == want2.count()
    assert got2.exceptAll(want2).count() == 0


def test_stream_quarantine_equals_batch(spark, tables):
    from rotorcast.plans.maintenance import prediction_validation

    got = alerting.stream_prediction_quarantine(spark, tables)
    want = prediction_validation(spark, tables)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_daily_counts_equal_batch(spark, tables):
    from rotorcast.plans.maintenance import alert_counts_by_day

    got = alerting.stream_alert_counts_by_day(spark, tables)
    want = alert_counts_by_day(spark, tables)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_outbox_and_quarantine_equal_batch(spark, tables):
    from rotorcast.plans.maintenance import publish_alerts_outbox
    from rotorcast.plans.messages import decode_errors

    got = alerting.stream_alert_outbox(spark, tables)
    want = publish_alerts_outbox(spark, tables)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    q = ingest.stream_decode_quarantine(spark, tables)
    e = decode_errors(spark, tables)
    assert q.select("partition", "seq", "motor_id", "value").exceptAll(e.select("partition", "seq", "motor_id", "value")).count() == 0
    assert q.count() == e.count() and q.where("error is null or error = ''").count() == 0


def test_combined_application_matches_its_branches(spark, tables):
    from rotorcast.plans.messages import append_telemetry

    combined = alerting.telemetry_and_alert_stream(spark, tables)
    alone = alerting.maintenance_alert_stream(spark, tables)
    assert combined.count() == alone.count()
    assert combined.exceptAll(alone).count() == 0
    tables_in_catalog = [t.name for t in spark.catalog.listTables() if t.name.startswith("telemetry_stream_")]
    newest = sorted(tables_in_catalog)
    assert newest
    batch = append_telemetry(spark, tables)
    counts = {spark.table(n).count() for n in newest}
    assert batch.count() in counts


def test_alert_stream_keeps_what_it_cannot_decode(spark, tables, tmp_path):
    from rotorcast.plans.messages import decode_errors

    messages = read_stream(spark, f"{tables}/messages.parquet", MESSAGES).where("topic = 'ingest'")
    for _ in range(2):  # the second run goes on from the checkpoint
        query = alerting.start_decode_quarantine(spark, messages, str(tmp_path))
        query.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "quarantine")).select("partition", "seq", "motor_id", "value", "error").collect()
    want = decode_errors(spark, tables).select("partition", "seq", "motor_id", "value", "error").collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, want))


def test_staged_messages_keep_only_undecodable_bytes(spark, tables_small):
    run = ingest.run_ingest(spark, tables_small)
    staged = spark.read.parquet(run.root + "/staging/epoch=0/decoded")
    kept = staged.where("value IS NOT NULL")
    assert staged.count() > kept.count() > 0
    assert kept.where("error IS NULL").count() == 0
    assert kept.count() == spark.read.parquet(run.quarantine).where("value IS NOT NULL").count()


def test_a_replayed_epoch_repeats_nothing(spark, tables_small):
    run = ingest.run_ingest(spark, tables_small)
    paths = (run.rejects, run.provenance, run.quarantine)
    before = [spark.table(run.table).count(), *(spark.read.parquet(p).count() for p in paths)]
    log = spark.read.schema(MESSAGES).parquet(tables_small + "/messages.parquet")
    ingest.ingest_batch_writer(run)(log, 0)
    assert [spark.table(run.table).count(), *(spark.read.parquet(p).count() for p in paths)] == before


def test_a_new_batch_is_looked_up_once(spark, tables_small, monkeypatch):
    inserted = []
    insert = ingest.insert_new
    monkeypatch.setattr(ingest, "insert_new", lambda rows, path, *a, **k: inserted.append(path) or insert(rows, path, *a, **k))
    run = ingest.run_ingest(spark, tables_small)
    assert inserted == [run.quarantine]


def test_staged_messages_hold_only_what_is_stored(spark, tables_small):
    run = ingest.run_ingest(spark, tables_small)
    payload = spark.read.parquet(run.root + "/staging/epoch=0/decoded").schema["payload"].dataType
    assert payload.names == ["timestamp", "metric"]
    assert payload["metric"].dataType.elementType.names == ["name", "type", "double_value", "float_value"]


def test_new_rows_meet_stored_keys_in_one_shuffle(spark):
    new = [
        (0, 1, 0, "a", 10, "temp", 1.0),  # stored before the job
        (0, 2, 0, "a", 10, "temp", 2.0),
        (0, 3, 0, "b", 10, "temp", 3.0),  # stored by an earlier batch, so in the table too
        (1, 5, 1, "c", 10, "temp", 4.0),
        (1, 5, 0, "c", 10, "temp", None),  # the first of its key
        (0, 6, 0, None, 10, "temp", 5.0),
        (0, 7, 0, None, 10, "temp", 6.0),
        (0, 8, 0, "a", None, "temp", 7.0),
    ]
    rows = spark.createDataFrame(new, "partition int, seq bigint, pos int, motor_id string, millis bigint, metric string, value float")
    keys = [("a", "temp", 10, 1), ("b", "temp", 10, 1), ("b", "temp", 10, 0), ("d", "temp", 10, 1)]
    stored = spark.createDataFrame(keys, "motor_id string, metric string, millis bigint, _from int")
    out = ingest._classify(rows, stored)
    assert {(r.seq, r.pos): r.reason for r in out.collect()} == {
        (1, 0): "already_stored", (2, 0): "already_stored", (3, 0): "repeated_key", (5, 0): None,
        (5, 1): "repeated_key", (6, 0): "null_key", (7, 0): "null_key", (8, 0): "null_key",
    }
    assert out.count() == len(new)
    assert out._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_alert_branch_decodes_only_what_it_scores(spark, tables_small, monkeypatch):
    decoded = []
    decode = alerting.decode_payloads
    monkeypatch.setattr(alerting, "decode_payloads", lambda *a, **k: decoded.append(decode(*a, **k)) or decoded[-1])
    leaf = {"__root__": 1, 1: Node(True, None, None, None, None, 0.0)}
    alerting.scored_messages(spark.read.schema(MESSAGES).parquet(tables_small + "/messages.parquet"), {0: leaf})
    payload = decoded[0].schema["payload"].dataType
    assert payload.names == ["timestamp", "metric"]
    assert payload["metric"].dataType.elementType.names == ["name", "type", "double_value"]


def test_decoding_some_slots_gives_the_same_values(spark, tables_small):
    log = spark.read.schema(MESSAGES).parquet(tables_small + "/messages.parquet").select("partition", "offset", "value")
    slots = ("double_value", "float_value", "string_value")
    kept = ", ".join(f"'{k}', m.{k}" for k in ("name", "type", *slots))
    cols = ["partition", "offset", "error", "payload IS NULL AS failed", "payload.timestamp"]
    whole = decode_payloads(log).selectExpr(*cols, f"transform(payload.metric, m -> named_struct({kept})) AS metric")
    some = decode_payloads(log, slots=slots).selectExpr(*cols, "payload.metric")
    assert whole.where("failed").count() > 0
    assert sorted(map(repr, some.collect())) == sorted(map(repr, whole.collect()))


def test_votes_for_whole_batches_equal_those_for_rows(spark):
    def tree(label, feature, threshold):
        return {"__root__": 1, 1: Node(False, feature, threshold, 2, 3, 0.0), 2: Node(True, None, None, None, None, 0.0), 3: Node(True, None, None, None, None, label)}

    forest = {0: tree(2.0, 0, 1.5), 1: tree(1.0, 1, 0.0), 2: {"__root__": 1, 1: Node(True, None, None, None, None, 1.0)}}
    values = [None, float("nan"), float("inf"), float("-inf"), -0.0, 0.0, 1.5, 2.0]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate((a, b) for a in values for b in values)], "id int, a double, b double")
    got, want = (f(rows, forest, ["a", "b"]) for f in (hard_vote_batches, hard_vote))
    assert got.columns == want.columns and [t for _c, t in got.dtypes] == [t for _c, t in want.dtypes]
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
