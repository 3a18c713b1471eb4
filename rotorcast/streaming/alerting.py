"""Alert branch as a stream: per-motor scheduler state kept in the checkpoint.

``applyInPandasWithState`` keeps one state row per motor (the debounce code,
the last applied ``seq`` and alert totals); it never times out, so motors
without new rows keep their memory. A batch's rows for a motor are sorted by
order before folding, and rows at or below the last applied position are
skipped, so re-reading processed rows changes nothing. Sinks are written by
``foreachBatch`` with key-idempotent inserts: a replayed micro-batch repeats
no alert.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rotorcast.config import BATCH_MS, FEATURES, ship_package, table_path, work_dir
from rotorcast.functions.alerts import (
    maintenance_events,
    outbox_rows,
    state_problem,
    valid_state,
)
from rotorcast.operators import telemetry as TL
from rotorcast.operators.debounce import FIRE, NEXT, count_col, last_col, scheduled_col
from rotorcast.operators.decode import decode_payloads
from rotorcast.operators.forest import hard_vote_batches, load_stored_forest
from rotorcast.operators.newest import utc_day
from rotorcast.plans.maintenance import counts_by_day
from rotorcast.schemas import MESSAGES, MODEL_NODES, STATE_PREDICTIONS
from rotorcast.sources.sinks import insert_new
from rotorcast.streaming.common import exists, read_stream, run_to_end, started_for

ALERT_SCHEMA = "motor_id string, seq bigint, millis bigint, state int"
STATE_SCHEMA = "code int, last_seq bigint, alerts bigint, last_alert_seq bigint"


def _debounce_state(key, pdfs, state):
    """Fold one motor's new predictions (any chunking) from its saved state."""
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if state.exists:
        code, last_seq, alerts, last_alert = state.get
    else:
        code, last_seq, alerts, last_alert = 0, None, 0, None
    pdf = pdf.drop_duplicates("seq").sort_values("seq")
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    out_seq, out_millis, out_state = [], [], []
    for seq, millis, x in zip(pdf["seq"].tolist(), pdf["millis"].tolist(), pdf["state"].tolist()):
        t = int(code) * 3 + int(x)
        if FIRE[t]:
            out_seq.append(int(seq))
            out_millis.append(None if millis is None or pd.isna(millis) else int(millis))
            out_state.append(int(x))
            alerts += 1
            last_alert = int(seq)
        code = NEXT[t]
        last_seq = int(seq)
    state.update((int(code), last_seq, int(alerts), last_alert))
    if not out_seq:
        return
    yield pd.DataFrame(
        {
            "motor_id": [key[0]] * len(out_seq),
            "seq": pd.array(out_seq, dtype="Int64"),
            "millis": pd.array(out_millis, dtype="Int64"),
            "state": pd.array(out_state, dtype="Int32"),
        }
    )


def debounce_stream(predictions: DataFrame) -> DataFrame:
    """Streaming alerts (append mode) from a streaming prediction log of valid states."""
    ship_package(predictions.sparkSession)
    valid = predictions.where(valid_state(F.col("state"))).select(
        "motor_id", "seq", "millis", F.col("state").cast("int").alias("state")
    )
    return valid.groupBy("motor_id").applyInPandasWithState(
        _debounce_state, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


class AlertRun:
    def __init__(self, root: str):
        self.root = root
        self.alerts = root + "/alerts"
        self.outbox = root + "/outbox"
        self.counts = root + "/alert_counts"
        self.quarantine = root + "/prediction_quarantine"
        self.checkpoint = root + "/checkpoint"
        self.quarantine_checkpoint = root + "/quarantine_checkpoint"


def _read(spark, path, schema):
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


OUTBOX_SCHEMA = "motor_id string, seq bigint, topic string, payload binary, qos int, retained boolean"
COUNTS_SCHEMA = "day date, state int, alerts bigint, motors bigint"


def alert_batch_writer(run: AlertRun):
    """Writes a batch of alerts to the alert table and the outbox, then refreshes daily counts."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        alerts = batch.checkpoint(eager=True)
        insert_new(alerts, run.alerts, ["motor_id", "seq"], range_col="seq")
        events = maintenance_events(alerts)
        insert_new(outbox_rows(events), run.outbox, ["motor_id", "seq"], range_col="seq")
        days = [r.day for r in events.select(utc_day(F.col("timestamp")).alias("day")).distinct().collect()]
        if days:
            every = maintenance_events(_read(spark, run.alerts, ALERT_SCHEMA))
            fresh = counts_by_day(every).where(F.col("day").isin(days))
            (
                fresh.select("state", "alerts", "motors", "day").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(run.counts)
            )

    return write


def run_prediction_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> AlertRun:
    """Stream the prediction log: quarantine bad predictions and debounce the rest."""
    run = AlertRun(work_dir(spark, "alert_stream"))
    preds = read_stream(spark, table_path(tables_dir, "state_predictions"), STATE_PREDICTIONS, max_files_per_trigger)
    bad = preds.withColumn("problem", state_problem(F.col("state"))).where(F.col("problem").isNotNull())

    def write_bad(batch, epoch_id):
        bad_rows = batch.select("seq", "motor_id", "millis", "state", "problem").checkpoint(eager=True)
        insert_new(bad_rows, run.quarantine, ["seq"], range_col="seq")

    q1 = (
        bad.writeStream.foreachBatch(write_bad).option("checkpointLocation", run.quarantine_checkpoint)
        .trigger(availableNow=True).start()
    )
    q2 = (
        debounce_stream(preds).writeStream.outputMode("append").foreachBatch(alert_batch_writer(run))
        .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(q1)
    run_to_end(q2)
    return run


def stream_debounce_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the streaming debounce, each emitted once."""
    run = run_prediction_stream(spark, tables_dir)
    return _read(spark, run.alerts, ALERT_SCHEMA)


def motor_status_from_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each motor's scheduler memory read back from the stream's state store."""
    st = spark.read.format("statestore").load(checkpoint)
    v = F.col("value.groupState")
    return st.select(
        F.col("key.motor_id").alias("motor_id"),
        scheduled_col(v["code"]).alias("scheduled"),
        last_col(v["code"]).alias("last_state"),
        count_col(v["code"]).alias("count"),
        v["alerts"].alias("alerts"),
        v["last_alert_seq"].alias("last_alert_seq"),
        v["last_seq"].alias("last_seq"),
    )


def stream_motor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-motor scheduler memory of the streaming debounce, from its checkpoint."""
    run = run_prediction_stream(spark, tables_dir)
    return motor_status_from_checkpoint(spark, run.checkpoint)


def stream_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox the alert stream wrote, one message per alert."""
    run = run_prediction_stream(spark, tables_dir)
    return _read(spark, run.outbox, OUTBOX_SCHEMA)


def stream_alert_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alert counts per class kept up to date by the alert stream."""
    run = run_prediction_stream(spark, tables_dir)
    return _read(spark, run.counts, "state int, alerts bigint, motors bigint, day date").select(
        "day", "state", "alerts", "motors"
    )


# ---------------------------------------------------------------- messages to alerts

WINDOW_STATE = (
    "code int, has_pending boolean, pend_w bigint, pend_t bigint, pend_seq bigint, "
    "pend_millis bigint, pend_state int, last_w bigint"
)
WINDOW_OUT = "motor_id string, seq bigint, millis bigint, state int, w bigint"


def _window_state(key, pdfs, state, close_after_ms=None):
    """Newest scored payload per arrival window, then one debounce step per closed window.

    A window stays open while rows of it may still come; it closes when a row
    of a later window arrives for the motor or, in a live stream, when the motor
    has sent nothing for ``close_after_ms``. Windows still open when the stream is
    stopped for good are drained (:func:`drain_open_windows`).
    """
    if state.hasTimedOut:
        code, _open, pw, _t, pseq, pmil, pst, _last = state.get
        state.update((int(NEXT[code * 3 + pst]), False, None, None, None, None, None, pw))
        if FIRE[code * 3 + pst]:
            yield _window_alerts([(key[0], pseq, pmil, pst, pw)])
        return
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["w", "t", "seq"])
    if state.exists:
        code, has_p, pw, pt, pseq, pmil, pst, last_w = state.get
    else:
        code, has_p, pw, pt, pseq, pmil, pst, last_w = 0, False, None, None, None, None, None, None
    out = []
    for w, t, seq, millis, x in zip(pdf["w"].tolist(), pdf["t"].tolist(), pdf["seq"].tolist(), pdf["millis"].tolist(), pdf["state"].tolist()):
        w, t, seq, x = int(w), int(t), int(seq), int(x)
        millis = None if millis is None or pd.isna(millis) else int(millis)
        if last_w is not None and w <= last_w:
            continue
        if has_p and w == pw:
            if (t, seq) > (pt, pseq):
                pt, pseq, pmil, pst = t, seq, millis, x
            continue
        if has_p:
            tt = code * 3 + pst
            if FIRE[tt]:
                out.append((key[0], pseq, pmil, pst, pw))
            code = NEXT[tt]
            last_w = pw
        has_p, pw, pt, pseq, pmil, pst = True, w, t, seq, millis, x
    state.update((int(code), bool(has_p), pw, pt, pseq, pmil, pst, last_w))
    if has_p and close_after_ms is not None:
        state.setTimeoutDuration(close_after_ms)
    if out:
        yield _window_alerts(out)


def _window_alerts(rows):
    return pd.DataFrame(rows, columns=["motor_id", "seq", "millis", "state", "w"]).astype(
        {"seq": "Int64", "millis": "Int64", "state": "Int32", "w": "Int64"}
    )


def scored_messages(messages: DataFrame, forest: dict, batch_ms: int = 3000) -> DataFrame:
    """Decoded, keyed messages scored by the forest, with their arrival window."""
    msgs = messages.select("partition", F.col("offset").alias("seq"), F.col("key").alias("motor_id"), "value", "arrived_at")
    d = decode_payloads(msgs, slots=("double_value",)).where(F.col("error").isNull() & F.col("motor_id").isNotNull())
    feats = d.select(
        "motor_id", "seq", F.col("payload.timestamp").alias("millis"),
        F.floor(F.unix_millis("arrived_at") / F.lit(batch_ms)).cast("long").alias("w"),
        *TL.feature_columns_of("payload"),
    )
    scored = hard_vote_batches(feats, forest, list(FEATURES))
    return scored.select("motor_id", "seq", "millis", "w", F.coalesce(F.col("millis"), F.lit(0)).alias("t"), "state")


def window_alert_stream(scored: DataFrame, close_after_ms: int | None = None) -> DataFrame:
    """Alerts from scored messages; ``close_after_ms`` closes the windows of motors that fall silent."""
    ship_package(scored.sparkSession)

    def step(key, pdfs, state):
        return _window_state(key, pdfs, state, close_after_ms)

    # Live and catch-up runs keep the same kind of state, so one can go on from the other's checkpoint.
    return scored.groupBy("motor_id").applyInPandasWithState(
        step, WINDOW_OUT, WINDOW_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def drain_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Alerts the still-open window of each motor gives once the stream stops for good."""
    st = spark.read.format("statestore").load(checkpoint)
    v = F.col("value.groupState")
    rows = st.where(v["has_pending"]).select(
        F.col("key.motor_id").alias("motor_id"), v["code"].alias("code"), v["pend_seq"].alias("seq"),
        v["pend_millis"].alias("millis"), v["pend_state"].alias("state"), v["pend_w"].alias("w"),
    )
    fire = F.array(*[F.lit(b) for b in FIRE])
    return rows.where(F.get(fire, F.col("code") * 3 + F.col("state"))).select("motor_id", "seq", "millis", "state", "w")


def alert_outbox_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        events = maintenance_events(batch.checkpoint(eager=True))
        insert_new(outbox_rows(events), path, ["motor_id", "seq"], range_col="seq")

    return write


def start_alert_branch(spark: SparkSession, messages: DataFrame, forest: dict, root: str, trigger: dict | None = None):
    """Start the alert branch: score, newest per window, debounce, outbox.

    A run that catches up and stops (``availableNow``, the default) leaves each
    motor's last window open for the next run. A live one closes it after twice
    the window's length without a message, so an alert never waits for a motor
    that has stopped sending.
    """
    trigger = trigger or {"availableNow": True}
    live = "processingTime" in trigger
    scored = scored_messages(messages, forest)
    alerts = window_alert_stream(scored, 2 * BATCH_MS if live else None)
    with started_for(spark, trigger):
        return (
            alerts.writeStream.outputMode("append").foreachBatch(alert_outbox_writer(root + "/outbox"))
            .option("checkpointLocation", root + "/checkpoint").trigger(**trigger).start()
        )


def start_decode_quarantine(spark: SparkSession, messages: DataFrame, root: str, trigger: dict | None = None):
    """Store each message that the alert branch can't decode in ``root``/quarantine, once, with its bytes and an error."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("partition", F.col("offset").alias("seq"), F.col("key").alias("motor_id"), "value")
        bad = decode_payloads(rows, keep_value=True).where(F.col("error").isNotNull())
        bad = bad.select("partition", "seq", "motor_id", "value", "error").checkpoint(eager=True)
        insert_new(bad, root + "/quarantine", ["partition", "seq"], range_col="seq")

    return (
        messages.writeStream.foreachBatch(write).option("checkpointLocation", root + "/quarantine_checkpoint")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def run_pipeline(spark: SparkSession, messages: DataFrame, forest: dict, ingest_run, root: str, trigger: dict | None = None):
    """One decoded message stream feeding storage and alerting, each with its own checkpoint.

    ``trigger`` defaults to 3-second micro-batches for a long-running job;
    pass ``{"availableNow": True}`` to process what is there and stop.
    """
    from rotorcast.streaming.ingest import start_ingest

    trigger = trigger or {"processingTime": "3 seconds"}
    return start_ingest(spark, messages, ingest_run, trigger), start_alert_branch(spark, messages, forest, root, trigger)


def finish_alert_branch(spark: SparkSession, root: str) -> DataFrame:
    """Drain open windows into the outbox after the final stop; returns the outbox."""
    tail = drain_open_windows(spark, root + "/checkpoint")
    alert_outbox_writer(root + "/outbox")(tail, -1)
    return _read(spark, root + "/outbox", OUTBOX_SCHEMA).select(
        "motor_id", "seq", "topic", F.decode("payload", "UTF-8").alias("payload"), "qos", "retained"
    )


def _forest(spark, tables_dir):
    # The forest is loaded once, when the stream starts.
    nodes = spark.read.schema(MODEL_NODES).parquet(table_path(tables_dir, "model_nodes"))
    return load_stored_forest(nodes)


def maintenance_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the newest payload per motor and 3-second arrival window, debounce, publish."""
    root = work_dir(spark, "maintenance_alert_stream")
    forest = _forest(spark, tables_dir)
    msgs = read_stream(spark, table_path(tables_dir, "messages"), MESSAGES)
    msgs = msgs.where(F.col("topic") == F.lit("ingest"))
    return run_alert_stream(spark, msgs, forest, root)


def run_alert_stream(spark: SparkSession, messages: DataFrame, forest: dict, root: str) -> DataFrame:
    """Read all messages, alert and quarantine what can't be decoded; returns the outbox."""
    quarantine = start_decode_quarantine(spark, messages, root)
    run_to_end(start_alert_branch(spark, messages, forest, root))
    run_to_end(quarantine)
    return finish_alert_branch(spark, root)


def telemetry_and_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage and alerting from one decoded message stream, each with its own checkpoint."""
    from rotorcast.streaming.ingest import new_ingest_run

    forest = _forest(spark, tables_dir)
    run = new_ingest_run(spark, tables_dir)
    msgs = read_stream(spark, table_path(tables_dir, "messages"), MESSAGES)
    msgs = msgs.where(F.col("topic") == F.lit("ingest"))
    storage, alerts = run_pipeline(spark, msgs, forest, run, run.root + "/alerts", {"availableNow": True})
    run_to_end(storage)
    run_to_end(alerts)
    spark.catalog.refreshTable(run.table)
    return finish_alert_branch(spark, run.root + "/alerts")



def stream_prediction_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions the streaming debounce refused (NULL or out-of-domain state), each once."""
    run = run_prediction_stream(spark, tables_dir)
    return _read(spark, run.quarantine, "seq bigint, motor_id string, millis bigint, state double, problem string")
