"""Column expressions for predictions and maintenance alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorcast.config import (
    ALERT_DESCRIPTION,
    ALERT_ID,
    ALERT_REASON,
    ALERT_REASON_PREFIX,
    ALERT_TYPE,
    ALERT_WINDOW_MS,
    TTF_MS,
)


def valid_state(state: Column) -> Column:
    """True when a predicted state is exactly 0.0, 1.0 or 2.0 (NaN and NULL are not)."""
    return state.isNotNull() & ~F.isnan(state) & state.isin(0.0, 1.0, 2.0)


def state_problem(state: Column) -> Column:
    """Why the scheduler cannot take a prediction: 'null_state', 'bad_state' or NULL."""
    return F.when(state.isNull(), F.lit("null_state")).when(~valid_state(state), F.lit("bad_state"))


def time_to_failure(state: Column) -> Column:
    """Fixed time to failure of a class in ms (a lookup, not a model); other classes fail."""
    return (
        F.when(state == 0, F.lit(TTF_MS[0]))
        .when(state == 1, F.lit(TTF_MS[1]))
        .when(state == 2, F.lit(TTF_MS[2]))
        .otherwise(F.raise_error(F.concat(F.lit("no time to failure for class "), state.cast("string"))))
        .cast("long")
    )


def maintenance_events(
    alerts: DataFrame, event_id: str = ALERT_ID, time_col: str = "millis", clock: str = "event"
) -> DataFrame:
    """Add the event fields of each alert: id, description, timestamp, type, reason, start, end.

    ``timestamp`` is the firing reading's time (0 when unknown), or with
    ``clock="processing"`` the time the event is built; the maintenance window
    starts 4 hours later and lasts 1 hour for class 1, and starts at once and
    lasts 2 hours for class 2.
    """
    state = F.col("state")
    if clock == "event":
        ts = F.coalesce(F.col(time_col), F.lit(0)).cast("long")
    elif clock == "processing":
        ts = F.unix_millis(F.current_timestamp())
    else:
        raise ValueError(f"unknown clock {clock!r}")
    start_off = F.when(state == 1, F.lit(ALERT_WINDOW_MS[1][0])).otherwise(F.lit(ALERT_WINDOW_MS[2][0]))
    length = F.when(state == 1, F.lit(ALERT_WINDOW_MS[1][1])).otherwise(F.lit(ALERT_WINDOW_MS[2][1]))
    reason = F.concat(
        F.lit(ALERT_REASON_PREFIX),
        F.when(state == 1, F.lit(ALERT_REASON[1])).otherwise(F.lit(ALERT_REASON[2])),
    )
    return (
        alerts.withColumn("id", F.lit(event_id))
        .withColumn("description", F.lit(ALERT_DESCRIPTION))
        .withColumn("timestamp", ts)
        .withColumn("type", F.lit(ALERT_TYPE))
        .withColumn("reason", reason)
        .withColumn("start", (ts + start_off).cast("long"))
        .withColumn("end", (ts + start_off + length).cast("long"))
    )


EVENT_COLUMNS = ["id", "description", "timestamp", "type", "reason", "start", "end"]


def alert_json(events: DataFrame = None) -> Column:
    """Compact JSON body of an event, keys in the order the alert consumers expect."""
    return F.to_json(
        F.struct(
            F.col("id"),
            F.col("description"),
            F.col("timestamp"),
            F.col("type"),
            F.struct(F.col("reason"), F.col("start"), F.col("end")).alias("details"),
        )
    )


def alert_topic(motor_id: Column) -> Column:
    return F.concat(motor_id, F.lit("/alerts"))


def outbox_rows(events: DataFrame) -> DataFrame:
    """Outbound messages for the alert topics: UTF-8 JSON body, QoS 0, not retained."""
    return events.select(
        "motor_id",
        "seq",
        alert_topic(F.col("motor_id")).alias("topic"),
        F.encode(alert_json(), "UTF-8").alias("payload"),
        F.lit(0).cast("int").alias("qos"),
        F.lit(False).alias("retained"),
    )


def state_message(motor_id: Column, payload: Column) -> Column:
    """The scheduler's record of its last alert: 'Topic: <id>/alerts Payload:<json>'."""
    return F.concat(F.lit("Topic: "), alert_topic(motor_id), F.lit(" Payload:"), payload)


def deliver_outbox(outbox: DataFrame, publisher_factory) -> None:
    """Hand every outbox row to a caller's publisher, one publisher per partition.

    ``publisher_factory()`` runs on the executor and returns a callable taking
    ``(topic, payload_bytes, qos, retained)``; delivery reads the outbox table,
    never the scheduler state, so a retried task can only re-send rows that
    are already recorded as alerts.
    """

    def send(rows):
        publish = publisher_factory()
        for r in rows:
            publish(r["topic"], bytes(r["payload"]), r["qos"], r["retained"])

    outbox.select("topic", "payload", "qos", "retained").foreachPartition(send)
