"""Maintenance jobs over the prediction log (``state_predictions``).

Each job takes a Spark session and the folder holding the stored tables and
returns a DataFrame; jobs that must leave a table behind (quarantine, outbox,
snapshot) write it under a fresh run folder of ``spark.checkpoint.dir`` and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import table_path, work_dir
from rotorcast.functions.alerts import (
    EVENT_COLUMNS,
    alert_json,
    maintenance_events as event_fields,
    outbox_rows,
    state_message,
    time_to_failure as ttf,
)
from rotorcast.operators import scheduler as S
from rotorcast.operators import wear
from rotorcast.operators.debounce import count_col, last_col, scheduled_col
from rotorcast.operators.newest import utc_day
from rotorcast.schemas import MOTOR_STATE, STATE_PREDICTIONS
from rotorcast.sources.sinks import insert_new, write_table


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log, one row per distinct prediction (copies share ``seq``)."""
    df = spark.read.schema(STATE_PREDICTIONS).parquet(table_path(tables_dir, "state_predictions"))
    return S.distinct_predictions(df)


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MOTOR_STATE).parquet(table_path(tables_dir, "motor_state"))


def _scan(spark, tables_dir):
    return S.scan_predictions(S.valid_predictions(read_predictions(spark, tables_dir)))


def prediction_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine predictions with a NULL or out-of-domain state; written as a table."""
    bad = S.prediction_problems(read_predictions(spark, tables_dir))
    return write_table(bad, work_dir(spark, "prediction_quarantine") + "/quarantine")


def time_to_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid prediction with the fixed time to failure of its class."""
    v = S.valid_predictions(read_predictions(spark, tables_dir))
    return v.select("seq", "motor_id", "millis", "state", ttf(F.col("state")).alias("ttf_ms"))


def debounce_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per fourth matching fault, re-armed only by four healthy predictions."""
    return S.alerts(_scan(spark, tables_dir))


def motor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motor's scheduler memory after all its predictions."""
    return S.motor_status(_scan(spark, tables_dir))


def maintenance_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert as a maintenance event with its reason and window."""
    return event_fields(debounce_alerts(spark, tables_dir)).select(
        "motor_id", "seq", "millis", "state", *EVENT_COLUMNS
    )


def alert_json_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact JSON body of every maintenance event."""
    ev = maintenance_events(spark, tables_dir)
    return ev.select("motor_id", "seq", alert_json().alias("payload"))


def publish_alerts_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every alert to the outbox table (idempotent per motor and seq)."""
    rows = outbox_rows(maintenance_events(spark, tables_dir))
    return insert_new(rows, work_dir(spark, "alert_outbox") + "/outbox", ["motor_id", "seq"])


def motors_needing_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motors whose latest alert is still outstanding, with that alert's event."""
    # The scan feeds two branches; checkpointing it runs the fold once.
    scan = _scan(spark, tables_dir).checkpoint(eager=True)
    status = S.motor_status(scan).where("scheduled").select("motor_id", F.col("last_alert_seq").alias("seq"))
    ev = event_fields(S.alerts(scan))
    return ev.join(status, ["motor_id", "seq"], "inner").select("motor_id", "seq", "state", "reason", "start", "end")


def alert_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per UTC day and fault class, with the number of distinct motors."""
    ev = maintenance_events(spark, tables_dir)
    return counts_by_day(ev)


def counts_by_day(events: DataFrame) -> DataFrame:
    day = utc_day(F.col("timestamp"))
    return (
        events.withColumn("day", day)
        .groupBy("day", "state")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("motor_id").alias("motors"))
    )


def fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of equal consecutive fault predictions per motor."""
    return S.fault_episodes(_scan(spark, tables_dir))


def alert_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each alert's fault was counted before it fired."""
    return S.alert_lead_time(_scan(spark, tables_dir))


def _resumed_scan(spark, tables_dir):
    snapshot = S.snapshot_codes(read_snapshot(spark, tables_dir))
    valid = S.valid_predictions(read_predictions(spark, tables_dir))
    applied = S.after_snapshot(valid, snapshot)
    return S.scan_predictions(applied, init=snapshot.select("motor_id", "init_code")), snapshot


def resume_alerts_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New alerts after a restart from the saved scheduler snapshot.

    The resumed run also writes its new snapshot, ready for the next restart.
    """
    scan, snap = _resumed_scan(spark, tables_dir)
    scan = scan.checkpoint(eager=True)
    _write_snapshot(spark, scan, snap)
    return S.alerts(scan)


def updated_motor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduler snapshot after the resumed run, written for the next restart."""
    scan, snap = _resumed_scan(spark, tables_dir)
    return _write_snapshot(spark, scan, snap)


def _write_snapshot(spark: SparkSession, scan: DataFrame, snap: DataFrame) -> DataFrame:
    order = F.struct("o1", "o2")
    ev = event_fields(scan.where("fired"))
    ev = ev.withColumn("_msg", state_message(F.col("motor_id"), alert_json()))
    last_alert = ev.groupBy("motor_id").agg(F.max_by("_msg", order).alias("new_message"))
    applied = scan.groupBy("motor_id").agg(
        F.max_by("code_after", order).alias("code"),
        F.max(F.coalesce(F.col("millis"), F.lit(0))).alias("new_as_of"),
    )
    applied = applied.join(last_alert, "motor_id", "left")
    merged = snap.join(applied, "motor_id", "full_outer")
    out = merged.select(
        "motor_id",
        F.when(F.col("code").isNotNull(), scheduled_col(F.col("code"))).otherwise(F.col("scheduled")).alias("scheduled"),
        F.when(F.col("code").isNotNull(), last_col(F.col("code"))).otherwise(F.col("last_state")).alias("last_state"),
        F.when(F.col("code").isNotNull(), count_col(F.col("code"))).otherwise(F.col("count")).alias("count"),
        F.coalesce(F.col("new_message"), F.col("last_message"), F.lit("")).alias("last_message"),
        F.greatest(F.col("as_of_millis"), F.col("new_as_of")).alias("as_of_millis"),
    )
    return write_table(out, work_dir(spark, "motor_state") + "/motor_state")


def maintenance_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many maintenance windows are open at the same time, to plan the crew."""
    return wear.open_windows(maintenance_events(spark, tables_dir).where("millis IS NOT NULL"))


def observed_time_to_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long motors ran before a rotor lock, by the class they were predicted in."""
    return wear.survival(wear.spells(S.valid_predictions(read_predictions(spark, tables_dir))))
