"""Maintenance scheduler over a prediction log, built on the debounce scan.

Every function takes DataFrames and returns DataFrames; the debounce itself is
:func:`rotorcast.operators.debounce.debounce_scan`, and the outputs here are
plain filters and aggregates of its per-reading rows, so a busy motor only
ever costs partial aggregates, never one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.functions.alerts import state_problem, valid_state
from rotorcast.operators.debounce import (
    REACHABLE,
    count_col,
    debounce_scan,
    last_col,
    scheduled_col,
    state_code_col,
)


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction: rows equal in ``seq`` are exact copies, so a plain
    (hash-aggregated) distinct removes them."""
    return predictions.distinct()


def prediction_problems(predictions: DataFrame) -> DataFrame:
    """Predictions the scheduler cannot take, with ``problem`` null_state or bad_state."""
    return (
        predictions.withColumn("problem", state_problem(F.col("state")))
        .where(F.col("problem").isNotNull())
        .select("seq", "motor_id", "millis", "state", "problem")
    )


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Predictions with a state of exactly 0, 1 or 2, the state as int."""
    return predictions.where(valid_state(F.col("state"))).withColumn("state", F.col("state").cast("int"))


def scan_predictions(valid: DataFrame, init: DataFrame | None = None, order: tuple[str, str] = ("seq", "seq"), **kw) -> DataFrame:
    """Debounce valid predictions per motor in ``order``; returns the scan rows.

    The scan rows are renamed to ``motor_id`` and ``state``; ``init`` is an
    optional ``(motor_id, init_code)`` table of start codes.
    """
    df = valid.select(
        F.col("motor_id").alias("key"),
        F.col(order[0]).alias("o1"),
        F.col(order[1]).alias("o2"),
        "seq",
        "millis",
        F.col("state").alias("x"),
    )
    if init is not None:
        init = init.select(F.col("motor_id").alias("key"), "init_code")
    scan = debounce_scan(df, init=init, **kw)
    return scan.withColumnRenamed("key", "motor_id").withColumnRenamed("x", "state")


def alerts(scan: DataFrame) -> DataFrame:
    """One row per alert: the firing reading's motor_id, seq, millis and state."""
    return scan.where("fired").select("motor_id", "seq", "millis", "state")


def motor_status(scan: DataFrame) -> DataFrame:
    """Each motor's scheduler memory after its last reading, with alert totals."""
    order = F.struct("o1", "o2")
    g = scan.groupBy("motor_id").agg(
        F.max_by("code_after", order).alias("code"),
        F.count_if("fired").alias("alerts"),
        F.max(F.when(F.col("fired"), F.col("seq"))).alias("last_alert_seq"),
        F.max_by("seq", order).alias("last_seq"),
    )
    return g.select(
        "motor_id",
        scheduled_col(F.col("code")).alias("scheduled"),
        last_col(F.col("code")).alias("last_state"),
        count_col(F.col("code")).alias("count"),
        "alerts",
        "last_alert_seq",
        "last_seq",
    )


def fault_episodes(scan: DataFrame) -> DataFrame:
    """Maximal runs of equal consecutive fault classes, per motor."""
    return (
        scan.where(F.col("state").isin(1, 2))
        .groupBy("motor_id", "run_rank")
        .agg(
            F.first("state").alias("state"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("readings"),
            F.min("millis").alias("first_millis"),
            F.max("millis").alias("last_millis"),
        )
        .drop("run_rank")
    )


def alert_lead_time(scan: DataFrame) -> DataFrame:
    """For each alert, the counting prediction that started it and the time since."""
    return scan.where("fired").select(
        "motor_id",
        "seq",
        "state",
        F.col("rs_seq").alias("first_seq"),
        (F.col("rank") - F.col("rs_rank") + 1).alias("counted"),
        (F.col("millis") - F.col("rs_millis")).alias("lead_ms"),
    )


def snapshot_codes(snapshot: DataFrame) -> DataFrame:
    """Start codes from a saved motor_state table; fails on unreachable states or repeated motors."""
    reachable = F.array(*[F.lit(c) for c in sorted(REACHABLE)])
    code = state_code_col(F.col("scheduled"), F.col("last_state"), F.col("count"))
    per_motor = F.count(F.lit(1)).over(Window.partitionBy("motor_id"))
    checked = snapshot.withColumn("init_code", code).withColumn("_n", per_motor)
    return checked.withColumn(
        "init_code",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("snapshot repeats motor "), F.col("motor_id"))))
        .when(
            F.col("last_state").isNull() | F.col("count").isNull() | F.col("scheduled").isNull()
            | ~F.array_contains(reachable, F.col("init_code"))
            # Values outside their ranges must not pass for another state's code.
            | (scheduled_col(F.col("init_code")) != F.col("scheduled"))
            | (last_col(F.col("init_code")) != F.col("last_state"))
            | (count_col(F.col("init_code")) != F.col("count")),
            F.raise_error(F.concat(F.lit("snapshot state not reachable for motor "), F.col("motor_id"))),
        )
        .otherwise(F.col("init_code")),
    ).drop("_n")


def after_snapshot(valid: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Predictions newer than each motor's snapshot (a NULL millis counts as 0)."""
    snap = snapshot.select("motor_id", "as_of_millis")
    return (
        valid.join(snap, "motor_id", "left")
        .where(F.col("as_of_millis").isNull() | (F.coalesce(F.col("millis"), F.lit(0)) > F.col("as_of_millis")))
        .drop("as_of_millis")
    )
