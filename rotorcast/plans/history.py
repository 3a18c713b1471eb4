"""Jobs over the stored telemetry table and the saved forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import FEATURES, table_path
from rotorcast.functions.alerts import EVENT_COLUMNS, maintenance_events
from rotorcast.operators import replay as RP
from rotorcast.operators import scheduler as S
from rotorcast.operators import telemetry as TL
from rotorcast.operators.forest import hard_vote, summarise
from rotorcast.operators.newest import utc_day
from rotorcast.plans.messages import read_forest, read_telemetry
from rotorcast.schemas import MODEL_NODES


def telemetry_readings_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per motor and reading time with the six scored metrics as columns."""
    return TL.readings_wide(read_telemetry(spark, tables_dir))


def latest_reading_per_motor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motor's most recent stored reading."""
    return TL.latest_reading(TL.readings_wide(read_telemetry(spark, tables_dir)))


def telemetry_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, NULLs, NaNs, min, max and mean per motor, metric and UTC day."""
    return TL.daily_stats(read_telemetry(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motor's reporting coverage and longest silence."""
    return TL.reading_gaps(read_telemetry(spark, tables_dir))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of each scored metric per motor."""
    return TL.metric_quantiles(read_telemetry(spark, tables_dir))


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading as the scorer reads it: a missing metric is 0.0."""
    wide = TL.readings_wide(read_telemetry(spark, tables_dir))
    return wide.select("motor_id", "millis", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in FEATURES])


def _scored_readings(spark, tables_dir):
    return hard_vote(stored_readings(spark, tables_dir), read_forest(spark, tables_dir), list(FEATURES))


def score_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest class of every stored reading: each motor's predicted state history."""
    s = _scored_readings(spark, tables_dir)
    return s.select("motor_id", "millis", "state", "votes_0", "votes_1", "votes_2")


def maintenance_alerts_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert logic replayed over the stored table: score, debounce per motor by time."""
    s = _scored_readings(spark, tables_dir).select(
        "motor_id", "millis", F.lit(None).cast("long").alias("seq"), "state"
    )
    scan = S.scan_predictions(s, order=("millis", "millis"))
    ev = maintenance_events(S.alerts(scan))
    return ev.select("motor_id", "seq", "millis", "state", *EVENT_COLUMNS)


def hourly_sensor_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irregular stored values as an even hourly curve for each sensor."""
    return TL.hourly_curves(read_telemetry(spark, tables_dir))


def alert_sensor_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sensor showed when an alert was raised, beside the motor's earlier healthy readings."""
    wide = TL.readings_wide(read_telemetry(spark, tables_dir))
    known = F.struct(*(F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), F.col(n)).alias(n) for n in FEATURES))
    read = wide.select("motor_id", "millis", known.alias("known"), *(F.coalesce(n, F.lit(0.0)).alias(n) for n in FEATURES))
    scored = hard_vote(read, read_forest(spark, tables_dir), list(FEATURES))
    return RP.sensor_evidence(scored.select("motor_id", "millis", "state", "known.*"))


def sensor_outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which alerts a dead sensor would hide or falsely raise, for each of the six."""
    runs = hard_vote(RP.with_outages(stored_readings(spark, tables_dir)), read_forest(spark, tables_dir), list(FEATURES))
    return RP.outage_impact(RP.alerts_by_run(runs))


def forest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, depth, root split and validity of each tree of the saved forest."""
    nodes = spark.read.schema(MODEL_NODES).parquet(table_path(tables_dir, "model_nodes"))
    return summarise(nodes)


def telemetry_metric_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per motor and UTC day: readings, and how many lack each scored metric.

    A reading lacks a metric when no row of that name is stored for it or the
    stored value is NULL; a metric missing from every reading of a day points
    to a sensor that stopped reporting.
    """
    wide = TL.readings_wide(read_telemetry(spark, tables_dir))
    day = utc_day(F.col("millis"))
    return wide.groupBy("motor_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(F.col(n).isNull()).alias(f"missing_{n}") for n in FEATURES],
    )
