"""Telemetry operators: metric rows from payloads and readings from stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.config import FEATURES
from rotorcast.functions.features import feature_columns, scored_value, stored_value
from rotorcast.operators.newest import utc_day
from rotorcast.operators.ranges import running_totals

HOUR_MS = 3_600_000


def explode_telemetry(decoded: DataFrame) -> DataFrame:
    """One row per metric entry of each decoded payload, with the stored-value rule.

    ``decoded`` has ``partition, seq, motor_id, payload`` (errors removed). A
    payload without metrics gives no rows; repeated names are kept, with
    ``pos`` their 0-based place in the payload.
    """
    ex = decoded.select(
        "partition", "seq", "motor_id", F.col("payload.timestamp").alias("millis"),
        F.posexplode("payload.metric").alias("pos", "m"),
    )
    return ex.select(
        "partition", "seq", F.col("pos").cast("int").alias("pos"), "motor_id", "millis",
        F.col("m.name").alias("metric"), stored_value(F.col("m")).alias("value"),
    )


def pivot_features(decoded: DataFrame, names=FEATURES) -> DataFrame:
    """The scorer's six features of each decoded payload (no shuffle: array functions)."""
    return decoded.select(
        "partition", "seq", "motor_id", F.col("payload.timestamp").alias("millis"),
        *feature_columns(F.col("payload.metric"), names),
    )


def stored_vs_scored(decoded: DataFrame, names=FEATURES) -> DataFrame:
    """Metric entries whose stored value differs from what the scorer reads."""
    arr = F.col("payload.metric")
    ex = decoded.select(
        "partition", "seq", "motor_id", arr.alias("arr"), F.posexplode(arr).alias("pos", "m")
    ).where(F.col("m.name").isin(*names))
    later = F.slice(F.col("arr"), F.col("pos") + 2, F.greatest(F.size("arr") - F.col("pos") - 1, F.lit(0)))
    out = ex.select(
        "partition", "seq", F.col("pos").cast("int").alias("pos"), "motor_id",
        F.col("m.name").alias("metric"), F.col("m.type").alias("type"),
        stored_value(F.col("m")).alias("stored_value"),
        F.coalesce(F.col("m.double_value"), F.lit(0.0)).alias("scored_value"),
        F.exists(later, lambda o: o["name"] == F.col("m.name")).alias("shadowed"),
    )
    differs = ~F.coalesce(F.col("stored_value") == F.col("scored_value").cast("float"), F.lit(False))
    return out.where(F.col("shadowed") | F.col("stored_value").isNull() | differs)


def metric_profile(decoded: DataFrame, names=FEATURES, partitions: int | None = None) -> DataFrame:
    """Per (metric name, type): entries, messages holding one, distinct motors, scored.

    Copies of a message are removed while it is one row, with the sorted names and
    types of its entries; ``partitions`` is the number of tasks that share these rows.
    Each message marks the first of its equal entries, so that all later counts are
    per metric and motor and no task holds the entries of its messages.
    """
    entries = F.transform("payload.metric", lambda m: F.struct(m["name"].alias("metric"), m["type"].alias("type")))
    own = decoded.select("partition", "seq", "motor_id", F.sort_array(entries).alias("entries"))
    own = own.repartition(*([partitions] if partitions else []), "partition", "seq").distinct()
    marked = F.transform("entries", lambda m, i: F.struct(m["metric"].alias("metric"), m["type"].alias("type"), (~m.eqNullSafe(F.get("entries", i - 1))).alias("first")))
    per_motor = own.select("motor_id", F.inline(marked)).groupBy("metric", "type", "motor_id").agg(F.count(F.lit(1)).alias("entries"), F.count_if("first").alias("messages"))
    return per_motor.groupBy("metric", "type").agg(
        F.sum("entries").alias("entries"),
        F.sum("messages").alias("messages"),
        F.count("motor_id").alias("motors"),
    ).withColumn("scored", F.coalesce(F.col("metric").isin(*names), F.lit(False)))


def readings_wide(telemetry: DataFrame, names=FEATURES) -> DataFrame:
    """One row per (motor_id, millis) with the six scored metrics as columns.

    A feature is NULL when its metric is absent or stored NULL; NaN is kept.
    ``others`` counts rows of any other metric name. The pivot is a grouped
    aggregate with map-side combining; groups are single readings.
    """
    aggs = [F.max(F.when(F.col("metric") == F.lit(n), F.col("value").cast("double"))).alias(n) for n in names]
    aggs.append(F.count_if(~F.col("metric").isin(*names)).alias("others"))
    return telemetry.groupBy("motor_id", "millis").agg(*aggs)


def latest_reading(wide: DataFrame, names=FEATURES) -> DataFrame:
    """Each motor's most recent reading (greatest millis) with its features."""
    keep = ["millis", *names, "others"]
    w = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col("millis")).alias("_w")
    g = wide.groupBy("motor_id").agg(w)
    return g.select("motor_id", *[F.col("_w")[c].alias(c) for c in keep])


def daily_stats(telemetry: DataFrame) -> DataFrame:
    """Per motor, metric and UTC day: rows, NULLs, NaNs, min, max and mean of the rest."""
    v = F.col("value").cast("double")
    ok = v.isNotNull() & ~F.isnan(v)
    return (
        telemetry.withColumn("day", utc_day(F.col("millis")))
        .groupBy("motor_id", "metric", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_if(F.isnan(v)).alias("nans"),
            F.min(F.when(ok, v)).alias("min_value"),
            F.max(F.when(ok, v)).alias("max_value"),
            F.avg(F.when(ok, v)).alias("avg_value"),
        )
    )


def reading_gaps(telemetry: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """Per motor: distinct reading times, first, last and longest silence between readings.

    Gaps are found inside bounded time blocks (a window per motor and block),
    then between consecutive non-empty blocks of a motor (a window over block
    summaries), so no task sees a motor's whole history.
    """
    t = telemetry.select("motor_id", "millis").distinct().withColumn(
        "blk", F.floor(F.col("millis") / F.lit(block_ms)).cast("long")
    )
    w = Window.partitionBy("motor_id", "blk").orderBy("millis")
    inner = t.withColumn("gap", F.col("millis") - F.lag("millis").over(w))
    blocks = inner.groupBy("motor_id", "blk").agg(
        F.count(F.lit(1)).alias("n"), F.min("millis").alias("lo"), F.max("millis").alias("hi"),
        F.max("gap").alias("inner_gap"),
    )
    wb = Window.partitionBy("motor_id").orderBy("blk")
    blocks = blocks.withColumn("edge_gap", F.col("lo") - F.lag("hi").over(wb))
    return blocks.groupBy("motor_id").agg(
        F.sum("n").alias("readings"),
        F.min("lo").alias("first_millis"),
        F.max("hi").alias("last_millis"),
        F.greatest(F.max("inner_gap"), F.max("edge_gap")).alias("max_gap_ms"),
    )


def hourly_curves(telemetry: DataFrame, hold_ms: int = 6 * HOUR_MS) -> DataFrame:
    """An even curve for each motor and metric: the mean of the values that hold in each UTC hour.

    A finite value holds until the sensor's next one, but for at most ``hold_ms``, and
    counts by the time it holds in the hour (``held_ms`` for all of them). Hours without
    any have no row. ``readings`` counts the values that came in the hour.
    """
    v = F.col("value").cast("double")
    finite = telemetry.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))).select("motor_id", "metric", "millis", v.alias("value"))
    until = F.least("next_millis", F.col("millis") + hold_ms)
    held = running_totals(finite, "millis", (), ("motor_id", "metric")).withColumn("until", until)
    hours = F.sequence(F.floor(F.col("millis") / HOUR_MS), F.floor((F.col("until") - 1) / HOUR_MS))
    start = F.col("hour") * HOUR_MS
    parts = held.withColumn("hour", F.explode(hours)).withColumn("ms", F.least("until", start + HOUR_MS) - F.greatest("millis", start))
    sums = parts.groupBy("motor_id", "metric", "hour").agg(
        F.count_if(F.col("millis") >= start).alias("readings"),
        F.sum("ms").alias("held_ms"),
        F.sum(F.col("value") * F.col("ms")).alias("_sum"),
    )
    return sums.select("motor_id", "metric", F.timestamp_millis(start).alias("hour"), "readings", "held_ms", (F.col("_sum") / F.col("held_ms")).alias("avg_value"))


def metric_quantiles(telemetry: DataFrame, names=FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per motor and scored metric (mergeable sketches)."""
    v = F.col("value").cast("double")
    rows = telemetry.where(F.col("metric").isin(*names) & v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy("motor_id", "metric").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("motor_id", "metric", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


__all__ = [
    "explode_telemetry", "pivot_features", "stored_vs_scored", "metric_profile", "readings_wide",
    "latest_reading", "daily_stats", "reading_gaps", "metric_quantiles", "scored_value",
]


def feature_columns_of(payload_col: str, names=FEATURES):
    """The scored features read from the metric array of a payload struct column."""
    return feature_columns(F.col(payload_col)["metric"], names)
