"""The alert logic replayed under several conditions at once, and what lies behind an alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.config import FEATURES
from rotorcast.operators import scheduler as S
from rotorcast.operators.ranges import in_ranges

#: Readings that raise an alert: the one that fires and those counted before it.
COUNTED = 4


def alerts_of(readings: DataFrame) -> DataFrame:
    """The alerts over ``readings`` (``motor_id``, ``millis``, ``state``), debounced per motor by time."""
    scan = S.scan_predictions(readings.withColumn("seq", F.lit(None).cast("long")), order=("millis", "millis"))
    return S.alerts(scan).drop("seq")


def alerts_by_run(readings: DataFrame) -> DataFrame:
    """``motor_id``, ``millis`` and ``state`` of every alert, and the ``runs`` that raise it.

    ``readings`` also has ``run``, a number. Each run debounces with a memory of its own.
    All of them share one scan, in which a motor counts once for each run.
    """
    found = alerts_of(readings.select(F.concat("run", F.lit(":"), "motor_id").alias("motor_id"), "millis", "state"))
    motor = F.substr("motor_id", F.instr("motor_id", ":") + 1)
    run = F.substring_index("motor_id", ":", 1).cast("int")
    return found.select(motor.alias("motor_id"), "millis", "state", run.alias("run")).groupBy("motor_id", "millis", "state").agg(F.collect_set("run").alias("runs"))


def with_outages(readings: DataFrame, names: tuple[str, ...] = FEATURES) -> DataFrame:
    """Every reading as it is (``run`` 0), and once for each sensor with that one read as 0.0 (``run`` from 1)."""
    runs = [F.struct(F.lit(run).alias("run"), *(F.lit(0.0).alias(n) if n == dead else F.col(n) for n in names)) for run, dead in enumerate([None, *names])]
    return readings.select("motor_id", "millis", F.inline(F.array(*runs)))


def outage_impact(alerts: DataFrame, names: tuple[str, ...] = FEATURES) -> DataFrame:
    """From the alerts of ``with_outages``: which of them each ``feature``'s outage hides or adds."""
    by_feature = F.array(*(F.struct(F.lit(n).alias("feature"), F.array_contains("runs", run).alias("without_sensor")) for run, n in enumerate(names, 1)))
    each = alerts.select("motor_id", "millis", "state", F.array_contains("runs", 0).alias("with_sensor"), F.inline(by_feature))
    return each.where("with_sensor OR without_sensor").select("feature", "motor_id", "millis", "state", "with_sensor", "without_sensor")


def sensor_evidence(readings: DataFrame, names: tuple[str, ...] = FEATURES) -> DataFrame:
    """Each alert's sensor values beside the motor's earlier healthy ones, a row for each alert and feature.

    ``readings`` has ``motor_id``, ``millis``, ``state`` and the features, NULL where
    a reading lacks one. ``fault_avg`` covers the firing reading and the three before it in the
    same class; ``healthy_min``, ``healthy_avg`` and ``healthy_max`` all earlier readings
    in class 0. Running values are kept for each range of a motor's readings and
    carried on from range to range, so an alert meets four readings, not its motor's history.
    """
    ranged = in_ranges(readings.select("motor_id", "millis", "state", *names), "motor_id", "millis")

    def healthy(name: str) -> Column:
        return F.when(F.col("state") == 0, F.col(name))

    def summary(over: Window | None = None) -> list[Column]:
        parts = ((f"{kind}_{n}", f(healthy(n))) for n in names for kind, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.count)))
        return [(c.over(over) if over else c).alias(name) for name, c in parts]

    # What each range starts from: values of the motor's earlier ranges, and how often each class occurred in them.
    earlier = Window.partitionBy("motor_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"min": F.min, "max": F.max, "sum": F.sum, "n": F.sum}
    before = ranged.groupBy("range", "motor_id").agg(*summary()).select("range", "motor_id", *(f(f"{kind}_{n}").over(earlier).alias(f"_{kind}_{n}") for n in names for kind, f in merge.items()))
    by_class = Window.partitionBy("motor_id", "state").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    met = ranged.groupBy("range", "motor_id", "state").agg(F.count("*").alias("rows"))
    met = met.select("range", "motor_id", "state", F.coalesce(F.sum("rows").over(by_class), F.lit(0)).alias("_met"))

    place = F.row_number().over(Window.partitionBy("range", "motor_id", "state").orderBy("millis"))
    numbered = ranged.withColumn("_place", place).join(met, ["range", "motor_id", "state"]).withColumn("nth", F.col("_met") + F.col("_place"))
    upto = Window.partitionBy("range", "motor_id").orderBy("millis").rowsBetween(Window.unboundedPreceding, 0)
    running = numbered.select("range", "motor_id", "millis", "state", "nth", *summary(upto))
    at = running.join(alerts_of(ranged), ["motor_id", "millis", "state"]).join(before, ["range", "motor_id"])

    def both(kind: str, n: str) -> Column:
        if kind in ("min", "max"):
            return (F.least if kind == "min" else F.greatest)(f"{kind}_{n}", f"_{kind}_{n}")
        return F.coalesce(f"{kind}_{n}", F.lit(0)) + F.coalesce(f"_{kind}_{n}", F.lit(0))

    usual = F.struct(*(F.struct(both("min", n).alias("min"), F.try_divide(both("sum", n), both("n", n)).alias("avg"), both("max", n).alias("max")).alias(n) for n in names))
    wanted = at.select("motor_id", "state", F.col("millis").alias("alert"), usual.alias("usual"), F.explode(F.sequence(F.greatest(F.col("nth") - COUNTED + 1, F.lit(1)), "nth")).alias("nth"))
    faults = numbered.join(wanted, ["motor_id", "state", "nth"]).groupBy("motor_id", F.col("alert").alias("millis"), "state").agg(F.first("usual").alias("usual"), *(F.avg(n).alias(n) for n in names))
    rows = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).alias("fault_avg"), *(F.col(f"usual.{n}.{k}").alias(f"healthy_{k}") for k in ("min", "avg", "max"))) for n in names))
    outside = (F.col("fault_avg") < F.col("healthy_min")) | (F.col("fault_avg") > F.col("healthy_max"))
    return faults.select("motor_id", "millis", "state", F.inline(rows)).withColumn("outside", outside)
