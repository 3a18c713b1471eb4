"""What the logs tell about failures, crews and models: survival, open windows and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.config import work_dir
from rotorcast.operators.ranges import in_ranges, running_totals
from rotorcast.sources.sinks import write_table

#: The class that ends a spell: the rotor is locked.
LOCKED = 2


def spells(predictions: DataFrame) -> DataFrame:
    """Each time a motor entered class 0 or 1: ``state``, ``duration_ms`` until its next rotor lock, and ``failed``.

    ``predictions`` has ``motor_id``, ``millis``, ``seq`` and ``state``. A spell without
    a later lock lasts until the motor's last prediction and has not failed. A busy
    motor's predictions lie in many ranges, each with a task of its own.
    """
    ranged = in_ranges(predictions.where("millis IS NOT NULL").select("motor_id", "millis", "seq", "state"), "motor_id", "millis", "seq")
    lock = F.when(F.col("state") == LOCKED, F.col("millis"))
    # Backwards in time, the next lock is a running minimum; looking ahead from each row would read all later rows again.
    back = Window.partitionBy("range", "motor_id").orderBy(F.desc("millis"), F.desc("seq"))
    each = ranged.withColumn("before", F.lead("state").over(back)).withColumn("lock", F.min(lock).over(back))

    ends = ranged.groupBy("range", "motor_id").agg(F.max_by("state", F.struct("millis", "seq")).alias("last"), F.min(lock).alias("lock"), F.max("millis").alias("end"))
    order = Window.partitionBy("motor_id").orderBy(F.desc("range"))
    around = ends.select(
        "range",
        "motor_id",
        F.lead("last").over(order).alias("_before"),
        F.min("lock").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_lock"),
        F.max("end").over(Window.partitionBy("motor_id")).alias("_end"),
    )
    known = each.join(around, ["range", "motor_id"]).withColumn("before", F.coalesce("before", "_before")).withColumn("lock", F.coalesce("lock", "_lock"))
    starts = known.where((F.col("state") != LOCKED) & ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("state", (F.coalesce("lock", "_end") - F.col("millis")).alias("duration_ms"), F.col("lock").isNotNull().alias("failed"))


def until_lock(readings: DataFrame) -> DataFrame:
    """``readings`` with ``observed_ms``, the time from each until its motor's next one in class 2, itself included.

    NULL where none follows. ``readings`` has ``motor_id``, ``millis`` and ``state``.
    """
    ranged = in_ranges(readings, "motor_id", "millis")
    lock = F.when(F.col("state") == LOCKED, F.col("millis"))
    later = Window.partitionBy("motor_id").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    after = ranged.groupBy("range", "motor_id").agg(F.min(lock).alias("lock")).select("range", "motor_id", F.min("lock").over(later).alias("_lock"))
    # As in spells, a running minimum backwards in time.
    back = Window.partitionBy("range", "motor_id").orderBy(F.desc("millis"))
    found = ranged.withColumn("_own", F.min(lock).over(back)).join(after, ["range", "motor_id"])
    return found.select(*readings.columns, (F.coalesce("_own", "_lock") - F.col("millis")).alias("observed_ms"))


def survival(durations: DataFrame) -> DataFrame:
    """The share of spells that outlast each duration at which one failed, by ``state``.

    Spells that ended without a failure count as at risk for as long as they were
    seen (the product-limit estimate). Returns ``state``, ``duration_ms``,
    ``failures``, ``at_risk`` and ``survival``.
    """
    ended = durations.groupBy("state", "duration_ms").agg(F.count_if("failed").alias("failures"), F.count("*").alias("ended"))
    counted = running_totals(ended, "duration_ms", ["ended"], ["state"])
    total = ended.groupBy("state").agg(F.sum("ended").alias("spells"))
    risk = counted.join(total, "state").where("failures > 0").select("state", "duration_ms", "failures", (F.col("spells") - F.col("upto_ended") + F.col("ended")).alias("at_risk"))
    # Nobody outlasts a duration at which all that are left fail, which can only be the last.
    left = F.col("at_risk") - F.col("failures")
    log = risk.withColumn("log", F.when(left > 0, F.log(left / F.col("at_risk"))).otherwise(0.0))
    share = F.when(left > 0, F.exp("upto_log")).otherwise(0.0)
    return running_totals(log, "duration_ms", ["log"], ["state"]).select("state", "duration_ms", "failures", "at_risk", share.alias("survival"))


def open_windows(events: DataFrame) -> DataFrame:
    """How many maintenance windows (``start``, ``end``, ``state``) are open between each two neighbouring borders.

    Each window adds one at its start and takes it away at its end, so no window is
    compared with another. Times without an open window are left out.
    """
    locked = (F.col("state") == LOCKED).cast("long")
    border = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("windows"), locked.alias("locks")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("windows"), (-locked).alias("locks"))))
    borders = events.select(border.alias("b")).groupBy(F.col("b.at").alias("millis")).agg(F.sum("b.windows").alias("windows"), F.sum("b.locks").alias("locks"))
    return running_totals(borders, "millis", ["windows", "locks"]).where("upto_windows > 0").select(
        F.col("millis").alias("from_millis"), F.col("next_millis").alias("to_millis"), F.col("upto_windows").alias("windows"), F.col("upto_locks").alias("rotor_locks")
    )


def drift(trained: DataFrame, live: DataFrame) -> DataFrame:
    """The greatest difference between the shares of trained and of live values up to any number.

    ``trained`` has ``feature`` and ``value``, ``live`` also a ``day``; NaN and NULL are
    left out. Returns ``feature``, ``day``, the numbers of values (``trained``,
    ``live``) and ``distance``. Equal values are one row before any are sorted; those
    of ``live`` are stored, so that it is read only once. The
    difference is greatest at a live value or just below one, so the trained values
    need not be repeated for each day.
    """
    known, seen = (d.where(F.col("value").isNotNull() & ~F.isnan("value")) for d in (trained, live))
    days = write_table(seen.groupBy("feature", "day", "value").agg(F.count("*").alias("n")), work_dir(live.sparkSession, "drift") + "/live")
    both = known.select("feature", "value", F.lit(1).alias("t")).unionByName(days.select("feature", "value", F.lit(0).alias("t")))
    axis = running_totals(both.groupBy("feature", "value").agg(F.sum("t").alias("t")), "value", ["t"], ["feature"]).select("feature", "value", "t", "upto_t")
    totals = known.groupBy("feature").agg(F.count("*").alias("trained"))
    live_totals = days.groupBy("feature", "day").agg(F.sum("n").alias("live"))
    met = running_totals(days, "value", ["n"], ["feature", "day"]).join(axis, ["feature", "value"]).join(totals, "feature").join(live_totals, ["feature", "day"])
    at = F.abs(F.col("upto_t") / F.col("trained") - F.col("upto_n") / F.col("live"))
    below = F.abs((F.col("upto_t") - F.col("t")) / F.col("trained") - (F.col("upto_n") - F.col("n")) / F.col("live"))
    return met.groupBy("feature", "day", "trained", "live").agg(F.max(F.greatest(at, below)).alias("distance"))
