"""Survival, open windows, drift, cross-validation and the rebuilt table against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rotorcast.config import CLASSES, FEATURES
from rotorcast.operators import wear
from rotorcast.operators.ranges import running_totals
from rotorcast.plans import maintenance, messages, models
from rotorcast.sources.telemetry_table import rebuild_telemetry_table


def plain_survival(predictions: list[tuple]) -> dict[tuple, tuple]:
    by_motor = defaultdict(list)
    for motor, millis, seq, state in predictions:
        if millis is not None:
            by_motor[motor].append((millis, seq, state))
    spells = []
    for rows in by_motor.values():
        rows.sort()
        for i, (millis, _, state) in enumerate(rows):
            if state != 2 and (i == 0 or rows[i - 1][2] != state):
                lock = next((m for m, _, s in rows[i + 1 :] if s == 2), None)
                spells.append((state, (rows[-1][0] if lock is None else lock) - millis, lock is not None))
    out = {}
    for state in (0, 1):
        left = 1.0
        for d in sorted({d for s, d, failed in spells if s == state and failed}):
            failures = sum(1 for s, x, failed in spells if s == state and x == d and failed)
            risk = sum(1 for s, x, _ in spells if s == state and x >= d)
            left *= 1 - failures / risk
            out[state, d] = (failures, risk, pytest.approx(left, abs=1e-9))
    return out


def test_survival_equals_a_plain_estimate(spark, tables):
    rng = random.Random(1)
    rows = [(rng.choice(["busy", "busy", "a", "b", "c", "d"]), rng.choice([None, *range(0, 4000, 7)]), seq, rng.choice([0, 0, 1, 1, 1, 2])) for seq in range(1500)]
    frame = spark.createDataFrame(rows, "motor_id string, millis long, seq long, state int")
    got = wear.survival(wear.spells(frame)).collect()
    assert {(r.state, r.duration_ms): (r.failures, r.at_risk, r.survival) for r in got} == plain_survival(rows)
    assert wear.survival(wear.spells(frame.where("false"))).count() == 0

    stored = [(r.motor_id, r.millis, r.seq, r.state) for r in maintenance.time_to_failure(spark, tables).collect()]
    got = maintenance.observed_time_to_failure(spark, tables).collect()
    assert got and {(r.state, r.duration_ms): (r.failures, r.at_risk, r.survival) for r in got} == plain_survival(stored)


def looks_ahead(frame) -> bool:
    """Whether a window reads all later rows again for each row; one value for a whole group is no such window."""
    plan = frame._jdf.queryExecution().toString().lower()
    return "unboundedfollowing" in plan.replace("unboundedpreceding$(), unboundedfollowing$()", "")


def test_spells_never_read_later_predictions_again(spark):
    found = wear.spells(spark.createDataFrame([("a", 1, 1, 0), ("a", 2, 2, 2)], "motor_id string, millis long, seq long, state int"))
    assert not looks_ahead(found)


def test_waits_for_a_lock_never_read_later_readings_again(spark):
    rows = [("a", 1, 0), ("a", 4, 2), ("a", 5, 1), ("a", 9, 2), ("a", 12, 0), ("b", 3, 1)]
    found = wear.until_lock(spark.createDataFrame(rows, "motor_id string, millis long, state int"))
    assert not looks_ahead(found)
    assert {(r.motor_id, r.millis): r.observed_ms for r in found.collect()} == {("a", 1): 3, ("a", 4): 0, ("a", 5): 4, ("a", 9): 0, ("a", 12): None, ("b", 3): None}


def test_open_windows_equal_a_plain_sweep(spark, tables):
    windows = [(r.start, r.end, r.state) for r in maintenance.maintenance_events(spark, tables).where("millis IS NOT NULL").collect()]
    borders = sorted({t for start, end, _ in windows for t in (start, end)})
    want = set()
    for a, b in zip(borders, borders[1:]):
        states = [s for start, end, s in windows if start <= a and end >= b]
        if states:
            want.add((a, b, len(states), states.count(2)))
    got = {tuple(r) for r in maintenance.maintenance_load(spark, tables).collect()}
    assert got == want
    assert sum(n * (b - a) for a, b, n, _ in got) == sum(end - start for start, end, _ in windows)


def test_running_totals_cross_ranges(spark):
    rows = [(g, v, v % 5) for g in ("x", "y") for v in range(0, 3000, 3)]
    got = running_totals(spark.createDataFrame(rows, "g string, v long, n long").repartition(7), "v", ["n"], ["g"]).collect()
    assert {(r.g, r.v): (r.upto_n, r.next_v) for r in got} == {(g, v): (sum(x % 5 for x in range(0, v + 1, 3)), v + 3 if v < 2997 else None) for g, v, _ in rows}


def test_drift_is_the_greatest_difference_of_shares(spark):
    rng = random.Random(2)
    inf, nan = float("inf"), float("nan")
    trained = [("f", rng.choice([0.0, -0.0, 1.5, inf, -inf, nan, rng.gauss(0, 1)])) for _ in range(400)]
    live = [("f", day, rng.choice([0.0, 2.5, inf, nan, None, rng.gauss(day, 1)])) for day in range(4) for _ in range(150)] + [("f", 9, nan)]
    got = wear.drift(spark.createDataFrame(trained, "feature string, value double"), spark.createDataFrame(live, "feature string, day int, value double")).collect()
    known = [v for _, v in trained if not math.isnan(v)]
    want = {}
    for day in range(4):
        seen = [v for _, d, v in live if d == day and v is not None and not math.isnan(v)]
        want[day] = (len(known), len(seen), pytest.approx(max(abs(sum(v <= x for v in known) / len(known) - sum(v <= x for v in seen) / len(seen)) for x in known + seen)))
    assert {r.day: (r.trained, r.live, r.distance) for r in got} == want


def test_drift_reads_live_values_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    rows = [("f", i % 3, float(i)) for i in range(60)]
    live = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), "feature string, day int, value double")
    assert wear.drift(live.sparkSession.createDataFrame([("f", 1.0)], "feature string, value double"), live).count() == 3
    assert read.value == len(rows)


def test_drift_of_stored_messages(spark, tables_small):
    got = models.feature_drift(spark, tables_small).collect()
    n = models.core_training_rows(spark, tables_small).count()
    assert {r.feature for r in got} == set(FEATURES) and {r.trained for r in got} == {n}
    assert all(0 <= r.distance <= 1 for r in got)


def test_cross_validation_tests_every_row_once(spark, tables_small):
    got = models.cross_validate_forests(spark, tables_small, folds=3).collect()
    rows = Counter(int(r.label) for r in models.core_training_rows(spark, tables_small).collect())
    assert len(got) == 18
    for depth in (12, 5):
        own = [r for r in got if r.max_depth == depth]
        assert {x: sum(r.n for r in own if r.label == x) for x in CLASSES} == {x: rows[x] for x in CLASSES}
        assert sum(r.n for r in own if r.label == r.prediction) >= 0.85 * sum(rows.values())


def test_rebuilt_table_keeps_nothing_of_the_old_one(spark, tables_small):
    rows = spark.createDataFrame(
        [(0, 2, 0, "m", 5, "speed", 2.0), (0, 1, 0, "m", 5, "speed", 1.0), (0, 3, 0, None, 5, "speed", 3.0), (0, 4, 0, "M", 5, "speed", None)],
        "partition int, seq long, pos int, motor_id string, millis long, metric string, value float",
    )
    old = rows.withColumn("motor_id", F.lit("old"))
    name = "rotorcast_test.rebuilt"
    try:
        for source in (old, rows, rows):
            table, rejects = rebuild_telemetry_table(spark, name, source)
        assert {(r.motor_id, r.millis, r.value) for r in table.collect()} == {("m", 5, 1.0), ("M", 5, None)}
        assert Counter(r.reason for r in rejects.collect()) == {"repeated_key": 1, "null_key": 1}
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    key = F.col("motor_id").isNotNull() & F.col("millis").isNotNull() & F.col("metric").isNotNull()
    want = messages.explode_telemetry(spark, tables_small).where(key).select("motor_id", "metric", "millis").distinct().count()
    assert messages.rebuild_telemetry_table(spark, tables_small).count() == want
