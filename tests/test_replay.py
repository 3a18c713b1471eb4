"""Outages, retrained forests, sensor evidence, doubtful labels and times to failure against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from rotorcast.config import FEATURES
from rotorcast.operators import replay
from rotorcast.operators.debounce import fold
from rotorcast.operators.forest import Node
from rotorcast.operators.telemetry import hourly_curves
from rotorcast.plans import history, models

SIX = ", ".join(f"{n} double" for n in FEATURES)


def plain_alerts(readings: list[tuple]) -> set[tuple]:
    """Alerts of (motor, millis, state) readings."""
    by_motor = defaultdict(list)
    for motor, millis, state in readings:
        by_motor[motor].append((millis, state))
    out = set()
    for motor, rows in by_motor.items():
        rows.sort()
        out |= {(motor, *rows[i]) for i in fold([s for _, s in rows])[0]}
    return out


def made_up_readings(seed: int, motors: list[str], n: int) -> list[tuple]:
    """Readings made up for the test; a third of the features is missing."""
    rng = random.Random(seed)
    return [(rng.choice(motors), millis, rng.choice([0, 0, 1, 1, 2]), *(rng.choice([None, rng.gauss(0, 9), rng.gauss(0, 9)]) for _ in FEATURES)) for millis in range(0, 5 * n, 5)]


def test_evidence_equals_a_plain_search(spark):
    # "busy" has most readings, so that they lie in several ranges; ids with a blank or in capitals are other motors.
    rows = made_up_readings(3, ["busy", "busy", "busy", "busy", "Busy", "busy ", "a:b"], 4000)
    got = replay.sensor_evidence(spark.createDataFrame(rows, f"motor_id string, millis long, state int, {SIX}").repartition(5)).collect()
    want = {}
    for motor, millis, state in plain_alerts([r[:3] for r in rows]):
        before = [r for r in rows if r[0] == motor and r[1] <= millis]
        for i, name in enumerate(FEATURES, 3):
            fault = [r[i] for r in [r for r in before if r[2] == state][-4:] if r[i] is not None]
            healthy = [r[i] for r in before if r[2] == 0 and r[i] is not None]
            mean = sum(fault) / len(fault) if fault else None
            usual = (min(healthy), sum(healthy) / len(healthy), max(healthy)) if healthy else (None,) * 3
            outside = None if not fault or not healthy else mean < usual[0] or mean > usual[2]
            want[motor, millis, state, name] = (*(None if v is None else pytest.approx(v) for v in (mean, *usual)), outside)
    assert len(got) == len(want) > 600
    assert {(r.motor_id, r.millis, r.state, r.feature): (r.fault_avg, r.healthy_min, r.healthy_avg, r.healthy_max, r.outside) for r in got} == want


def test_stored_alerts_have_evidence_and_outages(spark, tables):
    alerts = {(r.motor_id, r.millis, r.state) for r in history.maintenance_alerts_from_history(spark, tables).collect()}
    evidence = history.alert_sensor_evidence(spark, tables).collect()
    assert alerts and sorted((r.motor_id, r.millis, r.state, r.feature) for r in evidence) == sorted((*a, n) for a in alerts for n in FEATURES)
    impact = history.sensor_outage_impact(spark, tables).collect()
    for name in FEATURES:
        own = [r for r in impact if r.feature == name]
        assert sorted((r.motor_id, r.millis, r.state) for r in own if r.with_sensor) == sorted(alerts)
        assert all(r.with_sensor or r.without_sensor for r in own)


def test_each_run_has_its_own_memory(spark):
    rng = random.Random(4)
    rows = [(run, motor, millis, rng.choice([0, 0, 1, 2])) for run in range(3) for motor in ("m", "1:m", None) for millis in range(300)]
    got = replay.alerts_by_run(spark.createDataFrame(rows, "run int, motor_id string, millis long, state int")).collect()
    want = defaultdict(set)
    for run in range(3):
        for alert in plain_alerts([r[1:] for r in rows if r[0] == run and r[1] is not None]):
            want[alert].add(run)
    assert {(r.motor_id, r.millis, r.state): set(r.runs) for r in got} == want


def threshold_forest(feature: int) -> dict:
    """One tree: class 1 where the feature is above 0, else class 0."""
    return {0: {1: Node(False, feature, 0.0, 2, 3, 0.0), 2: Node(True, None, None, None, None, 0.0), 3: Node(True, None, None, None, None, 1.0), "__root__": 1}}


def test_forests_are_compared_alert_by_alert(spark):
    rows = [(m, t, *(v or 0.0 for v in values)) for m, t, _, *values in made_up_readings(5, ["a", "b"], 600)]
    readings = spark.createDataFrame(rows, f"motor_id string, millis long, {SIX}")
    saved, other = (plain_alerts([(r[0], r[1], int(r[2 + f] > 0)) for r in rows]) for f in (0, 3))
    got = models.compare_forests(readings, threshold_forest(0), threshold_forest(3)).collect()
    assert {(r.motor_id, r.millis, r.state): (r.saved, r.retrained) for r in got} == {a: (a in saved, a in other) for a in saved | other}
    assert len(saved ^ other) > 10
    assert all(r.saved and r.retrained for r in models.compare_forests(readings, threshold_forest(0), threshold_forest(0)).collect())


def test_retrained_forest_keeps_the_saved_alerts_apart(spark, tables):
    got = models.retrained_model_impact(spark, tables).collect()
    alerts = {(r.motor_id, r.millis, r.state) for r in history.maintenance_alerts_from_history(spark, tables).collect()}
    assert alerts and {(r.motor_id, r.millis, r.state) for r in got if r.saved} == alerts
    assert all(r.saved or r.retrained for r in got) and len({r[:3] for r in got}) == len(got)


def test_changed_labels_are_found(spark, tables):
    lines = [r.value for r in models.read_training_text(spark, f"{tables}/training_text.parquet").collect()]
    labelled = [i for i, line in enumerate(lines) if line[:2] in ("0 ", "1 ", "2 ")]
    # Deliberately wrong labels, to see whether they are found.
    changed = random.Random(6).sample(labelled, len(labelled) // 20)
    for i in changed:
        lines[i] = str((int(lines[i][0]) + 1) % 3) + lines[i][1:]
    got = [r.line for r in models.suspect_labels(spark.createDataFrame([(line,) for line in lines], "value string")).collect()]
    assert len({lines[i] for i in changed} & set(got)) >= 0.8 * len({lines[i] for i in changed})
    assert len(got) <= 0.15 * len(labelled)


def test_few_lines_judge_nothing(spark):
    line = "1 a b x:1 x:2 x:3 x:4 x:5 x:6"
    assert models.suspect_labels(spark.createDataFrame([(line,), (line,), ("0" + line[1:],), ("bad",), (None,)], "value string")).count() == 0


def test_time_to_failure_is_the_least_squares_fit(spark, tmp_path):
    rows = [(m, t, s, *(v or 0.0 for v in values)) for m, t, s, *values in made_up_readings(7, ["busy", "busy", "a"], 1500)]
    rows += [("a", 90_000, 2, math.nan, *[0.0] * 5), ("a", 90_001, 0, *[1.0] * 6), ("a", 80_000, 0, *[1.0] * 6), ("never", 1, 0, *[1.0] * 6)]
    got = models.fit_time_to_failure(spark.createDataFrame(rows, f"motor_id string, millis long, state int, {SIX}").repartition(5), str(tmp_path / "model")).collect()
    kept = [r for r in rows if not math.isnan(r[3])]
    observed = {r[:2]: min((t for m, t, s, *_ in rows if m == r[0] and t >= r[1] and s == 2), default=None) for r in kept}
    x = np.array([[1, *r[3:]] for r in kept])
    y = np.array([math.nan if observed[r[:2]] is None else observed[r[:2]] - r[1] for r in kept])
    fit = np.linalg.lstsq(x[~np.isnan(y)], y[~np.isnan(y)], rcond=None)[0]
    assert observed["a", 80_000] == 90_000 and observed["a", 90_001] is None
    want = {r[:2]: (None if math.isnan(o) else o, pytest.approx(p, rel=1e-6, abs=1e-3)) for r, o, p in zip(kept, y, x @ fit)}
    assert {(r.motor_id, r.millis): (r.observed_ms, r.predicted_ms) for r in got} == want


def test_stored_times_to_failure_keep_the_mean(spark, tables_small):
    got = [r for r in models.train_time_to_failure_model(spark, tables_small).collect() if r.observed_ms is not None]
    assert got and sum(r.predicted_ms for r in got) == pytest.approx(sum(r.observed_ms for r in got), rel=1e-6)


def test_without_locks_no_time_is_predicted(spark, tmp_path):
    rows = spark.createDataFrame([("m", 1, 0, *[1.0] * 6)], f"motor_id string, millis long, state int, {SIX}")
    assert [tuple(r) for r in models.fit_time_to_failure(rows, str(tmp_path / "model")).collect()] == [("m", 1, None, None)]
    assert models.fit_time_to_failure(rows.where("false"), str(tmp_path / "none")).count() == 0


def test_values_hold_until_the_next_one_or_six_hours(spark):
    hour = 3_600_000
    rows = [("m", "temp", -hour // 2, 1.0), ("m", "temp", hour // 2, 3.0), ("m", "temp", hour, math.nan), ("m", "other", 0, 5.0), ("M", "temp", 20 * hour, None)]
    got = hourly_curves(spark.createDataFrame(rows, "motor_id string, metric string, millis long, value float"), hold_ms=2 * hour)
    temp = [(r.hour.timestamp() // 3600, r.readings, r.held_ms, r.avg_value) for r in got.where("metric = 'temp'").orderBy("hour").collect()]
    assert temp == [(-1, 1, hour // 2, 1.0), (0, 1, hour, 2.0), (1, 0, hour, 3.0), (2, 0, hour // 2, 3.0)]
    assert [(r.readings, r.held_ms) for r in got.where("metric = 'other'").orderBy("hour").collect()] == [(1, hour), (0, hour)]
