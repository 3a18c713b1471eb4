"""The scheduler fold: fixed traces, a regex oracle and the blocked scan against a plain fold."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rotorcast.operators import debounce as D
from rotorcast.operators import scheduler as S

TRACES = {
    "0000": ([], (False, 0, 0)),
    "111": ([], (False, 1, 3)),
    "1111": ([(4, 1)], (True, 1, 3)),
    "2222": ([(4, 2)], (True, 2, 3)),
    "1010101": ([(7, 1)], (True, 1, 3)),
    "1112111": ([], (False, 1, 3)),
    "1112222": ([(7, 2)], (True, 2, 3)),
    "11112222": ([(4, 1)], (True, 1, 3)),
    "11110001111": ([(4, 1)], (True, 0, 3)),
    "111100001111": ([(4, 1), (12, 1)], (True, 1, 3)),
    "1111020202022222": ([(4, 1), (15, 2)], (True, 2, 3)),
}

ALERT = re.compile(r"(1(?:0*1){3}|2(?:0*2){3})(?:(?:[12]*0){4}|.*$)")


def test_fixed_traces():
    for trace, (alerts, final) in TRACES.items():
        xs = [int(c) for c in trace]
        got, code = D.fold(xs)
        assert [(i + 1, xs[i]) for i in got] == alerts, trace
        assert D.decode_state(code) == final, trace


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="012", max_size=40))
def test_fold_matches_regex_oracle(trace):
    xs = [int(c) for c in trace]
    got, code = D.fold(xs)
    want = [m.end(1) - 1 for m in ALERT.finditer(trace)]
    assert got == want
    assert code in D.REACHABLE


def _random_rows(seed, hot_rows=3000):
    rng = random.Random(seed)
    rows, seq = [], 0
    sizes = [hot_rows] + [rng.choice([1, 2, 7, 40, 300]) for _ in range(25)]
    for m, n in enumerate(sizes):
        for _ in range(n):
            seq += rng.randint(1, 4)
            rows.append((f"m{m}", seq, seq, seq, seq * 10 if rng.random() > 0.1 else None, rng.choice([0, 0, 0, 1, 1, 2])))
    rng.shuffle(rows)
    return rows


def test_blocked_scan_equals_plain_fold(spark):
    rows = _random_rows(3)
    df = spark.createDataFrame(rows, "key string, o1 long, o2 long, seq long, millis long, x int")
    got = D.debounce_scan(df, rows_per_block=40, max_blocks=64).collect()
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    out = {}
    for r in got:
        out.setdefault(r.key, []).append(r)
    for key, rs in by.items():
        rs.sort(key=lambda r: r[1])
        mine = sorted(out[key], key=lambda r: r.o1)
        code = 0
        for i, (src, r) in enumerate(zip(rs, mine)):
            assert r.rank == i and r.code_before == code and r.x == src[5]
            assert r.fired == D.FIRE[code * 3 + src[5]]
            code = D.NEXT[code * 3 + src[5]]


def test_status_episodes_and_lead_time(spark):
    # Prediction log of two motors; seq 6 repeats an earlier row as a copy would.
    rows = [
        (1, "a", 10, 1.0), (2, "a", 20, 1.0), (3, "a", 30, 0.0), (4, "a", 40, 1.0), (5, "a", 50, 1.0),
        (5, "a", 50, 1.0), (6, "a", None, 2.0), (7, "b", 70, 3.0), (8, "b", 80, float("nan")), (9, "b", 90, None),
        (10, "b", 100, 2.0),
    ]
    df = spark.createDataFrame(rows, "seq long, motor_id string, millis long, state double")
    valid = S.valid_predictions(S.distinct_predictions(df))
    scan = S.scan_predictions(valid).cache()
    alerts = [tuple(r) for r in S.alerts(scan).orderBy("seq").collect()]
    assert alerts == [("a", 5, 50, 1)]
    status = {r.motor_id: r for r in S.motor_status(scan).collect()}
    assert (status["a"].scheduled, status["a"].last_state, status["a"]["count"]) == (True, 1, 3)
    assert (status["a"].alerts, status["a"].last_alert_seq, status["a"].last_seq) == (1, 5, 6)
    assert (status["b"].scheduled, status["b"].last_state, status["b"]["count"], status["b"].alerts) == (False, 2, 1, 0)
    lead = S.alert_lead_time(scan).collect()[0]
    assert (lead.first_seq, lead.counted, lead.lead_ms) == (1, 5, 40)
    eps = sorted(tuple(r) for r in S.fault_episodes(scan).collect())
    assert eps == [("a", 1, 1, 2, 2, 10, 20), ("a", 1, 4, 5, 2, 40, 50), ("a", 2, 6, 6, 1, None, None), ("b", 2, 10, 10, 1, 100, 100)]
    bad = {r.seq: r.problem for r in S.prediction_problems(S.distinct_predictions(df)).collect()}
    assert bad == {7: "bad_state", 8: "bad_state", 9: "null_state"}


def test_resume_from_snapshot(spark):
    preds = spark.createDataFrame(
        [(1, "a", 100, 1.0), (2, "a", 200, 1.0), (3, "b", 50, 1.0), (4, "c", None, 2.0)],
        "seq long, motor_id string, millis long, state double",
    )
    snap = spark.createDataFrame(
        [("a", False, 1, 3, "", 150), ("b", False, 0, 0, "", 60)],
        "motor_id string, scheduled boolean, last_state int, count int, last_message string, as_of_millis long",
    )
    codes = S.snapshot_codes(snap)
    applied = S.after_snapshot(S.valid_predictions(preds), codes)
    scan = S.scan_predictions(applied, init=codes.select("motor_id", "init_code"))
    assert [tuple(r) for r in S.alerts(scan).collect()] == [("a", 2, 200, 1)]
    assert sorted(r.seq for r in scan.collect()) == [2, 4]
