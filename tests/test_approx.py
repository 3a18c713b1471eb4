"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import numpy as np

from rotorcast.plans import history, messages
from tests.compare import duck


def test_metric_quantiles_rank_bound(spark, tables):
    con = duck(tables)
    rows = con.execute(
        "SELECT motor_id, metric, CAST(value AS DOUBLE) FROM telemetry WHERE metric IN ('speed','voltage','current','temp','noise','vibration') AND value IS NOT NULL AND NOT isnan(value)"
    ).fetchall()
    groups = {}
    for m, k, v in rows:
        groups.setdefault((m, k), []).append(v)
    got = history.approx_metric_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = np.sort(np.array(groups[(r.motor_id, r.metric)]))
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert v in set(vals.tolist())
            below = int(np.searchsorted(vals, v, side="left"))
            upto = int(np.searchsorted(vals, v, side="right"))
            # With tied values any rank in (below, upto] belongs to v.
            gap = 0 if below < q * n <= upto else min(abs(below + 1 - q * n), abs(upto - q * n))
            assert gap <= 0.01 * n + 1


def test_distinct_motors_per_hour_bound(spark, tables):
    con = duck(tables)
    want = {
        h: (m, k)
        for h, m, k in con.execute(
            "SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC'), count(*), count(DISTINCT key) FROM (SELECT DISTINCT topic, \"partition\", \"offset\", key, arrived_at FROM messages WHERE topic = 'ingest') GROUP BY 1"
        ).fetchall()
    }
    got = messages.approx_distinct_motors_per_hour(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        msgs, motors = want[r.hour.replace(tzinfo=None)]
        assert r.messages == msgs
        assert abs(r.motors - motors) <= (1 if motors < 20 else 0.05 * motors)
