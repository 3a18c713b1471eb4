"""Payload decoding: fixed byte vectors, round trips and the column rules built on them."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorcast.functions import codec
from rotorcast.operators import telemetry as TL
from rotorcast.operators.decode import decode_payloads

# Hand-built payloads; the truncated and nameless ones are corrupted on purpose for the test.
VECTORS = {
    "double": "08e807c2b802120a057370656564100019000000000000f83f",
    "gzip": "1f8b08000000000002ffe378c17e68079310176b71416a6a8a0083240318fcb00700c0d6dcdb19000000",
    "float": "08e807c2b8020d0a0474656d7010012500002040",
    "int32": "08e807c2b8020b0a056e6f69736510033007",
    "no_timestamp": "c2b802120a057370656564100019000000000000f83f",
    "repeated": "08e807c2b802120a057370656564100019000000000000f83fc2b802120a0573706565641000190000000000000840",
    "no_metrics": "08e807",
    "unknown_field": "08e8071805",
    "empty": "",
    "truncated": "08e807c2b802120a0573706565641000190000000000",
    "nameless": "c2b802021000",
}


def test_fixed_vectors_decode():
    for name in ["double", "gzip", "float", "int32", "no_timestamp", "repeated", "no_metrics", "unknown_field", "empty"]:
        msg, err = codec.decode(bytes.fromhex(VECTORS[name]))
        assert err is None, name
    for name in ["truncated", "nameless"]:
        msg, err = codec.decode(bytes.fromhex(VECTORS[name]))
        assert msg is None and err, name


@settings(max_examples=60, deadline=None)
@given(
    st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62)),
    st.lists(st.tuples(st.text(max_size=12), st.floats(allow_nan=True, allow_infinity=True)), max_size=8),
    st.booleans(),
)
def test_encode_decode_round_trip(ts, metrics, gz):
    msg, err = codec.decode(codec.encode(ts, metrics, gzipped=gz))
    assert err is None
    assert (msg.timestamp if msg.HasField("timestamp") else None) == ts
    got = [(m.name, m.double_value) for m in msg.metric]
    assert len(got) == len(metrics)
    for (n1, v1), (n2, v2) in zip(got, metrics):
        assert n1 == n2
        assert (math.isnan(v1) and math.isnan(v2)) or v1 == v2


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, f"m{i}", bytes.fromhex(h)) for i, h in enumerate(VECTORS.values())]
    df = spark.createDataFrame(rows, "partition int, seq long, motor_id string, value binary")
    return decode_payloads(df).cache()


def test_errors_only_for_bad_bytes(decoded):
    bad = {r.seq for r in decoded.where("error is not null").collect()}
    names = list(VECTORS)
    assert bad == {names.index("truncated"), names.index("nameless")}


def test_explode_keeps_stored_value_rule(decoded):
    names = list(VECTORS)
    rows = TL.explode_telemetry(decoded.where("error is null")).collect()
    by = {}
    for r in rows:
        by.setdefault(names[r.seq], []).append((r.millis, r.metric, r.value))
    assert by["double"] == [(1000, "speed", 1.5)]
    assert by["gzip"] == [(1000, "speed", 1.5)]
    assert by["float"] == [(1000, "temp", 2.5)]
    assert by["int32"] == [(1000, "noise", None)]
    assert by["no_timestamp"] == [(None, "speed", 1.5)]
    assert by["repeated"] == [(1000, "speed", 1.5), (1000, "speed", 3.0)]
    for name in ["no_metrics", "unknown_field", "empty"]:
        assert name not in by


def test_pivot_reads_double_slot_last_repeat(decoded):
    names = list(VECTORS)
    rows = {names[r.seq]: r for r in TL.pivot_features(decoded.where("error is null")).collect()}
    assert rows["double"].speed == 1.5
    assert rows["float"].temp == 0.0
    assert rows["int32"].noise == 0.0
    assert rows["repeated"].speed == 3.0
    assert all(getattr(rows["empty"], f) == 0.0 for f in ["speed", "voltage", "current", "temp", "noise", "vibration"])


def test_stored_vs_scored_flags_float_and_shadowed(decoded):
    names = list(VECTORS)
    rows = TL.stored_vs_scored(decoded.where("error is null")).collect()
    got = {(names[r.seq], r.pos): (r.stored_value, r.scored_value, r.shadowed) for r in rows}
    assert got[("float", 0)] == (2.5, 0.0, False)
    assert got[("int32", 0)] == (None, 0.0, False)
    assert got[("repeated", 0)] == (1.5, 1.5, True)
    assert ("double", 0) not in got and ("repeated", 1) not in got
