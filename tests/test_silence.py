"""Silent motors: any cut and order of the log gives the silences of the whole log."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from rotorcast.schemas import MESSAGES
from rotorcast.streaming import silence

LIMIT = timedelta(milliseconds=silence.LIMIT_MS)


def plain(rows: list[tuple]) -> set[tuple]:
    now, by_motor, out = max(at for _, at in rows), defaultdict(set), set()
    for motor, at in rows:
        by_motor[motor].add(at)
    for motor, times in by_motor.items():
        ordered = sorted(times)
        for a, b in zip(ordered, [*ordered[1:], None]):
            if motor is not None and (b or now) - a > LIMIT:
                out.add((motor, a, b))
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_batches_restarts_and_repeats_change_nothing(spark, tmp_path, seed):
    rng = random.Random(seed)
    start = datetime(2026, 3, 2)
    rows = [(rng.choice(["a", "b", "B", "b ", None]), start + timedelta(hours=rng.choice([0, 6, 12, rng.uniform(0, 90)]))) for _ in range(80)]
    rng.shuffle(rows)
    log, root = tmp_path / "log", str(tmp_path / "run")
    write = silence.silence_writer(root, merge_every=2)
    for part in range(5):
        some = spark.createDataFrame(rows[part * 16 : part * 16 + 16], "key string, arrived_at timestamp")
        some.coalesce(1).write.mode("append").parquet(str(log))
        # Each run is a restart from the checkpoint.
        silence.run_silence_stream(spark, spark.readStream.schema("key string, arrived_at timestamp").option("maxFilesPerTrigger", 1).parquet(str(log)), root)
        got = silence.silences(spark, root).collect()
        assert {tuple(r) for r in got} == plain(rows[: part * 16 + 16])
        # A micro-batch that runs again after a failure.
        write(some, part)
        assert {tuple(r) for r in silence.silences(spark, root).collect()} == {tuple(r) for r in got}


def test_silences_of_stored_messages(spark, tables):
    log = spark.read.schema(MESSAGES).parquet(f"{tables}/messages.parquet")
    want = plain([(r.key, r.arrived_at) for r in log.select("key", "arrived_at").collect()])
    assert {tuple(r) for r in silence.silent_motors_stream(spark, tables).collect()} == want
