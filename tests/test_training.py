"""Training-text parsing, label indexing, split candidates and the two forests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rotorcast.operators import training as TR
from rotorcast.operators.forest import load_spark_forest, soft_vote_index, spark_model_nodes
from rotorcast.config import GATEWAY_FEATURES, work_dir

# Labelled lines written for the test; several are malformed on purpose.
LINES = [
    ("1 1:0 2:0 3:1500 4:230 5:2.5 6:40 7:55 8:0.25", (1, 1500, 230, 2.5, 40, 55, 0.25), None),
    ("2 a b z:1 y:2 x:3 w:4 v:5 u:6 extra", (2, 1, 2, 3, 4, 5, 6), None),
    ("0 a b 3:1:9 4:2 5:3 6:4 7:5 8:6", (0, 1, 2, 3, 4, 5, 6), None),
    ("0 a b 3:1 4:2", None, "too_few_tokens"),
    ("0 a b 1 2 3 4 5 6", None, "no_colon"),
    ("1.0 a b 3:1 4:2 5:3 6:4 7:5 8:6\r", (1, 1, 2, 3, 4, 5, 6), None),
    ("0 a b 3:NaN 4:2 5:3 6:4 7:5 8:Infinity  ", (0, math.nan, 2, 3, 4, 5, math.inf), None),
    ("0  a b 3:1 4:2 5:3 6:4 7:5 8:6", None, "no_colon"),
    ("0\ta b 3:1 4:2 5:3 6:4 7:5 8:6 9:7", None, "not_a_number"),
    ("x a b 3:1 4:2 5:3 6:4 7:5 8:6", None, "not_a_number"),
    ("0 a b 3:1 4: 5:3 6:4 7:5 8:6", None, "not_a_number"),
    ("", None, "too_few_tokens"),
    ("# comment", None, "too_few_tokens"),
]


def _same(a, b):
    return all((math.isnan(x) and math.isnan(y)) if isinstance(x, float) and math.isnan(x) else x == y for x, y in zip(a, b))


def test_parse_rules(spark):
    df = spark.createDataFrame([(t,) for t, _v, _r in LINES], "value string")
    parsed = {r.line: r for r in TR.parse_lines(df).collect()}
    for text, values, reason in LINES:
        r = parsed[text]
        assert r.reason == reason, text
        if values is not None:
            got = (r.label, r.speed, r.voltage, r.current, r.temp, r.noise, r.vibration)
            assert _same(got, values), (text, got)


def test_index_labels_by_frequency(spark):
    rows = spark.createDataFrame([(float(x),) for x in [2, 2, 2, 0, 0, 1]], "label double")
    table, order = TR.index_labels(rows)
    assert order == ["2.0", "0.0", "1.0"]
    assert {r.label_text: (r["rows"], r["index"]) for r in table.collect()} == {"2.0": (3, 0.0), "0.0": (2, 1.0), "1.0": (1, 2.0)}


def test_split_candidates_rank_bound(spark):
    n = 4000
    rows = spark.range(n).select(
        F.lit(0.0).alias("label"), (F.col("id") * 1.0).alias("speed"), (F.col("id") % 5).cast("double").alias("voltage"),
        *[F.lit(1.0).alias(c) for c in ["current", "temp", "noise", "vibration"]],
    )
    out = TR.split_candidates(rows).collect()
    speed = sorted((r.bin, r.threshold) for r in out if r.feature == "speed")
    assert [b for b, _t in speed] == list(range(1, 32))
    for b, t in speed:
        assert abs((t + 1) - b * n / 32) <= 0.01 * n
    assert [t for _b, t in speed] == sorted(t for _b, t in speed)
    assert sorted(r.threshold for r in out if r.feature == "voltage") == [0.5, 1.5, 2.5, 3.5]
    assert not [r for r in out if r.feature == "current"]


def test_gateway_export_scores_like_pipeline(spark, tables_small):
    from rotorcast.plans.models import _parsed

    rows = TR.parsed_rows(_parsed(spark, tables_small, GATEWAY_FEATURES), GATEWAY_FEATURES)
    rows = rows.where(TR.finite(GATEWAY_FEATURES)).checkpoint()
    model, labels = TR.train_gateway_pipeline(rows)
    path = work_dir(spark, "test_gateway") + "/forest"
    model.stages[2].write().overwrite().save(path)
    nodes = spark_model_nodes(spark, path)
    forest = load_spark_forest(nodes)
    scored = soft_vote_index(model.transform(rows), forest, list(GATEWAY_FEATURES), len(labels))
    lab = F.array(*[F.lit(t) for t in labels])
    bad = scored.where(F.get(lab, F.col("prediction_index").cast("int")) != F.col("predicted_label")).count()
    assert bad == 0
    assert nodes.select("tree_id").distinct().count() == 10
