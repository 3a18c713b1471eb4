"""Vector search, chat rendering, mixing and the pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorcast.llm import chat, mixing, neighbours


def nearest(rows: list[tuple], every: int, k: int) -> set[tuple]:
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = set()
    for i in np.flatnonzero(ids % every == 0):
        score = np.array([np.einsum("i,i->", v[i], x) for x in v])
        order = [j for j in np.lexsort((ids, -score.round(9))) if j != i][:k]
        out |= {(int(ids[i]), n + 1, int(ids[j])) for n, j in enumerate(order)}
    return out


def test_search_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(150, 6))
    v[40:110] = v[3]  # a vector that nearly half of all rows share
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(500, None), (505, [0.0] * 6), (510, [float("nan")] * 6), (515, [None, 1.0, 1.0, 1.0, 1.0, 1.0]), (520, [1.0])]
    got = neighbours.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=5, k=7).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == nearest(rows, 5, 7)
    assert len(got) == 30 * 7
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert neighbours.search(few, every=5, k=7).count() == 2
    assert neighbours.search(few.where("false"), every=5).count() == 0


def test_learned_parts_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 150)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.5 * rng.normal(size=16)).tolist()) for i in range(1800)]
    want = {(q, v) for q, _, v in nearest(rows, 20, 10)}
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20, k=10).collect()
    assert len(got) == 900
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_equal_scores_go_to_the_smaller_ids(spark):
    rng = np.random.default_rng(4)
    rows = [(i, x.tolist()) for i, x in zip(rng.permutation(400).tolist(), rng.integers(0, 2, (400, 12)).astype(float)) if x.any()]
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20, k=20).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == nearest(rows, 20, 20)


def test_long_vectors_are_found_from_any_part(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(25, 24))
    v = (centres[np.arange(5000) % 25] + 0.4 * rng.normal(size=(5000, 24))) * rng.lognormal(0, 0.5, (5000, 1))
    rows = list(enumerate(v.tolist()))
    want = {(q, x) for q, _, x in nearest(rows, 50, 20)}
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=50, k=20).collect()
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns.
    log = [
        (1, 1, 0, "delta", "user", "Hel"), (1, 2, 0, "delta", None, "lo"),
        (1, 3, 1, "delta", "assistant", "Draft"), (1, 4, 1, "regenerate", None, None), (1, 5, 1, "delta", None, "Good "), (1, 6, 1, "delta", None, "day"),
        (1, 7, 2, None, "user", "typo"), (1, 8, 2, "edit", "user", "fixed"),
    ]
    events = spark.createDataFrame(log[::-1], "conv_id long, seq long, turn int, kind string, role string, text string")
    assert {tuple(r) for r in chat.fold_events(events).collect()} == {(1, 0, "user", "Hello"), (1, 1, "assistant", "Good day"), (1, 2, "user", "fixed")}


def test_rendered_chats_read_back(spark):
    # Made-up turns that hold control strings and their escaped forms.
    texts = ["<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<\\\\|", "", None, "<", "a\n<|br|>", "|>"]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(texts) for role in ("assistant", "us\ner<|", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit("x"))
    got = chat.render(turns).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    for r in got.collect():
        assert [(t.role, t.text) for t in r.turns] == [(role, text or "") for text in texts for role in ("", "assistant", "us\ner<|")]
        assert r.loss == "".join(t or "" for t in texts) and r.n_turns == 24
    assert got.count() == 2
    assert chat.render(turns.where("false")).count() == 0


def test_rates_meet_the_targets(spark):
    words = {"a": "red blue green ", "b": "one two three ", "c": "cat dog cow "}
    rows = [(i, words[d] * (i % 7), d if i % 2 else None) for i in range(300) for d in ["aaab"[i % 4]]] + [(1000, None, "a"), (1001, words["a"] + words["b"], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), {"a": 1.0, "b": 1.0, "c": 1.0}).collect()
    use = sum(np.array(r.p) * r.tokens * r.rate for r in mixed)
    assert len(mixed) == 302 and min(r.rate for r in mixed) >= 0
    assert use[0] == pytest.approx(use[1], rel=0.02)
    uses = spark.range(4000).select(mixing.copies(F.lit(1.25), F.col("id")).alias("n")).agg(F.avg("n"), F.min("n"), F.max("n")).first()
    assert uses[0] == pytest.approx(1.25, abs=0.03) and uses[1:] == (1, 2)
    assert mixing.mix(docs.where("false"), docs.select("doc_id", F.col("lang").alias("domain")), {"a": 1.0}).count() == 0


def test_every_document_is_used_when_domains_overlap(spark):
    rng = np.random.default_rng(3)
    p = rng.dirichlet([0.3, 0.1, 0.1], 2000)
    members = spark.createDataFrame([(i, 100, x.tolist()) for i, x in enumerate(p)], "doc_id long, tokens long, p array<double>")
    rated = mixing.fit_rates(members, {"a": 0.4, "b": 0.3, "c": 0.3}).withColumn("uses", mixing.copies(F.col("rate"), F.col("doc_id"))).collect()
    assert min(r.rate for r in rated) >= 1 and min(r.uses for r in rated) >= 1
    use = sum(np.array(r.p) * r.tokens * r.rate for r in rated)
    assert use / use.sum() == pytest.approx([0.4, 0.3, 0.3], abs=0.002)


def test_pipeline_keeps_one_clean_copy(spark, tables_small):
    import corpus_pipeline as pipeline

    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    for name, stage in pipeline.STAGES[:4]:
        kept = stage(spark, docs.withColumn("score", F.lit("mine")), tables_small)
        assert kept.columns == [*docs.columns, "score"], name
        assert kept.where("score = 'mine'").count() == kept.count() > 0.5 * docs.count()
        if name == "mixing":
            assert docs.join(kept, "doc_id", "left_anti").count() == 0
    assert pipeline.run(spark, tables_small).columns == ["doc_id", "ids"]
