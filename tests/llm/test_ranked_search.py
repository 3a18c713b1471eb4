"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from rotorcast.llm import jobs, ranked_search

TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERMS, text or "")]


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(doc, terms_of(text)) for doc, text in docs]
    n_docs, total = sum(1 for _, t in counted if t), sum(len(t) for _, t in counted)
    held: dict[str, int] = {}
    for _, terms in counted:
        for t in set(terms):
            held[t] = held.get(t, 0) + 1
    times = [(doc, len(terms), {t: terms.count(t) for t in set(terms)}) for doc, terms in counted]
    out = []
    for item, text in items:
        scores = []
        for doc, n, tf in times:
            m = 100 - 75 + (75 * n * n_docs) // max(total, 1)
            score = 0
            for t in terms_of(text):
                if t in tf:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * tf[t]) // (1000 * tf[t] + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("first", [0, 50])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, first):
    rng = random.Random(first)
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 60)
    monkeypatch.setattr(ranked_search, "DOCUMENT_LEAF", 4)
    monkeypatch.setattr(ranked_search, "ITEM_LEAF", 2)
    monkeypatch.setattr(ranked_search, "CELLS", 900)
    monkeypatch.setattr(ranked_search, "FIRST", first)
    words = ["a", "B", "cé", "É", "ß7"] + [f"w{i}" for i in range(40)]

    def text(most: int) -> str:
        return "".join(rng.choice(words[: rng.choice([5, 45])]) + rng.choice([" ", "-", "_", "\n"]) for _ in range(rng.randint(0, most)))

    docs = [(i, text(30)) for i in range(300, 0, -1)] + [(900 + i, "w1 w2 w3") for i in range(60)]
    docs += [(7, "w1 w1"), (None, "w5 w6 w7"), (2000, None), (2001, " "), (2002, "w3 " * 50_000)]
    items = [(i, text(12)) for i in range(25)] + [(3, "w1 W1 w1"), (80, None), (81, "..."), (82, "nowhere"), (83, "w2 w2 w3")]
    got = ranked_search.rank(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS item_id"), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, items, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank(docs, items.where("false")).count() == 0
    assert ranked_search.rank(docs.where("false"), items).count() == 0


def test_stored_documents(spark, tables_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables_small}/benchmark.parquet").collect()]
    got = jobs.documents_by_item(spark, tables_small).collect()
    assert sorted(map(tuple, got), key=repr) == plain(docs, items, 10)
