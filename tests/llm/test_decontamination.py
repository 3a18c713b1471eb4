"""Passages of test items found by the stored index, against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from rotorcast.llm import decontamination, jobs

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[str]:
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs: list[tuple], items: list[tuple], width: int) -> list[tuple]:
    """(doc_id, words, positions inside an occurrence, ids of the items found) of every document."""
    wanted = []
    for item, text in items:
        w = words_of(text)
        wanted += [(item, w[i : i + width]) for i in range(max(len(w) - width, 0) + 1) if w]
    out = []
    for doc, text in docs:
        w, hit, ids = words_of(text), set(), set()
        for item, window in wanted:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    ids.add(item)
        out.append((doc, len(w), tuple(sorted(hit)), tuple(sorted(str(i) for i in ids if i is not None))))
    return sorted(out, key=repr)


def test_suffixes_are_in_order():
    rng = np.random.default_rng(0)
    for n, top in ((1, 1), (9, 2), (300, 3), (2000, 500)):
        symbols = rng.integers(0, top, n)
        want = sorted(range(n), key=lambda i: symbols[i:].tolist())
        assert decontamination.suffix_order(symbols).tolist() == want


def test_search_equals_a_plain_one(spark, monkeypatch):
    # Few words, so that phrases repeat, overlap and cross what they must not.
    rng = random.Random(4)
    words = ["a", "B", "cé", "ß", "9", "Ä", "dd"]

    def text(most: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_ ", "\x1c"]) for _ in range(rng.randint(0, most)))

    docs = [(i, text(60)) for i in range(80)] + [(3, "a"), (None, "a B a B"), (81, None), (82, ""), (83, text(30_000))]
    docs += [(100 + i, docs[7][1]) for i in range(30)]
    items = [(i, text(9)) for i in range(12)] + [(5, "dd dd"), (None, "9 9 9"), (50, None), (51, "--"), (52, "nowhere")]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("mine")).withColumn("row", F.lit(1))
    index = decontamination.build(frame)
    found = decontamination.search(index, spark.createDataFrame(items, "item_id long, text string"), width=4)
    got = [(r.doc_id, r.n_words, tuple(i for s in r.spans for i in range(s.first, s.last + 1)), tuple(r["items"])) for r in found.collect()]
    assert sorted(got, key=repr) == plain(docs, items, 4)

    left = decontamination.remove(frame, found).collect()
    assert len(left) == len(docs) and left[0].asDict().keys() == {"doc_id", "text", "items", "row"}
    texts = dict(docs)
    gone = {doc: hit for doc, _, hit, _ in plain(list(texts.items()), items, 4)}
    for r in left:
        if r.doc_id != 3:  # the repeated id
            kept = [w for i, w in enumerate(words_of(texts[r.doc_id])) if i not in gone[r.doc_id]]
            assert words_of(r.text) == kept and (gone[r.doc_id] or r.text == texts[r.doc_id])


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    index = decontamination.build(docs)
    assert [(r.n_words, r.spans, r["items"]) for r in decontamination.search(index, items.where("false")).collect()] == [(3, [], [])]
    assert decontamination.search(decontamination.build(docs.where("false")), items).count() == 0


def test_stored_documents(spark, tables_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_small}/documents.parquet").limit(60).collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables_small}/benchmark.parquet").collect()]
    want = {d: (d, n, len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)) for d, n, hit, ids in plain(docs, items, 10)}
    got = {r.doc_id: tuple(r) for r in jobs.contaminated_documents(spark, tables_small).collect()}
    assert {d: got[d] for d in want} == want
    assert sum(r[5] for r in got.values()) > 0
