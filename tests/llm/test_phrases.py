"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from rotorcast.llm import jobs, phrases


def plain(docs: list[tuple], least: int, absorbed: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        known = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in known.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], a)
        scored = []
        for p, a in known.items():
            if len(p) == 2 and 100 * longer[p] >= absorbed * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_those_of_all_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 50)
    monkeypatch.setattr(phrases, "PARTITION_CHARS", 3000)
    rng = random.Random(5)
    words = ["a", "B", "É", "é", "x\x1cy", "\xa0", "c-d", "\x00", "w1", "w2", "w3", "w4"]

    def text(most: int) -> str:
        return "".join(rng.choice(words[: rng.choice([3, 12])]) + rng.choice([" ", "  ", " ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, most)))

    docs = [(rng.choice(["en", "de", None]), text(60)) for _ in range(200)] + [("en", None), ("en", ""), ("fr", " \t"), ("en", "the end " * 20_000)]
    docs += [("de", "New York city")] * 40
    frame = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 AS n", "'mine' AS phrase")
    for least, top in ((3, 1000), (10, 7)):
        assert sorted(map(tuple, phrases.mine(frame, least, 50, top).collect())) == plain(docs, least, 50, top)
    assert phrases.mine(frame.where("false")).count() == 0


def test_stored_documents(spark, tables):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.collocations(spark, tables).collect())) == plain(docs, 10, 50, 2000)


def test_products_beyond_64_bits(spark, monkeypatch):
    big = 5_000_000_000
    counts = [("en", "a b", 2, big), ("en", "a", 1, 3 * big), ("en", "b", 1, big + 7)]
    monkeypatch.setattr(phrases, "count_phrases", lambda docs, least: spark.createDataFrame(counts, "lang string, phrase string, words int, n long"))
    assert phrases.mine(None).collect()[0].score == 1_000_000 * big * big // (3 * big * (big + 7))
