"""Encoding, counting, digests, fingerprints and scores of texts against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rotorcast.llm import bpe, fingerprints, language, quality, simhash, suffix_tree, token_counts

# Made up for the tests: fragments that meet in awkward ways, control strings included.
PIECES = ["a", "the ", "ing", "'ll", "'r", "e", " ", "\n", "é", "é", "<|endoftext|>", "<|", "9", "!!", " \x1c", "Σ", "x" * 90, "\xa0", "中", "end. ", "B, "]


def mixed(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, most)))


def file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULL, empty, blank, repeated and long texts, with columns named like results."""
    texts = [None, "", "  \n", "one two three four", "one two three four", "ONE two  three\tfour", "word " * 30_000, "12 34!"]
    rows = [(i if i != 4 else 3, t, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double")


def test_joined_parts_equal_the_uncut_text():
    tokenizer, rng = bpe.load(file("word_bpe_49k.json")), random.Random(1)
    runs = bpe.Runs(tokenizer)
    for _ in range(150):
        text, size = mixed(rng, 100), rng.choice([1, 3, 17, 60, 300])
        want = tokenizer.encode(text, add_special_tokens=False).ids
        parts = [(text[i : i + size], *bpe.encode_part(tokenizer, text[i : i + size])) for i in range(0, len(text), size)]
        assert runs.encode([text])[0].tolist() == want
        assert not parts or bpe.join_all(tokenizer, parts).tolist() == want


def test_documents_encode_and_decode_like_the_tokenizer(spark, odd_docs):
    path = file("word_bpe_49k.json")
    tokenizer = bpe.load(path)
    got = bpe.decode(bpe.encode(odd_docs, path, part_chars=1000), path).collect()
    texts = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == texts
    assert all(r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in got)


def test_edited_trees_count_like_the_edited_text():
    count, rng = token_counts.counter(file("byte_bpe_50k.tiktoken")), random.Random(2)
    for _ in range(300):
        text = mixed(rng, 500)
        tree = token_counts.Tree.build(text, count)
        for _ in range(4):
            start, length, new = rng.randint(0, len(text) + 2), rng.choice([0, 1, 5, 400]), mixed(rng, 9)
            want = text[:start] + new + text[start:][length:]
            text, _ = tree.edit(text, start, length, new, count)
            assert text == want
            assert tree.tokens == len(count.encoding.encode_ordinary(text))


def test_small_edits_encode_little(spark, odd_docs):
    ranks = file("byte_bpe_50k.tiktoken")
    edit = F.array(F.struct(F.lit(70_000).alias("start"), F.lit(2).alias("length"), F.lit("new").alias("text")))
    edited = token_counts.apply_edits(token_counts.count_tokens(odd_docs, ranks).withColumn("edits", edit), ranks).collect()
    count = token_counts.counter(ranks)
    assert all(r.n_tokens == len(count.encoding.encode_ordinary(r.text)) for r in edited)
    assert max(r.encoded_chars for r in edited if r.doc_id == 6) < 1000


def test_digests_tell_edits_from_other_texts(spark):
    rng = random.Random(3)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400)) for _ in range(2))
    rows = spark.createDataFrame([(a, a, 0), (a, a[:1800] + b[1800:], 1), (a, b, 2), (None, "", 3)], "x string, y string, n int")
    made = fingerprints.with_digests(rows, {"x": "p", "y": "q"}, ["n"])
    near = {r.n: r.near for r in made.select("n", fingerprints.likeness(F.col("p"), F.col("q")).alias("near")).collect()}
    assert near[0] == near[3] == 1.0
    assert 1 > near[1] > near[2] >= 0


def test_likeness_adds_quartile_steps(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcd ", k=rng.randint(0, 900))) for _ in range(12)]
    pairs = [(fingerprints.digest(x), fingerprints.digest(y)) for x in texts for y in texts]

    def levels(d: str) -> list[int]:
        return [int(c, 16) >> s & 3 for c in d[fingerprints.HEAD :] for s in (2, 0)]

    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    for r in got:
        steps = sum(abs(x - y) for x, y in zip(levels(r.a), levels(r.b)))
        length = abs(int(r.a[:2], 16) - int(r.b[:2], 16))
        assert r.near == pytest.approx(max(0, 1 - (steps + max(length - 1, 0)) / fingerprints.WORST))


def plain_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(12)]
    texts = [b if k == 0 else b.replace("a b", "a c", k) for b in base for k in range(5)]
    rows = [*((r.doc_id, r.text) for r in odd_docs.collect()), *((100 + i, t) for i, t in enumerate(texts))]
    prints = [plain_simhash(t or "") for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min((root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2)) for i in range(len(rows))]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter((d, f"{p:016x}", least[r]) for (d, _), p, r in zip(rows, prints, root))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_what_is_close(spark, bits):
    rng = random.Random(bits)
    values = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({v ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1 for v in values for _ in range(6)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {(r.a, r.b) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()}
    group = {v: v for v in signed}
    for edges in (found, {(x, y) for x in signed for y in signed if ((x ^ y) & (1 << 64) - 1).bit_count() <= bits}):
        now = {v: v for v in signed}
        for _ in signed:
            for x, y in edges:
                now[x] = now[y] = min(now[x], now[y])
        group, before = now, group
    assert group == before


def test_chains_end_in_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101)]
    got = {r.node: r.root for r in simhash.components(spark.createDataFrame(edges, "a long, b long")).collect() if r.node != r.root}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_trees_learn_junk_and_survive_odd_texts(spark, odd_docs):
    rng = random.Random(6)
    good = [" ".join(rng.choices(["the", "road", "was", "long."], k=rng.randint(5, 90))) for _ in range(200)]
    x = np.array([quality.statistics(t) for t in good + [g.upper().replace(" ", "!! ") for g in good]])
    y = np.repeat([1.0, 0.0], 200)
    forest = quality.Forest.train(x[::2], y[::2], trees=10)
    assert ((forest.predict(x[1::2]) > 0.5) == y[1::2]).mean() > 0.97
    scored = quality.score(odd_docs, forest).collect()
    assert len(scored) == 8 and all(0 <= r.score <= 1 for r in scored)
    assert quality.fit(odd_docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True)) is None


def test_network_tells_languages_apart(spark, odd_docs):
    rng = random.Random(7)
    words = {"aa": ["the", "with", "thing"], "bb": ["über", "schön", "nicht"]}
    rows = [(i, " ".join(rng.choices(words[x], k=30)), x) for i in range(150) for x in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit(docs, F.col("doc_id") < 100)
    held = language.predict(docs.where("doc_id >= 100"), network, carry=["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    odd = {(r.doc_id, r.lang_pred) for r in language.predict(odd_docs, network).collect()}
    assert {(0, "und"), (1, "und"), (2, "und"), (7, "und")} <= odd
    assert {r.lang_pred for r in language.predict(odd_docs, None).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(8)
    w, u, v = (rng.normal(size=s) for s in ((256, 6), (4, 2), (2, 2)))
    x, aim = rng.integers(0, 5, (7, 3)), rng.normal(size=(7, 2, 3))
    kept: list = []
    language.run(x, w, u, v, kept)
    grads = language.run_back(kept, u, v, aim, 256)
    for weight, grad in zip((w, u, v), grads):
        for at in ((1, 0), (0, 1)):
            weight[at] += 1e-5
            up = (language.run(x, w, u, v) * aim).sum()
            weight[at] -= 2e-5
            down = (language.run(x, w, u, v) * aim).sum()
            weight[at] += 1e-5
            assert grad[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_word_counts_and_probabilities(spark, odd_docs):
    model = suffix_tree.fit(odd_docs, F.col("doc_id") != 5)
    counts = Counter(w for r in odd_docs.collect() if r.doc_id != 5 for w in [*suffix_tree.words_of(r.text or ""), b"\n"])
    total = sum(counts.values()) + len(counts) + 1
    # Without common words, every word takes the way of rare ones.
    for common in (model.common, {}):
        model.common = common
        got = suffix_tree.score(odd_docs, model).collect()
        assert len(got) == 8
        for r in got:
            text = next(d.text for d in odd_docs.collect() if d.doc_id == r.doc_id)
            words = [*suffix_tree.words_of(text or ""), b"\n"]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
            assert r.score < 0


def test_next_byte_probabilities_sum_to_one_and_use_context(spark):
    docs = spark.createDataFrame([(i, "ab ab ab cd cd") for i in range(50)], "doc_id long, text string")
    tree = suffix_tree.fit(docs, F.lit(True)).tree
    unseen = 256 - (tree.symbol > 0).sum()
    assert np.allclose((10.0 ** tree.logp[:, 1:]).sum(1) + (unseen + 1) * 10.0 ** tree.logp[:, 0], 1, atol=1e-4)
    likely, unlikely = tree.score([[b"ab", b"ab", b"cd"], [b"ba", b"ba", b"dc"]])
    assert likely > unlikely + 5


def test_contexts_count_by_their_uses_however_much_text_there_is(spark):
    many = spark.range(300).select("id", F.repeat(F.lit("plain words "), 3000).alias("text"))
    few = spark.range(300, 340).select("id", F.lit("jqxz").alias("text"))
    docs = many.union(few).withColumnRenamed("id", "doc_id")
    tree = suffix_tree.fit(docs, F.lit(True)).tree
    assert tree.score([[b"jqxz"]])[0] > -8


def test_looked_up_contexts_score_like_those_in_memory(spark, odd_docs):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["the", "then", "road", "broad", "was", "long.", "é"], k=rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want, *others = (
        sorted((r.doc_id, r.n_tokens, r.score) for r in suffix_tree.score(docs.union(odd_docs.select("doc_id", "text")), suffix_tree.fit(docs.where("doc_id < 150"), F.lit(True), held)).collect())
        for held in (10_000, 40, 0)
    )
    for got in others:
        assert [r[:2] for r in got] == [r[:2] for r in want]
        assert [r[2] for r in got] == pytest.approx([r[2] for r in want], rel=1e-4)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert simhash.near_duplicates(docs).count() == 0
    assert suffix_tree.score(docs, suffix_tree.fit(docs, F.lit(True))).count() == 0
    assert language.predict(docs, language.fit(docs, F.lit(True))).count() == 0
    path = file("word_bpe_49k.json")
    assert bpe.decode(bpe.encode(docs, path), path).count() == 0
    assert token_counts.count_tokens(docs, file("byte_bpe_50k.tiktoken")).count() == 0
