"""Phrases whose words belong together, from stripes of what follows each word.

A stripe is a word with counters of the one or two words after it. Tasks count
their own texts, and stripes of a word are added up element by element after a
shuffle. One stripe gives the word's own frequency, that of each pair it begins and
that of each triple; longer phrases that make shorter ones superfluous come from the
same counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.llm.common import map_arrow, stored, text_slices

#: A byte that no UTF-8 text contains, for the end of a piece.
END = b"\xff"
#: Each byte of a text as it is counted: A-Z in lower case, and ``END`` where a piece ends.
COUNTED = bytes(255 if chr(c) in ".,;:!?\n\v\f\r" else c for c in range(256)).lower()
#: Words counted at once, so that three of their numbers fit into 63 bits.
CHUNK, WORD_BITS = 1 << 20, 21
#: Text of all tasks whose stripes are added up in one task, in characters.
PARTITION_CHARS = 1 << 24
#: Documents that show which words are common; their stripes are cut into parts. At most 1 / COMMON words are.
SAMPLE, COMMON = 2_000, 1e-3


def split_pieces(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, with ``END`` after each piece."""
    return b"".join(t.translate(COUNTED) + END for t in texts).replace(END, b" " + END + b" ").split()


def common_words(docs: DataFrame, partitions: int) -> dict[bytes, int]:
    """Parts for the stripe of each common word, so that none is larger than a fraction of a task's share."""
    words = docs.limit(SAMPLE).select(F.explode(F.split(F.lower("text"), r"[\s.,;:!?]+")).alias("word")).groupBy("word").count()
    total = words.agg(F.sum("count")).first()[0] or 0
    return {r["word"].encode(): int(1 + 4 * partitions * r["count"] / total) for r in words.where(F.col("count") > COMMON * total).collect()}


def stripes(docs: DataFrame, parts: dict[bytes, int]) -> DataFrame:
    """What follows each word in the texts of one task: ``lang``, ``word``, ``part``, and lists ``second``, ``third`` and ``n``.

    ``second`` and ``third`` hold one word per counter, with a space between them;
    an empty one stands for the end of a piece.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                by_lang = defaultdict(list)
                for lang, text in zip(rows.column("lang").to_pylist(), texts):
                    by_lang[lang].append(text)
                for lang, own in by_lang.items():
                    words = split_pieces(own)
                    for start in range(0, len(words), CHUNK):
                        yield count_chunk(lang, words[start : start + CHUNK + 2], min(CHUNK, len(words) - start))

    def count_chunk(lang: str, words: list[bytes], n: int) -> pa.RecordBatch:
        """Stripes of the first ``n`` words."""
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        number[END]  # is 0
        ids = np.zeros(len(words) + 2, np.int64)
        ids[: len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        first, second = ids[:-2], ids[1:-1]
        third = np.where(second > 0, ids[2:], 0)
        runs, times = np.unique((first << 2 * WORD_BITS | second << WORD_BITS | third)[:n], return_counts=True)
        begins = np.searchsorted(runs, 1 << 2 * WORD_BITS)  # not at an end
        runs, times = runs[begins:], times[begins:]
        first, second, third = (runs >> shift & (1 << WORD_BITS) - 1 for shift in (2 * WORD_BITS, WORD_BITS, 0))
        cut = np.fromiter((parts.get(w, 1) for w in number), np.int64, len(number))[first]
        part = np.zeros(len(runs), np.int64)
        common = np.flatnonzero(cut > 1)
        names = list(number)
        part[common] = [crc32(names[i]) for i in second[common]] % cut[common]
        order = np.argsort(first << 32 | part, kind="stable")
        first, second, third, part, times = first[order], second[order], third[order], part[order], times[order]
        at = np.flatnonzero(np.diff(first << 32 | part, prepend=-1))
        offsets = pa.array(np.append(at, len(first)).astype(np.int32))
        names[0] = b""
        named = pa.array(names, pa.binary())

        def joined(ids: np.ndarray) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(offsets, named.take(pa.array(ids))), b" ")

        counters = pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))
        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(at)), named.take(pa.array(first[at])), pa.array(part[at].astype(np.int32)), joined(second), joined(third), counters]
        return pa.RecordBatch.from_arrays(columns, ["lang", "word", "part", "second", "third", "n"])

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return map_arrow(rows, work, "lang string, word binary, part int, second binary, third binary, n array<int>")


def add_up(merged: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` from all stripes in each partition.

    Pairs and triples appear once, if they occur ``least`` times; the counts of a
    single word are those of one part of its stripe.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are replaced by numbers at once, which take far less memory.
        coded: list[list[pa.Array]] = [[], [], [], []]
        times = []
        for batch in batches:
            second, third = (pc.split_pattern(batch.column(c), b" ") for c in ("second", "third"))
            row = pa.array(np.repeat(np.arange(batch.num_rows), pc.list_value_length(second)))
            columns = [*(batch.column(c).dictionary_encode().take(row) for c in ("lang", "word")), second.flatten().dictionary_encode(), third.flatten().dictionary_encode()]
            for chunks, column in zip(coded, columns):
                chunks.append(column)
            times.append(batch.column("n").flatten().to_numpy().astype(np.int64))
        if not times:
            return
        names, numbers = [], []
        while coded:
            whole = pa.chunked_array(coded.pop(0)).unify_dictionaries()
            names.append(whole.chunk(0).dictionary)
            numbers.append(np.concatenate([c.indices.to_numpy() for c in whole.chunks]))
        n = np.concatenate(times)
        # Each distinct prefix gets a number, which begins the next longer one.
        prefix, levels = numbers[0].astype(np.int64), []
        for words in (1, 2, 3):
            distinct, prefix = np.unique(prefix * len(names[words]) + numbers[words], return_inverse=True)
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, prefix, n)
            levels.append((distinct, total))
            ended = pc.equal(pc.binary_length(names[words]), 0).to_numpy(zero_copy_only=False)
            at = np.flatnonzero((total >= (least if words > 1 else 1)) & ~ended[distinct % len(names[words])])
            for start in range(0, len(at), 1 << 16):
                rows, parts = at[start : start + (1 << 16)], []
                count_of = total[rows]
                for level in reversed(range(words)):
                    rows, word = np.divmod(levels[level][0][rows], len(names[level + 1]))
                    parts.insert(0, names[level + 1].take(pa.array(word)))
                phrase = pc.binary_join_element_wise(*parts, b" ")
                columns = [names[0].take(pa.array(rows)), phrase, pa.repeat(pa.scalar(words, pa.int32()), len(rows)), pa.array(count_of)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    return map_arrow(merged, work, "lang string, phrase binary, words int, n long").withColumn("phrase", F.col("phrase").cast("string"))


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """How often each word, and each pair and triple with at least ``least`` uses, occurs in each ``lang``."""
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 + chars // PARTITION_CHARS
    merged = stripes(docs, common_words(docs, partitions)).repartition(partitions, "lang", "word", "part")
    return stored(add_up(merged, least), "phrases").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def mine(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how closely their words belong together.

    ``docs`` needs ``lang`` (NULL becomes ``und``) and ``text``. Texts are cut into
    pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs,
    with A-Z in lower case. A phrase needs ``least`` uses. Its ``score`` is
    1,000,000 * ``a`` * ``a`` / (``l`` * ``r``), rounded down, where ``a`` counts the
    phrase and ``l`` and ``r`` the two sides of the cut that gives the lowest score,
    the first of equal ones. A pair of which at least ``absorbed`` percent stand in one and the same triple is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``; equal scores are ranked by ``a``, then by the phrase.
    NULL, empty and blank texts have no words, repeated rows count repeatedly, and an
    empty table gives no rows.
    """
    counts = stored(count_phrases(docs, least), "phrases")
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where(F.col("n") >= least).select("lang", "phrase", "words", F.col("n").alias("a"))

    split = known.where("words > 1").withColumn("w", F.split("phrase", " "))
    inner = split.where("words = 3").select("lang", "a", F.explode(F.array(F.slice("w", 1, 2), F.slice("w", 2, 2))).alias("w"))
    longer = inner.groupBy("lang", F.array_join("w", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = split.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"), F.array_join(F.slice("w", F.col("k") + 1, 3), " ").alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Products of counts may pass 64 bits.
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = cuts.select("lang", "phrase", "a", "k", "l", "r", F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r).alias("score"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
