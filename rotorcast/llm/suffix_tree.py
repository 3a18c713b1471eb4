"""Text probabilities from a probabilistic suffix tree.

The tree holds contexts of one to ``DEPTH`` bytes. A context is kept if it occurs
more than once and the bytes after it are distributed otherwise than after the
next shorter one. Each byte of a text is predicted from its longest kept context,
with probabilities smoothed towards those of the shorter ones.

The tree grows with the text it learns from. Contexts with the same last bytes are
counted in one task, which grows that part of the tree. The most frequent contexts
are held in memory; the others stay in a table, and bytes that may need them go to
the task that has their part.

Texts are read as words (runs without ASCII white space, A-Z in lower case) with
one space between them and one end mark, so their white space does not matter.
A unigram model over the same words serves for comparison.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress, repeat
from math import log10
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.common import map_arrow, stored, text_slices

#: Bytes of the longest context.
DEPTH = 6
#: Uses a context needs, however much text there is.
MIN_USES = 2
#: Evidence a context needs against the next shorter one, in nats, and the weight of that one's probabilities, in uses.
DIVERGENCE, PRIOR = 10.0, 8.0
#: Contexts of at most SHORT bytes are few, and all are kept and held in memory.
SHORT = 2
#: Longer contexts held in memory, at most.
HELD = 150_000
#: Text that one part of the tree is grown from, in bytes, and counts gathered in a task before they are sent.
PART_BYTES, GATHERED = 1 << 23, 1 << 20
#: Words looked up in memory, at most; the others by a join.
WORDS = 150_000
#: Text counted at once, in characters (or one text).
COUNTED_CHARS = 1 << 21
#: The end of a text, as a byte and as a token.
END = b"\n"
#: Texts whose looked-up scores are sent together, as a power of two.
BLOCK_BITS = 10
#: Bytes scored at once, and words whose bytes are held as numbers (or one text).
CHUNK, GROUP_WORDS = 1 << 19, 1 << 18


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def in_groups(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Successive texts with at most ``GROUP_WORDS`` words together, or one of them."""
    group = np.cumsum([len(t) for t in texts]) // GROUP_WORDS
    begins = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    return (texts[a:b] for a, b in zip(begins, [*begins[1:], len(texts)]))


def stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each after ``DEPTH`` end marks, and where each text begins."""
    parts = [END * DEPTH + b" ".join(words) + END for words in texts]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return np.frombuffer(b"".join(parts), np.uint8), starts + DEPTH


def own_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for bytes of texts, False for the end marks before them."""
    own = np.ones(len(data), bool)
    own[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return own


def low(values: np.ndarray, n_bytes: int) -> np.ndarray:
    """The last ``n_bytes`` bytes of each value."""
    return values & (1 << 8 * n_bytes) - 1


def total(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of ``n`` of each."""
    order = np.argsort(codes)
    codes = codes[order]
    begins = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[begins], np.add.reduceat(n[order], begins) if len(begins) else n[:0]


def part_of(contexts: np.ndarray, parts: int) -> np.ndarray:
    """The part of the tree that holds a context; those that end alike share one."""
    return low(contexts, SHORT + 1) * 0x9E3779B1 % (1 << 32) % parts


def by_part(parts: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct ``parts``, and for each column the bytes of the values of each of them."""
    order = np.argsort(parts, kind="stable")
    distinct, begins = np.unique(parts[order], return_index=True)
    return distinct, [pa.array([v.tobytes() for v in np.split(c[order], begins[1:])][: len(distinct)], pa.binary()) for c in columns]


def gathered(column: pa.Array) -> np.ndarray:
    """All values of a column of ``by_part``."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), np.int64)


def count(docs: DataFrame, parts: int) -> DataFrame:
    """How often words, and runs of a context and the next byte, occur.

    Rows have a ``word`` and its ``times``, or the ``runs`` of a ``part`` of the tree
    and their ``n``, or a ``short`` run and its ``times`` in one of the parts. Runs
    hold ``DEPTH`` + 1 bytes, short ones ``SHORT`` + 1. Tasks add up what they read
    before the shuffle. There is one row for each word and for each part.
    """
    schema = "word binary, short long, times long, part int, runs binary, n binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(size, t)) for name, t in zip(names, types)], names)

    def runs_of(part: np.ndarray, runs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        distinct, lists = by_part(part, runs, n)
        return rows(part=pa.array(distinct.astype(np.int32)), runs=lists[0], n=lists[1])

    def send(words: Counter, runs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield rows(word=pa.array(list(words), pa.binary()), times=pa.array(words.values(), pa.int64()))
        yield runs_of(part_of(runs >> 8, parts), runs, n)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs, n = Counter(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, chars=COUNTED_CHARS):
                split = [words_of(t) for t in texts]
                words[END] += len(split)
                for part in split:
                    words.update(part)
                found = [(runs, n)]
                for group in in_groups(split):
                    data, starts = stream(group)
                    codes = np.zeros(len(data), np.int64)
                    for back in range(DEPTH + 1):
                        codes[back:] |= data[: len(data) - back].astype(np.int64) << (8 * back)
                    found.append(np.unique(codes[own_bytes(data, starts)], return_counts=True))
                runs, n = total(*map(np.concatenate, zip(*found)))
                if len(runs) + len(words) > GATHERED:
                    yield from send(words, runs, n)
                    words, runs, n = Counter(), runs[:0], n[:0]
        if words:
            yield from send(words, runs, n)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = [], defaultdict(list)
        for batch in batches:
            words.append(pa.table([batch.column("word"), batch.column("times")], ["word", "times"]).filter(batch.column("word").is_valid()))
            own = batch.filter(batch.column("part").is_valid())
            for part, *lists in zip(*(own.column(c).to_pylist() for c in ("part", "runs", "n"))):
                runs[part].append([np.frombuffer(x, np.int64) for x in lists])
        if words:
            whole = pa.concat_tables(words).group_by("word", use_threads=False).aggregate([("times", "sum")]).combine_chunks()
            for part in whole.to_batches():
                yield rows(word=part.column("word"), times=part.column("times_sum"))
        for part in sorted(runs):
            codes, n = total(*map(np.concatenate, zip(*runs.pop(part))))
            yield runs_of(np.full(len(codes), part), codes, n)
            short, times = total(low(codes, SHORT + 1), n)
            yield rows(short=pa.array(short), times=pa.array(times))

    place = F.coalesce("part", F.pmod(F.hash("word"), F.lit(parts)))
    return map_arrow(map_arrow(docs.select("text"), work, schema).repartition(parts, place), add_up, schema)


@dataclass
class Level:
    """Contexts of one length. ``codes`` are a context and a next byte each, with their uses and probabilities."""

    length: int
    codes: np.ndarray
    times: np.ndarray
    p: np.ndarray
    begins: np.ndarray = field(init=False)
    uses: np.ndarray = field(init=False)
    before: np.ndarray | None = None  # probabilities after the next shorter context
    kept: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.begins = np.flatnonzero(np.diff(self.codes >> 8, prepend=-1))
        self.uses = np.add.reduceat(self.times, self.begins) if len(self.begins) else self.times[:0]

    @property
    def contexts(self) -> np.ndarray:
        return self.codes[self.begins] >> 8

    def longer(self, runs: np.ndarray, n: np.ndarray) -> Level:
        """The contexts with one more byte, with probabilities smoothed towards those of this level."""
        codes, times = total(low(runs, self.length + 2), n)
        level = Level(self.length + 1, codes, times, np.zeros(0))
        # Whatever follows a context also follows the shorter one.
        level.before = self.p[np.searchsorted(self.codes, low(codes, self.length + 1))]
        uses = np.repeat(level.uses, np.diff(np.append(level.begins, len(codes))))
        level.p = (times + PRIOR * level.before) / (uses + PRIOR)
        gains = times * np.log(times / uses / level.before)
        level.kept = (level.uses >= MIN_USES) & (np.add.reduceat(gains, level.begins) >= DIVERGENCE if len(gains) else True)
        return level


def shortest(runs: np.ndarray, n: np.ndarray) -> list[Level]:
    """The levels of up to ``SHORT`` bytes."""
    codes, times = total(low(runs, 1), n)
    levels = [Level(0, codes, times, (times + 1) / (times.sum() + 257))]
    for _ in range(SHORT):
        levels.append(levels[-1].longer(runs, n))
    return levels


GROWN = "part int, length int, context long, total long, above long, next array<int>, n array<long>, steps array<double>"


def grow(counts: DataFrame, above: Level, parts: int) -> DataFrame:
    """The kept contexts of more than ``SHORT`` bytes: those that pass the test, and all that they end with.

    ``steps`` has the change of log10 probability against the next shorter
    context: first for bytes never met after this one, then for each of ``next``.
    ``above`` is the ``total`` of the next shorter context.
    """
    shared = counts.sparkSession.sparkContext.broadcast(above)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from kept_contexts(*(gathered(batch.column(c).slice(row, 1)) for c in ("runs", "n")))

    def kept_contexts(runs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        levels = [shared.value]
        for _ in range(SHORT, DEPTH):
            levels.append(levels[-1].longer(runs, n))
        for level, ends in zip(levels[:0:-1], levels[-2:0:-1]):
            ends.kept[np.searchsorted(ends.contexts, np.unique(low(level.contexts[level.kept], ends.length)))] = True
        for ends, level in zip(levels, levels[1:]):
            sizes = np.diff(np.append(level.begins, len(level.codes)))
            own = np.repeat(level.kept, sizes)
            contexts, uses, sizes = level.contexts[level.kept], level.uses[level.kept], sizes[level.kept]
            longer = np.cumsum(sizes) - sizes
            steps = np.insert(np.log10(level.p[own] / level.before[own]), longer, np.log10(PRIOR / (uses + PRIOR)))
            lists = [
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes + extra)).astype(np.int32)), pa.array(values))
                for values, extra in (((level.codes[own] & 255).astype(np.int32), 0), (level.times[own], 0), (steps, 1))
            ]
            over = ends.uses[np.searchsorted(ends.contexts, low(contexts, ends.length))]
            columns = [part_of(contexts, parts).astype(np.int32), np.full(len(contexts), level.length, np.int32), contexts, uses, over]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], [c.split()[0] for c in GROWN.split(", ")])

    return map_arrow(counts.where("part IS NOT NULL").select("runs", "n"), work, GROWN)


@dataclass
class Tree:
    """The most frequent contexts as nodes; node 0 is the empty context.

    ``symbol`` numbers the bytes met in training from 1. ``longer[node, s]`` is
    the context with ``s`` before it, 0 if it was not kept, or -1 if it has to be
    looked up; ``logp[node, s]`` the log10 probability of ``s`` after it.
    """

    symbol: np.ndarray
    longer: np.ndarray
    logp: np.ndarray

    @classmethod
    def build(cls, contexts: list[tuple[int, int, int, list[int], list[int]]], beyond: list[tuple[int, int, list[int]]]) -> Tree:
        """From (length, context, total, next bytes, their counts) of contexts and all that they end with.

        ``beyond`` has the length and bytes of contexts among them, and the bytes
        that make each of them a longer one that was kept but is not among them.
        """
        contexts = sorted(contexts, key=lambda c: (c[0], c[1]))
        known = sorted({b for c in contexts[:1] for b in c[3]})
        symbol = np.zeros(256, np.int32)
        symbol[known] = np.arange(1, len(known) + 1)
        total = contexts[0][2] if contexts else 0
        p = np.full((len(contexts) or 1, len(known) + 1), 1 / (total + 257), np.float32)
        longer = np.zeros(p.shape, np.int32)
        own = np.array([c[:2] for c in contexts], np.int64).reshape(-1, 2)
        places = own[:, 0] << 48 | own[:, 1]

        def shorter(length: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Node of the next shorter context, and the symbol that it lacks."""
            up = np.searchsorted(places, length - 1 << 48 | context & (1 << 8 * (length - 1)) - 1)
            return up, symbol[context >> 8 * (length - 1)]

        parent, first = shorter(*own[1:].T)
        longer[parent, first] = np.arange(1, len(parent) + 1)
        for length, context, before in beyond:
            longer[np.searchsorted(places, length << 48 | context), symbol[before]] = -1
        for i, (length, _, n, after, counts) in enumerate(contexts):
            s, c = symbol[after], np.array(counts, float)
            if not length:
                p[0, s] = (c + 1) / (total + 257)
                continue
            p[i] = PRIOR * p[parent[i - 1]] / (n + PRIOR)
            p[i, s] += c / (n + PRIOR)
        return cls(symbol, longer, np.log10(p, out=p))

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """Log10 probability of each text, its end included, by the contexts in memory."""
        return self.walk(texts)[0]

    def walk(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``score``, and what has to be looked up to complete it.

        That is one entry for each byte that may have a longer context: the text's
        number, and the byte with the ``DEPTH`` before it.
        """
        if not texts:
            return np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)
        data, starts = stream(texts)
        symbols, width, own = self.symbol[data], self.longer.shape[1], own_bytes(data, starts)
        longer, logp, out = self.longer.ravel(), self.logp.ravel(), np.zeros(len(data))
        places, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin in range(DEPTH, len(data), CHUNK):
            end = min(begin + CHUNK, len(data))
            node, going = np.zeros(end - begin, np.int64), own[begin:end].copy()
            for back in range(1, DEPTH + 1):
                step = longer[node * width + symbols[begin - back : end - back]]
                at = np.flatnonzero(going & (step < 0)) + begin
                places.append(at)
                runs.append(sum(data[at - b].astype(np.int64) << 8 * b for b in range(DEPTH + 1)))
                going &= step > 0
                node = np.where(going, step, node)
            out[begin:end] = logp[node * width + symbols[begin:end]]
        out *= own
        text = np.searchsorted(starts, np.concatenate(places), "right") - 1
        return np.add.reduceat(out, starts), text, np.concatenate(runs)


@dataclass
class Model:
    tree: Tree
    rest: DataFrame  # the kept contexts that the tree lacks, as ``grow`` gives them
    parts: int
    words: DataFrame  # word, n
    common: dict[bytes, int]  # the most frequent words with their counts
    tokens: int
    distinct: int


def least_uses(counted: DataFrame, column: str, most: int) -> int:
    """A number of uses that at most ``most`` rows reach, and nearly as many if there are more."""
    sizes = counted.groupBy(F.floor(F.log2(column) * 16).alias("size")).agg(F.count("*").alias("rows"), F.min(column).alias("least")).orderBy(F.desc("size")).collect()
    return min((r["least"] for r, rows in zip(sizes, np.cumsum([r["rows"] for r in sizes])) if rows <= most), default=1 << 62)


def fit(docs: DataFrame, learn: Column, held: int = HELD) -> Model:
    """Count the documents for which ``learn`` holds and grow the tree.

    The counts cover all of their text and are written to the shared folder, and so
    are the kept contexts. Only ``WORDS`` frequent words, contexts of up to ``SHORT`` bytes and
    at most ``held`` longer ones (with marks where others exist) reach the driver.
    """
    docs = docs.where(F.coalesce(learn, F.lit(False)))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    counts = stored(count(docs, parts), "suffix-tree", "zstd")
    words = counts.where("word IS NOT NULL").select("word", F.col("times").alias("n"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r["word"]): r["n"] for r in words.where(F.col("n") >= least_uses(words, "n", WORDS)).collect()}

    short = counts.where("short IS NOT NULL").groupBy("short").agg(F.sum("times").alias("n")).toPandas()
    levels = shortest(short["short"].to_numpy(np.int64), short["n"].to_numpy(np.int64))
    kept = stored(grow(counts, levels[-1], parts), "suffix-tree")

    # Contexts are held down to a number of uses, so all that a held one ends with is held too.
    least = least_uses(kept, "total", held)
    rows = [
        (level.length, int(context), int(uses), (codes & 255).tolist(), times.tolist())
        for level in levels
        for context, uses, codes, times in zip(level.contexts, level.uses, np.split(level.codes, level.begins[1:]), np.split(level.times, level.begins[1:]))
    ]
    rows += kept.where(F.col("total") >= least).select("length", "context", "total", "next", "n").toPandas().itertuples(index=False, name=None)
    rest = kept.where(F.col("total") < least)
    first = F.expr("cast(shiftrightunsigned(context, 8 * (length - 1)) as int)")
    ends = F.expr("context & (shiftleft(1L, 8 * (length - 1)) - 1)")
    beyond = rest.where((F.col("above") >= least) | (F.col("length") == SHORT + 1)).groupBy((F.col("length") - 1).alias("length"), ends.alias("context")).agg(F.collect_list(first).alias("before"))
    tree = Tree.build(rows, list(beyond.toPandas().itertuples(index=False, name=None)))
    return Model(tree, rest, parts, words, common, tokens, distinct)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of every whole text under the tree and under the unigram model.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those met in
    training), ``train_tokens``, ``base_score`` (unigrams, one added to every
    count and one unknown word reserved) and ``score`` (the tree). NULL counts as
    the empty text, which is its end alone. Rows with the same ``doc_id`` stay
    separate.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.tree, model.common))
    size, parts = model.tokens + model.distinct + 1, model.parts
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "word", "texts", "part", "owners", "runs"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary()]

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, t)) for name, t in zip(names, types)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, for each rare word with its ``texts``, and for each part of the tree that is needed."""
        tree, common = shared.value
        logs = {w: log10((n + 1) / size) for w, n in common.items()}
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part, texts in text_slices(batch):
                split = [words_of(t) for t in texts]
                known, base, rare = [], [], {}
                for i, words in enumerate(split, row):
                    tokens = [*words, END]
                    # No word has probability 1, so 0 marks those to look up.
                    found = list(map(logs.get, tokens, repeat(0.0)))
                    unmet = found.count(0.0)
                    known.append(len(found) - unmet)
                    base.append(float(sum(found)))
                    if unmet:
                        for w in compress(tokens, map(not_, found)):
                            rare.setdefault(w, []).append(i)
                walked, begin = [tree.walk([])], row
                for group in in_groups(split):
                    scores, owners, runs = tree.walk(group)
                    walked.append((scores, owners + begin, runs))
                    begin += len(group)
                scores, owners, runs = map(np.concatenate, zip(*walked))
                yield rows(
                    row=pa.array(np.arange(row, row + len(split))),
                    doc_id=part.column("doc_id"),
                    n_tokens=pa.array([len(w) + 1 for w in split], pa.int64()),
                    n_known=pa.array(known, pa.int64()),
                    base_score=pa.array(base),
                    score=pa.array(scores),
                )
                yield rows(word=pa.array(list(rare), pa.binary()), texts=pa.array(rare.values(), pa.list_(pa.int64())))
                needed, (owners, runs) = by_part(part_of(runs >> 8, parts), owners, runs)
                yield rows(part=pa.array(needed.astype(np.int32)), owners=owners, runs=runs)
                row += len(split)

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, word binary, texts array<long>, part int, owners binary, runs binary"
    read = stored(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), work, schema), "suffix-tree", "zstd")
    rare = read.where("word IS NOT NULL").select("word", "texts").join(model.words, "word", "left")
    met = rare.select(F.explode("texts").alias("row"), F.col("n").isNotNull().cast("long").alias("n_known"), F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(size))).alias("base_score"))
    whole = read.where("row IS NOT NULL").select(names[:6]).unionByName(met, allowMissingColumns=True)
    whole = whole.unionByName(look_up(read.where("part IS NOT NULL").select("part", "owners", "runs"), model), allowMissingColumns=True)
    return whole.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("row")


def look_up(needed: DataFrame, model: Model) -> DataFrame:
    """``row`` and ``score``: what the contexts outside the memory add to the texts (``owners``) that hold ``runs``.

    A text may need many parts of the tree. What they add to it is sent in lists, one
    for each part and block of texts, and summed where the block's lists meet.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, steps, unmet, texts, runs = ([] for _ in range(5))
        for batch in batches:
            tree = batch.filter(batch.column("context").is_valid())
            place = tree.column("length").to_numpy().astype(np.int64) << 56 | tree.column("context").to_numpy().astype(np.int64) << 8
            after, change = tree.column("next"), tree.column("steps")
            sizes = np.diff(after.offsets.to_numpy())
            values, begins = change.flatten().to_numpy(), np.cumsum(sizes + 1) - sizes - 1
            codes.append(np.repeat(place, sizes) | after.flatten().to_numpy())
            steps.append(np.delete(values, begins))
            unmet.append(np.stack([place, values[begins].view(np.int64)]))
            texts.append(gathered(batch.column("owners")))
            runs.append(gathered(batch.column("runs")))
        if not runs:
            return
        codes, steps, (places, others) = np.concatenate(codes), np.concatenate(steps), np.concatenate(unmet, axis=1)
        order, by_place = np.argsort(codes), np.argsort(places)
        codes, steps, places, others = codes[order], steps[order], places[by_place], others[by_place].view(np.float64)
        while runs:
            rows, asked = texts.pop(), runs.pop()
            for start in range(0, len(asked), CHUNK):
                yield add_steps(rows[start : start + CHUNK], asked[start : start + CHUNK], codes, steps, places, others)

    def add_steps(texts: np.ndarray, runs: np.ndarray, codes: np.ndarray, steps: np.ndarray, places: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
        added = np.zeros(len(runs))
        for length in range(SHORT + 1, DEPTH + 1) if len(places) else ():
            code = length << 56 | low(runs, length + 1)
            at = np.minimum(np.searchsorted(places, code & ~255), len(places) - 1)
            met = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            added += np.where(codes[met] == code, steps[met], np.where(places[at] == code & ~255, others[at], 0))
        rows, added = total(texts, added)
        blocks, lists = by_part(rows >> BLOCK_BITS, rows, added)
        return pa.RecordBatch.from_arrays([pa.array(blocks), *lists], ["block", "rows", "added"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(gathered(batch.column("rows")), gathered(batch.column("added")).view(np.float64)) for batch in batches]
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, total(*map(np.concatenate, zip(*found))))], ["row", "score"])

    both = needed.unionByName(model.rest.select("part", "length", "context", "next", "steps"), allowMissingColumns=True)
    added = map_arrow(both.repartition(model.parts, "part"), work, "block long, rows binary, added binary")
    return map_arrow(added.repartition(model.parts, "block"), add_up, "row long, score double")
