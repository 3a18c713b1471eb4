"""Near-duplicate texts by SimHash, linked with meet-in-the-middle ball hashing.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints at
most ``radius`` bits apart share a value within half the radius of both, so
every distinct fingerprint emits its ball of that half radius, values meet in a
shuffle, and fingerprints that collide are linked after a check of the distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.common import judge_texts, stored

SEED = 42
BITS = 64


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. Fewer
    words than ``words`` make one shingle; a text without words gives 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every text; NULL counts as empty."""

    def judge(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

    return judge_texts(docs.select(F.col("doc_id").cast("long"), "text"), judge, "fp long")


def ball(radius: int) -> list[int]:
    """Masks of all bit flips of at most ``radius`` bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``fp`` at most ``max_bits`` bits apart.

    The links keep connected whatever is within ``max_bits``, without listing
    all pairs: around each shared value, every fingerprint links to the smallest
    one there. For an even ``max_bits`` all members of a ball are that close. For
    an odd one the ball has the larger half as its radius, and each member links
    to all others there that pass the check. A ball is a set of distinct values
    around one centre, so its size is bounded by the radius alone.
    """
    half = (max_bits + 1) // 2
    # One row per distinct fingerprint: a group of copies counts once.
    near = (
        fps.select("fp")
        .distinct()
        .select("fp", F.explode(F.array(*map(F.lit, ball(half)))).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
    )
    met = near.groupBy("centre").agg(F.collect_list("fp").alias("all")).where(F.size("all") > 1)
    hubs = F.array(F.array_min("all")) if max_bits % 2 == 0 else F.col("all")
    pairs = met.select(F.explode(hubs).alias("a"), "all").select("a", F.explode("all").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where((F.col("a") < F.col("b")) & (apart <= max_bits)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Alternates two star contractions until nothing changes: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Chains
    shrink by a constant factor each time; each pass is written to the shared
    folder, so a lost executor costs at most one pass.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "components")
    before = None
    while True:
        # Large stars: strictly larger neighbours go to the smallest neighbour.
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small stars: smaller neighbours, and the node itself, go to the smallest.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        now = stored(small, "components")
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. ``fingerprint`` is 16 hexadecimal digits. NULL,
    empty and blank texts have fingerprint zero and are linked like any other;
    rows with the same ``doc_id`` stay separate rows; rows without a ``doc_id``
    are grouped too but never name a group. An empty table gives no rows.
    """
    fps = stored(fingerprints(docs, words), "simhash")
    roots = components(links(fps, max_bits))
    # Each distinct fingerprint's smallest document, then each component's.
    first = fps.groupBy("fp").agg(F.min("doc_id").alias("first")).join(roots, F.col("fp") == F.col("node"), "left")
    first = stored(first.select("fp", "first", F.coalesce("root", "fp").alias("root")), "simhash")
    joined = first.groupBy("root").agg(F.min("first").alias("component_id")).join(first.select("fp", "root"), "root")
    return fps.join(joined.select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
