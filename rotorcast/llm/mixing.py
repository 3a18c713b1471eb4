"""Mix documents to target weights of domains they belong to in part.

A classifier learned from a labelled table gives every document a probability
for each domain. Projected-gradient least squares then finds a nonnegative rate
for every document, so that the expected tokens of each domain meet the targets.
All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorcast.llm.common import stored

#: Labelled documents the classifier learns from, at most (about), and hashed word features.
SAMPLE, FEATURES = 6_000, 1 << 12
#: Least rate while fitting, where every document is to be used; the rates are then raised until this is one use.
LEAST_RATE = 0.5


def words() -> Column:
    return F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t\n\x0B\f\r]+")


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``tokens`` (words of the whole text) and ``p``, a probability for each of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``. About ``sample`` of its documents,
    chosen by a hash of the id, train the classifier. Without labels of at least
    two domains every domain is equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("labelled_id"), "domain").distinct()
    share = min(1.0, sample / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < share * (1 << 30))
    spread = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    chosen = docs.select("doc_id", words().alias("_words")).join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id"))
    train = stored(spread.transform(chosen.select("_words", number.cast("double").alias("label"))).select("label", "_features"), "mixing")
    counted = docs.withColumn("_words", words()).withColumn("tokens", F.size(F.filter("_words", lambda w: w != "")).cast("long"))
    if train.select("label").distinct().count() < 2:
        return counted.drop("_words").withColumn("p", F.array(*[F.lit(1 / len(domains))] * len(domains)))
    model = LogisticRegression(featuresCol="_features", family="multinomial", regParam=0.003, maxIter=20, probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_best").fit(train)
    p = vector_to_array("_p")
    # The classifier only knows domains up to the last one it has met.
    known_domains = model.numClasses
    filled = F.concat(p, F.array_repeat(F.lit(0.0), len(domains) - known_domains))
    return model.transform(spread.transform(counted)).withColumn("p", filled).drop("_words", "_features", "_raw", "_p", "_best")


def fit_rates(members: DataFrame, targets: dict[str, float], total: float | None = None, rounds: int = 40, close: float = 1e-4) -> DataFrame:
    """``members`` (``tokens``, ``p``) with ``rate``, how often each document should be used.

    Minimises the squared misses of the domains' expected tokens, each relative to
    the domain's size, over nonnegative rates. That scaling bounds the curvature
    by one, so every projected-gradient step has length one; it stops when all
    domains are within ``close`` of their targets. Only one number per domain
    leaves the cluster in a round. ``total`` is the tokens wanted in all. By default
    no rate is below 1, so every document is used: the fit starts from the fewest
    tokens for which no domain shrinks. As documents belong to several domains,
    some rates still end below 1; all are then raised by the same factor, which
    leaves the domains' shares as they are. A domain without any tokens can't be
    filled and is left out.
    """
    n = len(targets)

    def use(rate: Column) -> list[Column]:
        return [F.sum(F.col("tokens") * F.col("p")[d] * rate) for d in range(n)]

    now = [x or 0.0 for x in members.agg(*use(F.lit(1.0))).first()]
    weights = [w if have > 0 else 0.0 for w, have in zip(targets.values(), now)]
    weights = [w / (sum(weights) or 1) for w in weights]
    least = 0.0 if total else LEAST_RATE
    total = total or max((have / w for have, w in zip(now, weights) if w), default=0.0)
    sizes, rate = list(now), F.lit(1.0)
    for _ in range(rounds):
        misses = [(have - w * total) / size if size else 0.0 for have, w, size in zip(now, weights, sizes)]
        if max(map(abs, misses), default=0.0) <= close:
            break
        rate = F.greatest(F.lit(least), rate - sum(F.col("p")[d] * m for d, m in enumerate(misses)))
        now = [x or 0.0 for x in members.agg(*use(rate)).first()]
    lowest = members.agg(F.min(rate)).first()[0] if least else None
    return members.withColumn("rate", rate / min(lowest or 1.0, 1.0))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None) -> DataFrame:
    """``doc_id``, ``tokens``, ``p`` (a probability for each target domain, in order) and ``rate`` of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labelled`` ``doc_id`` and ``domain``;
    ``targets`` maps domains to weights. NULL and empty texts have no tokens and do
    not affect the fit, but get a rate. Rows with the same ``doc_id`` stay separate.
    """
    members = posteriors(docs.select("doc_id", "text"), labelled, list(targets))
    return fit_rates(stored(members.select("doc_id", "tokens", "p"), "mixing"), targets, total)


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole number of uses of a document: the rate rounded up or down by a hash of the id, right on average."""
    return F.floor(rate + F.pmod(F.xxhash64(doc_id, F.lit(7)), F.lit(1 << 30)) / float(1 << 30)).cast("int")
