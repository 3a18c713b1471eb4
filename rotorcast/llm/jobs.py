"""Jobs over the stored documents, embeddings and labels: ``(spark, tables_dir) -> DataFrame``.

Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names unless the
caller gives another one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import table_path
from rotorcast.llm import bpe, decontamination, language, mixing, neighbours, phrases, quality, ranked_search, simhash, suffix_tree
from rotorcast.llm.common import documents, fold

WORD_BPE = "word_bpe_49k.json"
#: Wanted shares of all tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    file = tokenizer_file(WORD_BPE, tokenizer_dir)
    decoded = bpe.decode(bpe.encode(documents(spark, tables_dir), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.search(spark.read.parquet(table_path(tables_dir, "embeddings")), every=20, k=20)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir), words=3, max_bits=2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the labels of one fifth of them."""
    docs, held_out = documents(spark, tables_dir), fold(F.col("doc_id"), 5) == 0
    forest = quality.fit(docs, spark.read.parquet(table_path(tables_dir, "labels")), ~held_out)
    return quality.score(docs, forest).select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their shares of all tokens."""
    docs = documents(spark, tables_dir)
    return mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a network that never saw one quarter of them."""
    docs, held_out = documents(spark, tables_dir), fold(F.col("doc_id"), 4) == 2
    network = language.fit(docs, ~held_out)
    return language.predict(docs, network).select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, from a model that never saw one seventh of them."""
    docs, held_out = documents(spark, tables_dir), fold(F.col("doc_id"), 7) == 2
    scored = suffix_tree.score(docs, suffix_tree.fit(docs, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat ten consecutive words of a benchmark item, and of which items."""
    index = decontamination.build(documents(spark, tables_dir))
    found = decontamination.search(index, spark.read.parquet(table_path(tables_dir, "benchmark")), width=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine(documents(spark, tables_dir), least=10, absorbed=50, top=2000)


def documents_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")), k=10)
