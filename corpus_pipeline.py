"""From raw documents to token ids: identify, filter, de-duplicate, mix and encode.

Each stage takes the documents that its predecessor kept, as a table, and returns
those it keeps with the same columns; the last one returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import table_path, work_dir
from rotorcast.llm import bpe, language, mixing, quality, simhash
from rotorcast.llm.jobs import LANGUAGE_WEIGHTS, WORD_BPE, tokenizer_file

#: A document whose best language is less likely than this belongs to none.
LEAST_LANGUAGE_SCORE = 0.4


def keep(docs: DataFrame, judge: Callable[..., DataFrame], model: object, good: Column) -> DataFrame:
    """Rows of ``docs`` for which ``good`` holds after ``judge`` has scored them; columns as they were.

    Other columns get names of their own meanwhile, so that none can clash with
    those of the scores.
    """
    names = [c if c in ("doc_id", "text") else f"_own_{c}" for c in docs.columns]
    return judge(docs.toDF(*names), model, carry=names).where(good).select(*(F.col(f"`{n}`").alias(c) for n, c in zip(names, docs.columns)))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no known language."""
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return keep(docs, language.predict, language.fit(docs, F.lit(True)), known)


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return keep(docs, quality.score, quality.fit(docs, labels, F.lit(True)), F.col("predicted") == 1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words=3, max_bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages' token shares meet their weights."""
    mixed = mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)
    uses = mixed.select(F.col("doc_id").alias("_mixed"), mixing.copies(F.col("rate"), F.col("doc_id")).alias("_uses")).where("_uses > 0")
    repeated = docs.join(uses, F.col("doc_id") == F.col("_mixed"))
    return repeated.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_uses")).alias("_use")).drop("_use")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    return bpe.encode(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    folder = work_dir(spark, "corpus")
    path = table_path(tables_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, spark.read.parquet(path), tables_dir)
        path = f"{folder}/{name.replace(' ', '_')}"
        result.write.parquet(path)
    return spark.read.parquet(path)
