"""Table sinks: quarantine tables, idempotent outboxes and plain result tables.

All sinks write Parquet under a folder the caller chooses (normally a fresh
run folder from :func:`rotorcast.config.work_dir`) and return the table read
back, so later steps read what was written rather than recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def insert_new(df: DataFrame, path: str, key_cols: list[str], range_col: str | None = None) -> DataFrame:
    """Append only rows whose key is not yet in the table at ``path``.

    Writing the same rows twice leaves one row per key, so a retried job or a
    replayed micro-batch never duplicates an outbound message. With
    ``range_col`` (a key column that grows with time, such as ``seq``) only
    stored rows inside the new rows' range are read, so the check costs the
    size of the batch, not of the whole table.
    """
    spark = df.sparkSession
    new = df.dropDuplicates(key_cols)
    if _exists(spark, path):
        have = spark.read.schema(df.schema).parquet(path)
        if range_col is not None:
            from pyspark.sql import functions as F

            rng = df.agg(F.min(range_col).alias("lo"), F.max(range_col).alias("hi")).first()
            if rng is None or rng["lo"] is None:
                return spark.read.schema(df.schema).parquet(path)
            have = have.where(F.col(range_col).between(rng["lo"], rng["hi"]))
        new = new.join(have.select(*key_cols), key_cols, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

