"""The keyed telemetry table: a bucketed Parquet table with an insert-only writer.

Layout: columns ``millis, motor_id, metric, value``; key ``(motor_id, metric,
millis)``; hashed into ``buckets`` buckets on ``(motor_id, metric)`` and sorted
by the key inside each bucket, so reads that group or join by motor and metric
need no exchange. Parquet enforces no key, so the writer does: it splits off
rows with a NULL key part, rows whose key is already stored and rows whose key
repeats an earlier new row, returns them as rejects and appends only the rest.
Stored rows are never updated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = ["motor_id", "metric", "millis"]
COLUMNS = ["millis", "motor_id", "metric", "value"]
REJECT_COLUMNS = ["partition", "seq", "pos", "motor_id", "millis", "metric", "value", "reason"]


def create_telemetry_table(
    spark: SparkSession,
    name: str,
    path: str,
    source: DataFrame | None = None,
    buckets: int = 9,
    replace: bool = False,
) -> DataFrame:
    """Create the bucketed telemetry table ``name`` stored at ``path``.

    ``source`` optionally loads existing rows (for instance the stored history);
    ``replace`` drops a previous table of that name first. Every table gets a new
    folder below ``path``, so a dropped one's files are in nobody's way; they stay
    until the caller deletes them.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if source is None:
        source = spark.createDataFrame([], "millis bigint, motor_id string, metric string, value float")
    (
        source.select(*COLUMNS)
        .repartition("motor_id", "metric")
        .write.format("parquet")
        .bucketBy(buckets, "motor_id", "metric")
        .sortBy("motor_id", "metric", "millis")
        .option("path", f"{path.rstrip('/')}/{uuid.uuid4().hex}")
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return spark.table(name)


def rebuild_telemetry_table(spark: SparkSession, name: str, rows: DataFrame, buckets: int = 9) -> tuple[DataFrame, DataFrame]:
    """Drop table ``name`` (``database.table``) with its data, create it empty and insert ``rows``.

    The database is created if it is missing. The catalogue owns the table's files,
    so that dropping the table removes them. Returns the table and the refused rows,
    as ``append_telemetry`` does; ``rows`` must not read the old table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (millis BIGINT, motor_id STRING, metric STRING, value FLOAT) USING parquet "
        f"CLUSTERED BY (motor_id, metric) SORTED BY (motor_id, metric, millis) INTO {buckets} BUCKETS"
    )
    return append_telemetry(spark, name, rows)


def classify_rows(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``reason`` to each new row: NULL when it is inserted, else why not.

    'null_key' when motor_id, metric or millis is NULL; 'already_stored' when
    the key is in ``stored``; 'repeated_key' when an earlier new row by
    ``(seq, pos)`` has the same key. Keys compare exactly.
    """
    null_key = F.col("motor_id").isNull() | F.col("millis").isNull() | F.col("metric").isNull()
    keyed = new_rows.where(~null_key)
    rng = keyed.agg(F.min("millis").alias("lo"), F.max("millis").alias("hi")).first()
    have = stored.select(*KEY)
    if rng is not None and rng["lo"] is not None:
        have = have.where(F.col("millis").between(rng["lo"], rng["hi"]))
    have = have.distinct().withColumn("_stored", F.lit(True))
    first = Window.partitionBy(*KEY).orderBy("seq", "pos", "partition")
    keyed = (
        keyed.join(have, KEY, "left")
        .withColumn("_rn", F.row_number().over(first))
        .withColumn(
            "reason",
            F.when(F.col("_stored"), F.lit("already_stored")).when(F.col("_rn") > 1, F.lit("repeated_key")),
        )
        .drop("_stored", "_rn")
    )
    nulls = new_rows.where(null_key).withColumn("reason", F.lit("null_key"))
    return keyed.unionByName(nulls)


def append_telemetry(
    spark: SparkSession, table: str, new_rows: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Insert new rows under the key; returns ``(table, rejects)``.

    The classification is checkpointed before the insert, so the rejects stay
    those seen against the table as it was before the job. ``strict`` fails
    the job, before writing anything, when any row would be rejected.
    """
    staged = new_rows.checkpoint(eager=True)
    classified = classify_rows(staged, spark.table(table)).checkpoint(eager=True)
    rejects = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    if strict:
        bad = rejects.limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(
                f"telemetry insert refused key ({r.motor_id}, {r.metric}, {r.millis}): {r.reason}"
            )
    accepted = classified.where(F.col("reason").isNull()).select(*COLUMNS)
    accepted.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table), rejects
