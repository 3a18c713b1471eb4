"""Storage branch as a stream: decode the message log and append to the telemetry table.

Each micro-batch is handled by ``foreachBatch`` in three steps:

1. *stage*: copies are removed, messages already handled by an earlier batch
   are skipped, payloads are decoded, metrics exploded and every row
   classified against the table; the result is written to a per-epoch staging
   folder (reused as is when the epoch is replayed);
2. *apply*: accepted rows are inserted, and the decode quarantine, the rejects
   and the stream's provenance (which rows it inserted) are appended; when an
   epoch is replayed, only what is still absent, so that nothing comes twice;
3. *commit*: Spark records the epoch in the checkpoint.

Stored rows are never updated. A key first stored by an earlier batch of the
stream is a ``repeated_key``; a key stored before the job is ``already_stored``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorcast.config import table_path, work_dir
from rotorcast.operators import telemetry as TL
from rotorcast.operators.decode import decode_payloads
from rotorcast.schemas import MESSAGES, TELEMETRY
from rotorcast.sources.sinks import insert_new, write_table
from rotorcast.sources.telemetry_table import COLUMNS, KEY, REJECT_COLUMNS, create_telemetry_table
from rotorcast.streaming.common import exists, read_stream, run_to_end, touch

ROW_ID = ["partition", "seq", "pos"]


@dataclass
class IngestRun:
    table: str
    root: str

    @property
    def rejects(self) -> str:
        return self.root + "/rejects"

    @property
    def quarantine(self) -> str:
        return self.root + "/quarantine"

    @property
    def provenance(self) -> str:
        return self.root + "/provenance"

    @property
    def checkpoint(self) -> str:
        return self.root + "/checkpoint"


def _read_or_empty(spark, path, schema):
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    # The filter tells the optimizer that there are no rows, so that joins with them cost nothing.
    return spark.createDataFrame([], schema).where(F.lit(False))


_PROV_SCHEMA = "partition int, seq bigint, pos int, motor_id string, metric string, millis bigint"
_REJECT_SCHEMA = (
    "partition int, seq bigint, pos int, motor_id string, millis bigint, metric string, value float, reason string"
)
_QUARANTINE_SCHEMA = "partition int, seq bigint, motor_id string, value binary, error string"

# Where a key comes from, in the order in which it counts.
_BY_STREAM, _IN_TABLE, _NEW = 0, 1, 2


def _classify(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Each new row with the reason why it is refused, or NULL.

    New rows and ``stored`` keys meet in one shuffle and one sort, where the stored
    ones come first. A number for motor and metric leads the sort: it is quick to
    compare, and leaves each sensor's rows in order for the insert's own sort.
    """
    null_key = F.col("motor_id").isNull() | F.col("millis").isNull() | F.col("metric").isNull()
    every = rows.withColumn("_from", F.lit(_NEW)).unionByName(stored, allowMissingColumns=True)
    # Rows without a whole key don't meet others; their seq spreads them.
    every = every.withColumns({"_alone": F.when(null_key, F.col("seq")), "_sensor": F.xxhash64("motor_id", "metric")})
    order = Window.partitionBy("_sensor", "millis", "motor_id", "metric", "_alone").orderBy("_from", "seq", "pos", "partition")
    first = F.first("_from").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(F.col("_first") == _IN_TABLE, F.lit("already_stored"))
        .when((F.col("_first") == _BY_STREAM) | (F.col("_rn") > 1), F.lit("repeated_key"))
    )
    every = every.withColumns({"_first": first, "_rn": F.row_number().over(order)}).where(F.col("_from") == _NEW)
    return every.withColumn("reason", reason).select(*REJECT_COLUMNS)


def _stage(spark: SparkSession, run: IngestRun, batch: DataFrame, stage: str) -> None:
    msgs = batch.distinct().select(
        "partition", F.col("offset").alias("seq"), F.col("key").alias("motor_id"), "value"
    )
    decoded = decode_payloads(msgs, keep_value=True, shuffled=True, slots=("double_value", "float_value"))
    # Stored in columns, and raw bytes only where they are needed again: for the quarantine.
    kept = decoded.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))
    decoded = write_table(kept, stage + "/decoded", mode="overwrite")
    errors = decoded.where(F.col("error").isNotNull()).select("partition", "seq", "motor_id", "value", "error")
    errors.write.mode("overwrite").parquet(stage + "/errors")
    good = decoded.where(F.col("error").isNull())
    t = F.col("payload.timestamp")
    rng = good.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.min(t).alias("t_lo"), F.max(t).alias("t_hi")).first()
    lo, hi = (rng["lo"], rng["hi"]) if rng["lo"] is not None else (0, -1)
    prov = _read_or_empty(spark, run.provenance, _PROV_SCHEMA)
    rej = _read_or_empty(spark, run.rejects, _REJECT_SCHEMA)
    # All rows of a message came with the same batch.
    same_seq = F.col("seq").between(lo, hi)
    seen = prov.where(same_seq).select("partition", "seq").unionByName(rej.where(same_seq).select("partition", "seq"))
    rows = TL.explode_telemetry(good.join(seen, ["partition", "seq"], "left_anti"))
    # Stored keys are looked up only inside the batch's time range.
    t_lo, t_hi = (rng["t_lo"], rng["t_hi"]) if rng["t_lo"] is not None else (0, -1)
    in_range = F.col("millis").between(t_lo, t_hi)
    stored = prov.where(in_range).select(*KEY, F.lit(_BY_STREAM).alias("_from")).unionByName(
        spark.table(run.table).where(in_range).select(*KEY, F.lit(_IN_TABLE).alias("_from"))
    )
    _classify(rows, stored).write.mode("overwrite").parquet(stage + "/classified")
    touch(spark, stage + "/_STAGED")


def _apply(spark: SparkSession, run: IngestRun, stage: str, replayed: bool) -> None:
    errors = spark.read.schema(_QUARANTINE_SCHEMA).parquet(stage + "/errors")
    insert_new(errors, run.quarantine, ["partition", "seq"], range_col="seq")
    classified = spark.read.schema(_REJECT_SCHEMA).parquet(stage + "/classified")
    rejected = classified.where(F.col("reason").isNotNull())
    accepted = classified.where(F.col("reason").isNull())
    if not replayed:
        # Just compared with the table and with all earlier rows of the stream.
        rejected.write.mode("append").parquet(run.rejects)
        accepted.select(*COLUMNS).write.insertInto(run.table)
        spark.catalog.refreshTable(run.table)
        accepted.select(*ROW_ID, *KEY).write.mode("append").parquet(run.provenance)
        return
    insert_new(rejected, run.rejects, ROW_ID, range_col="seq")
    t = accepted.agg(F.min("millis").alias("lo"), F.max("millis").alias("hi")).first()
    if t is not None and t["lo"] is not None:
        have = spark.table(run.table).where(F.col("millis").between(t["lo"], t["hi"])).select(*KEY)
        accepted.join(have, KEY, "left_anti").select(*COLUMNS).write.insertInto(run.table)
        spark.catalog.refreshTable(run.table)
    insert_new(accepted.select(*ROW_ID, *KEY), run.provenance, ROW_ID, range_col="seq")


def ingest_batch_writer(run: IngestRun):
    """The ``foreachBatch`` function of the storage stream."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{run.root}/staging/epoch={epoch_id}"
        replayed = exists(spark, stage + "/_STAGED")
        if not replayed:
            _stage(spark, run, batch, stage)
        _apply(spark, run, stage, replayed)

    return write


def start_ingest(
    spark: SparkSession, messages: DataFrame, run: IngestRun, trigger: dict | None = None
):
    """Start the storage stream over a streaming messages DataFrame."""
    trigger = trigger or {"availableNow": True}
    return (
        messages.writeStream.foreachBatch(ingest_batch_writer(run))
        .option("checkpointLocation", run.checkpoint)
        .trigger(**trigger)
        .start()
    )


def new_ingest_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> IngestRun:
    """A fresh bucketed telemetry table loaded from the stored one, and its run folder."""
    root = root or work_dir(spark, "ingest_stream")
    name = "telemetry_stream_" + root.rsplit("/", 1)[-1]
    stored = spark.read.schema(TELEMETRY).parquet(table_path(tables_dir, "telemetry"))
    create_telemetry_table(spark, name, root + "/telemetry", source=stored)
    return IngestRun(table=name, root=root)


def run_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> IngestRun:
    run = new_ingest_run(spark, tables_dir)
    msgs = read_stream(spark, table_path(tables_dir, "messages"), MESSAGES, max_files_per_trigger)
    msgs = msgs.where(F.col("topic") == F.lit("ingest"))
    run_to_end(start_ingest(spark, msgs, run))
    # Micro-batches write through the stream's own session; drop this session's cached listing.
    spark.catalog.refreshTable(run.table)
    return run


def ingest_telemetry_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry table after streaming the whole message log into it."""
    run = run_ingest(spark, tables_dir)
    return spark.table(run.table)


def stream_telemetry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the keyed insert refused, accumulated over the whole stream."""
    run = run_ingest(spark, tables_dir)
    return _read_or_empty(spark, run.rejects, _REJECT_SCHEMA)


def stream_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable messages routed to the quarantine sink by the stream."""
    run = run_ingest(spark, tables_dir)
    return _read_or_empty(spark, run.quarantine, _QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- metric profile

_PROFILE_COUNTS = "epoch bigint, metric string, type string, entries bigint, messages bigint"
_PROFILE_PAIRS = "metric string, type string, motor_id string"
_SEEN = "partition int, seq bigint"


def profile_batch_writer(root: str):
    """``foreachBatch`` function keeping running metric counts; exact once per message."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        msgs = batch.distinct().select(
            "partition", F.col("offset").alias("seq"), F.col("key").alias("motor_id"), "value"
        ).checkpoint(eager=True)
        rng = msgs.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        lo, hi = (rng["lo"], rng["hi"]) if rng is not None and rng["lo"] is not None else (0, -1)
        seen = _read_or_empty(spark, root + "/seen", _SEEN).where(F.col("seq").between(lo, hi))
        msgs = msgs.join(seen, ["partition", "seq"], "left_anti")
        decoded = decode_payloads(msgs, shuffled=True).where(F.col("error").isNull()).checkpoint(eager=True)
        ex = decoded.select("partition", "seq", "motor_id", F.explode("payload.metric").alias("m"))
        per_msg = ex.groupBy(
            F.col("m.name").alias("metric"), F.col("m.type").alias("type"), "partition", "seq", "motor_id"
        ).agg(F.count(F.lit(1)).alias("n"))
        counts = per_msg.groupBy("metric", "type").agg(
            F.sum("n").alias("entries"), F.count(F.lit(1)).alias("messages")
        ).withColumn("epoch", F.lit(epoch_id).cast("long"))
        insert_new(counts.select("epoch", "metric", "type", "entries", "messages"), root + "/counts", ["epoch", "metric", "type"], range_col="epoch")
        pairs = per_msg.where(F.col("motor_id").isNotNull()).select("metric", "type", "motor_id")
        insert_new(pairs, root + "/pairs", ["metric", "type", "motor_id"])
        insert_new(msgs.select("partition", "seq"), root + "/seen", ["partition", "seq"], range_col="seq")

    return write


def profile_table(spark: SparkSession, root: str, names=None) -> DataFrame:
    """The running profile: summed per-epoch counts and exact distinct motors."""
    from rotorcast.config import FEATURES

    names = names or FEATURES
    counts = _read_or_empty(spark, root + "/counts", _PROFILE_COUNTS)
    pairs = _read_or_empty(spark, root + "/pairs", _PROFILE_PAIRS)
    c = counts.groupBy("metric", "type").agg(F.sum("entries").alias("entries"), F.sum("messages").alias("messages"))
    m = pairs.groupBy("metric", "type").agg(F.count(F.lit(1)).alias("motors"))
    out = c.join(m, ["metric", "type"], "left").select(
        "metric", "type", "entries", "messages", F.coalesce(F.col("motors"), F.lit(0)).cast("long").alias("motors"),
    )
    return out.withColumn("scored", F.coalesce(F.col("metric").isin(*names), F.lit(False)))


def stream_metric_name_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of metric names and types over the message stream."""
    root = work_dir(spark, "metric_profile_stream")
    msgs = read_stream(spark, table_path(tables_dir, "messages"), MESSAGES)
    msgs = msgs.where(F.col("topic") == F.lit("ingest"))
    q = (
        msgs.writeStream.foreachBatch(profile_batch_writer(root))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return profile_table(spark, root)


# ---------------------------------------------------------------- newest payload per window

def newest_window_stream(messages: DataFrame, batch_ms: int = 3000) -> DataFrame:
    """Streaming newest payload per motor and arrival window (state kept in the checkpoint).

    There is no watermark: one source partition may lag any time behind another,
    and none of its messages may be lost. Every window stays in the checkpointed
    state, a few numbers for each motor and window.
    """
    msgs = messages.select("partition", F.col("offset").alias("seq"), F.col("key").alias("motor_id"), "value", "arrived_at")
    d = decode_payloads(msgs).where(F.col("error").isNull() & F.col("motor_id").isNotNull())
    d = d.select("motor_id", "seq", F.col("payload.timestamp").alias("millis"), "arrived_at")
    win = F.window("arrived_at", f"{batch_ms // 1000} seconds" if batch_ms % 1000 == 0 else f"{batch_ms} milliseconds")
    t = F.coalesce(F.col("millis"), F.lit(0))
    g = d.groupBy("motor_id", win.alias("w")).agg(
        F.max_by(F.struct("seq", "millis"), F.struct(t, F.col("seq"))).alias("best")
    )
    return g.select(
        "motor_id", F.unix_millis(F.col("w.start")).alias("batch_start_ms"),
        F.col("best.seq").alias("seq"), F.col("best.millis").alias("millis"),
    )


def stream_newest_payload_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motor's newest payload per 3-second arrival window, picked inside a stream."""
    root = work_dir(spark, "newest_window_stream")
    msgs = read_stream(spark, table_path(tables_dir, "messages"), MESSAGES)
    # Copies of a message pick the same winner, so no de-duplication state is kept.
    msgs = msgs.where(F.col("topic") == F.lit("ingest"))
    out = newest_window_stream(msgs)

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("epoch", F.lit(epoch_id).cast("long")).checkpoint(eager=True)
        insert_new(rows, root + "/updates", ["epoch", "motor_id", "batch_start_ms"], range_col="epoch")

    q = (
        out.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", root + "/checkpoint").trigger(availableNow=True).start()
    )
    run_to_end(q)
    upd = _read_or_empty(spark, root + "/updates", "motor_id string, batch_start_ms bigint, seq bigint, millis bigint, epoch bigint")
    last = upd.groupBy("motor_id", "batch_start_ms").agg(F.max_by(F.struct("seq", "millis"), "epoch").alias("v"))
    return last.select("motor_id", "batch_start_ms", F.col("v.seq").alias("seq"), F.col("v.millis").alias("millis"))
