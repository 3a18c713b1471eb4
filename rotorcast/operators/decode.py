"""Decode binary payloads into the nested payload struct (plain or gzip).

Spark SQL has no gunzip and no protobuf reader without an extra jar, so the
decode is one Arrow pass (``mapInArrow``): each task parses its batch of
messages with the protobuf runtime and builds the nested Arrow columns
directly. Every other column passes through untouched, and every later step
(exploding metrics, pivoting features, scoring) is a column expression on the
decoded struct.
"""

from __future__ import annotations

from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotorcast.config import METRIC_TYPES, ship_package
from rotorcast.schemas import PAYLOAD_TYPE

_METRIC_ARROW = pa.struct(
    [
        ("name", pa.string()),
        ("type", pa.string()),
        ("double_value", pa.float64()),
        ("float_value", pa.float32()),
        ("long_value", pa.int64()),
        ("int_value", pa.int32()),
        ("bool_value", pa.bool_()),
        ("string_value", pa.string()),
        ("bytes_value", pa.binary()),
    ]
)
_POSITION_ARROW = pa.struct(
    [
        ("latitude", pa.float64()),
        ("longitude", pa.float64()),
        ("altitude", pa.float64()),
        ("precision", pa.float64()),
        ("heading", pa.float64()),
        ("speed", pa.float64()),
        ("timestamp", pa.int64()),
        ("satellites", pa.int32()),
        ("status", pa.int32()),
    ]
)


def _texts(values):
    """Text column of strings from the wire; bytes that are no UTF-8 become U+FFFD."""
    try:
        return pa.array(values, type=pa.string())
    except (pa.ArrowInvalid, UnicodeEncodeError):
        clean = [
            (v if isinstance(v, bytes) else v.encode("utf-8", "surrogateescape")).decode("utf-8", "replace") if v is not None else None
            for v in values
        ]
        return pa.array(clean, type=pa.string())


def _payload_columns(values):
    """Decode a list of message bytes into (payload StructArray, error StringArray)."""
    from rotorcast.functions.codec import decode

    n = len(values)
    decoded = [decode(raw) for raw in values]
    failed = [msg is None for msg, _err in decoded]
    errors = [err for _msg, err in decoded]
    ts = [None] * n
    body = [None] * n
    pos_null = [True] * n
    pos_cols = [[None] * n for _ in range(9)]
    offsets = [0] * (n + 1)
    total = 0
    for i, (msg, _err) in enumerate(decoded):
        if msg is not None:
            for fd, v in msg.ListFields():
                num = fd.number
                if num == 1:
                    ts[i] = v
                elif num == 2:
                    pos_null[i] = False
                    for pfd, pv in v.ListFields():
                        pos_cols[pfd.number - 1][i] = pv
                elif num == 5000:
                    total += len(v)
                elif num == 5001:
                    body[i] = v
        offsets[i + 1] = total
    m_cols = [[None] * total for _ in range(9)]
    j = 0
    for msg, _err in decoded:
        if msg is None:
            continue
        for m in msg.metric:
            for fd, v in m.ListFields():
                m_cols[fd.number - 1][j] = v
            j += 1
    type_codes = pa.array(m_cols[1], type=pa.int32())
    type_names = pa.array(METRIC_TYPES, type=pa.string()).take(type_codes)
    slots = {k: _METRIC_ARROW.field(k).type for k in range(2, 9)}
    children = [_texts(m_cols[0]), type_names] + [
        _texts(m_cols[k]) if kind == pa.string() else pa.array(m_cols[k], type=kind) for k, kind in slots.items()
    ]
    metric_values = pa.StructArray.from_arrays(children, fields=list(_METRIC_ARROW))
    fail_mask = pa.array(failed, type=pa.bool_())
    metric_list = pa.ListArray.from_arrays(
        pa.array(offsets, type=pa.int32()), metric_values, mask=fail_mask
    )
    position = pa.StructArray.from_arrays(
        [pa.array(pos_cols[k], type=_POSITION_ARROW.field(k).type) for k in range(9)],
        fields=list(_POSITION_ARROW),
        mask=pa.array(pos_null, type=pa.bool_()),
    )
    payload = pa.StructArray.from_arrays(
        [pa.array(ts, type=pa.int64()), position, metric_list, pa.array(body, type=pa.binary())],
        names=["timestamp", "position", "metric", "body"],
        mask=fail_mask,
    )
    return payload, pa.array(errors, type=pa.string())


def _reading_columns(values, slots):
    """Like ``_payload_columns``, with only the timestamp and the metrics' name, type and ``slots``."""
    from rotorcast.functions.codec import decode

    decoded = [decode(raw) for raw in values]
    times = [msg.timestamp if msg is not None and msg.HasField("timestamp") else None for msg, _err in decoded]
    entries = [list(msg.metric) if msg is not None else [] for msg, _err in decoded]
    ends = list(accumulate(map(len, entries), initial=0))
    entries = list(chain.from_iterable(entries))
    names = pa.array(METRIC_TYPES, type=pa.string())
    children = [_texts([m.name for m in entries]), names.take(pa.array([m.type for m in entries], type=pa.int32()))]
    for slot in slots:
        kind = _METRIC_ARROW.field(slot).type
        found = [getattr(m, slot) if m.HasField(slot) else None for m in entries]
        children.append(_texts(found) if kind == pa.string() else pa.array(found, type=kind))
    metrics = pa.StructArray.from_arrays(children, fields=[_METRIC_ARROW.field(k) for k in ("name", "type", *slots)])
    failed = pa.array([msg is None for msg, _err in decoded], type=pa.bool_())
    lists = pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), metrics, mask=failed)
    payload = pa.StructArray.from_arrays([pa.array(times, type=pa.int64()), lists], names=["timestamp", "metric"], mask=failed)
    return payload, pa.array([err for _msg, err in decoded], type=pa.string())


def _decode_fn(value_col: str, keep_value: bool, slots: tuple[str, ...] | None):
    def run(batches):
        for rb in batches:
            values = rb.column(value_col).to_pylist()
            payload, errors = _payload_columns(values) if slots is None else _reading_columns(values, slots)
            names, cols = [], []
            for name in rb.schema.names:
                if name == value_col and not keep_value:
                    continue
                names.append(name)
                cols.append(rb.column(name))
            names += ["payload", "error"]
            cols += [payload, errors]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before a Python pass when the input has few partitions.

    A small log, or a source with one partition per topic, would otherwise
    decode on a few cores; a large input already has many splits and is left
    as it is. Only for rows straight from a source: counting the partitions of
    shuffled ones would run the shuffle. Streams are always spread, as Kafka's
    ``minPartitions`` would.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _reading_type(slots: tuple[str, ...]) -> T.StructType:
    entry = PAYLOAD_TYPE["metric"].dataType.elementType
    kept = T.StructType([entry[k] for k in ("name", "type", *slots)])
    return T.StructType([PAYLOAD_TYPE["timestamp"], T.StructField("metric", T.ArrayType(kept))])


def decode_payloads(
    df: DataFrame,
    value_col: str = "value",
    keep_value: bool = False,
    on_error: str = "keep",
    shuffled: bool = False,
    slots: tuple[str, ...] | None = None,
) -> DataFrame:
    """Decode ``value_col`` into ``payload`` (struct) and ``error`` (string).

    ``payload`` is NULL exactly when ``error`` is set. ``on_error``: ``"keep"``
    returns failed rows with their error, ``"drop"`` keeps decoded rows only,
    ``"fail"`` raises on the first undecodable message. Select only the columns
    the caller needs before decoding: the Arrow pass is opaque to column pruning.
    ``shuffled`` says that the rows come from a shuffle, which has spread them.
    With ``slots``, ``payload`` has only the timestamp and the metrics with their name,
    type and these value slots: less to build and to move when nothing else is read.
    """
    ship_package(df.sparkSession)
    df = df if shuffled else spread(df)
    out_fields = [f for f in df.schema.fields if keep_value or f.name != value_col]
    schema = T.StructType(
        out_fields
        + [T.StructField("payload", PAYLOAD_TYPE if slots is None else _reading_type(slots)), T.StructField("error", T.StringType())]
    )
    out = df.mapInArrow(_decode_fn(value_col, keep_value, slots), schema)
    if on_error == "drop":
        out = out.where(F.col("error").isNull())
    elif on_error == "fail":
        out = out.withColumn(
            "payload",
            F.when(
                F.col("error").isNotNull(),
                F.raise_error(F.concat(F.lit("undecodable message: "), F.col("error"))),
            ).otherwise(F.col("payload")),
        )
    elif on_error != "keep":
        raise ValueError(f"unknown on_error mode {on_error!r}")
    return out


def _encode_fn(time_col: str, names: list[str], gzip_col: str | None, out_col: str):
    def run(batches):
        from rotorcast.functions.codec import encode

        for rb in batches:
            ts = rb.column(time_col).to_pylist()
            vals = [rb.column(n).to_pylist() for n in names]
            gz = rb.column(gzip_col).to_pylist() if gzip_col else [False] * rb.num_rows
            raw = [
                encode(ts[i], [(n, vals[j][i]) for j, n in enumerate(names)], bool(gz[i]))
                for i in range(rb.num_rows)
            ]
            cols = [rb.column(c) for c in rb.schema.names] + [pa.array(raw, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, names=rb.schema.names + [out_col])

    return run


def encode_payloads(
    df: DataFrame, time_col: str, names: list[str], gzip_col: str | None = None, out_col: str = "value"
) -> DataFrame:
    """Encode each row as a payload: ``time_col`` as timestamp and ``names`` as DOUBLE metrics.

    Rows whose ``gzip_col`` is true are gzipped. Replaying stored readings as
    messages (and round-trip checks of the decoder) use this.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.BinaryType())])
    return df.mapInArrow(_encode_fn(time_col, list(names), gzip_col, out_col), schema)
