"""Per-message payload codec used inside Arrow tasks.

Payloads are proto2 messages (timestamp 1, position 2, metric 5000, body 5001;
numbers 3 to 4999 are reserved for extensions). There is no generated code:
the descriptor is built here from the field table, and the protobuf runtime
parses each message. A message is first tried as gzip; if gunzip or parsing
fails, the original bytes are parsed. A message that still fails, or that
lacks a required field, is a decode error.
"""

from __future__ import annotations

import gzip

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

from rotorcast.config import METRIC_TYPES

_F = descriptor_pb2.FieldDescriptorProto

# (number, name, type, label) for each message; label "req", "opt" or "rep".
_METRIC_FIELDS = [
    (1, "name", _F.TYPE_STRING, "req"),
    (2, "type", _F.TYPE_ENUM, "req"),
    (3, "double_value", _F.TYPE_DOUBLE, "opt"),
    (4, "float_value", _F.TYPE_FLOAT, "opt"),
    (5, "long_value", _F.TYPE_INT64, "opt"),
    (6, "int_value", _F.TYPE_INT32, "opt"),
    (7, "bool_value", _F.TYPE_BOOL, "opt"),
    (8, "string_value", _F.TYPE_STRING, "opt"),
    (9, "bytes_value", _F.TYPE_BYTES, "opt"),
]
_POSITION_FIELDS = [
    (1, "latitude", _F.TYPE_DOUBLE, "req"),
    (2, "longitude", _F.TYPE_DOUBLE, "req"),
    (3, "altitude", _F.TYPE_DOUBLE, "opt"),
    (4, "precision", _F.TYPE_DOUBLE, "opt"),
    (5, "heading", _F.TYPE_DOUBLE, "opt"),
    (6, "speed", _F.TYPE_DOUBLE, "opt"),
    (7, "timestamp", _F.TYPE_INT64, "opt"),
    (8, "satellites", _F.TYPE_INT32, "opt"),
    (9, "status", _F.TYPE_INT32, "opt"),
]
_LABELS = {"req": _F.LABEL_REQUIRED, "opt": _F.LABEL_OPTIONAL, "rep": _F.LABEL_REPEATED}

METRIC_SLOTS = [name for _n, name, _t, _l in _METRIC_FIELDS[2:]]
POSITION_NAMES = [name for _n, name, _t, _l in _POSITION_FIELDS]


def _add_fields(msg, fields, type_names=None):
    type_names = type_names or {}
    for number, name, ftype, label in fields:
        f = msg.field.add()
        f.name, f.number, f.type, f.label = name, number, ftype, _LABELS[label]
        if name in type_names:
            f.type_name = type_names[name]


def _build_classes():
    fdp = descriptor_pb2.FileDescriptorProto()
    fdp.name = "rotorcast_payload.proto"
    fdp.package = "rotorcast"
    fdp.syntax = "proto2"
    payload = fdp.message_type.add()
    payload.name = "Payload"
    metric = payload.nested_type.add()
    metric.name = "Metric"
    enum = metric.enum_type.add()
    enum.name = "ValueType"
    for i, tname in enumerate(METRIC_TYPES):
        v = enum.value.add()
        v.name, v.number = tname, i
    _add_fields(metric, _METRIC_FIELDS, {"type": ".rotorcast.Payload.Metric.ValueType"})
    position = payload.nested_type.add()
    position.name = "Position"
    _add_fields(position, _POSITION_FIELDS)
    _add_fields(
        payload,
        [
            (1, "timestamp", _F.TYPE_INT64, "opt"),
            (2, "position", _F.TYPE_MESSAGE, "opt"),
            (5000, "metric", _F.TYPE_MESSAGE, "rep"),
            (5001, "body", _F.TYPE_BYTES, "opt"),
        ],
        {"position": ".rotorcast.Payload.Position", "metric": ".rotorcast.Payload.Metric"},
    )
    rng = payload.extension_range.add()
    rng.start, rng.end = 3, 5000
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    desc = pool.FindMessageTypeByName("rotorcast.Payload")
    return message_factory.GetMessageClass(desc)


Payload = _build_classes()


def _parse(raw: bytes):
    msg = Payload()
    msg.ParseFromString(raw)
    if not msg.IsInitialized():
        missing = msg.FindInitializationErrors()
        raise ValueError("missing required fields: " + ", ".join(missing))
    return msg


def decode(raw: bytes | None):
    """Decode one message: returns ``(payload, None)`` or ``(None, error text)``."""
    if raw is None:
        return None, "null message bytes"
    if is_gzip(raw):
        try:
            return _parse(gzip.decompress(raw)), None
        except Exception:
            pass
    try:
        return _parse(raw), None
    except Exception as exc:
        text = f"{type(exc).__name__}: {exc}".strip()
        return None, text if text else "undecodable payload"


def encode(timestamp, metrics, gzipped=False) -> bytes:
    """Encode a payload from a timestamp and ``(name, value)`` DOUBLE metrics.

    The inverse of :func:`decode` for the common case; replay tools and tests
    use it to turn stored readings back into messages.
    """
    msg = Payload()
    if timestamp is not None:
        msg.timestamp = int(timestamp)
    for name, value in metrics:
        m = msg.metric.add()
        m.name = name
        m.type = 0
        if value is not None:
            m.double_value = float(value)
    raw = msg.SerializeToString()
    if gzipped:
        raw = gzip.compress(raw, mtime=0)
    return raw


def is_gzip(raw: bytes | None) -> bool:
    """True when the bytes carry the gzip magic number."""
    return raw is not None and len(raw) >= 2 and raw[0] == 0x1F and raw[1] == 0x8B


__all__ = ["Payload", "decode", "encode", "is_gzip", "METRIC_SLOTS", "POSITION_NAMES"]
