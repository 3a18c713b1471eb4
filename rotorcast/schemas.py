"""Spark schemas of the stored tables and of the decoded payload."""

from __future__ import annotations

from pyspark.sql import types as T

POSITION_TYPE = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("satellites", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
    ]
)

METRIC_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("double_value", T.DoubleType()),
        T.StructField("float_value", T.FloatType()),
        T.StructField("long_value", T.LongType()),
        T.StructField("int_value", T.IntegerType()),
        T.StructField("bool_value", T.BooleanType()),
        T.StructField("string_value", T.StringType()),
        T.StructField("bytes_value", T.BinaryType()),
    ]
)

PAYLOAD_TYPE = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("position", POSITION_TYPE),
        T.StructField("metric", T.ArrayType(METRIC_TYPE)),
        T.StructField("body", T.BinaryType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

TELEMETRY = T.StructType(
    [
        T.StructField("millis", T.LongType()),
        T.StructField("motor_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.FloatType()),
    ]
)

STATE_PREDICTIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("motor_id", T.StringType()),
        T.StructField("millis", T.LongType()),
        T.StructField("state", T.DoubleType()),
    ]
)

MOTOR_STATE = T.StructType(
    [
        T.StructField("motor_id", T.StringType()),
        T.StructField("scheduled", T.BooleanType()),
        T.StructField("last_state", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("last_message", T.StringType()),
        T.StructField("as_of_millis", T.LongType()),
    ]
)

MODEL_NODES = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_node_id", T.IntegerType()),
        T.StructField("right_node_id", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("impurity", T.DoubleType()),
        T.StructField("info_gain", T.DoubleType()),
    ]
)

TRAINING_TEXT = T.StructType([T.StructField("value", T.StringType())])
