"""Column expressions that read metric entries of a decoded payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorcast.config import FEATURES


def stored_value(metric: Column) -> Column:
    """The value the telemetry table stores for one metric entry.

    A DOUBLE entry's double value narrowed to float (out of float range gives
    infinity, NaN stays NaN); every other type reads the float slot, so INT32,
    INT64, BOOL, STRING and BYTES entries normally store NULL.
    """
    return F.when(metric["type"] == F.lit("DOUBLE"), metric["double_value"].cast("float")).otherwise(
        metric["float_value"]
    )


def scored_value(metrics: Column, name: str) -> Column:
    """The value the scorer reads for ``name``: the last entry with exactly that
    name, its double slot whatever the type tag, 0.0 when absent."""
    last = F.try_element_at(F.filter(metrics, lambda m: m["name"] == F.lit(name)), F.lit(-1))
    return F.coalesce(last["double_value"], F.lit(0.0))


def feature_columns(metrics: Column, names=FEATURES) -> list[Column]:
    """The six scored features of a payload's metric array, in vector order."""
    return [scored_value(metrics, n).alias(n) for n in names]


def is_scored_name(name: Column, names=FEATURES) -> Column:
    return name.isin(*names)
