"""Running totals over sorted rows without sorting them in one task.

Rows are cut into ranges of the sort order, each range adds up its own rows, and
only one row per range and group is needed to carry the totals on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.config import work_dir
from rotorcast.sources.sinks import write_table


def in_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows``, stored, with ``range``: the number of the range of ``keys`` that a row is in.

    Rows with equal keys share a range, and later ranges hold greater keys.
    """
    ranged = rows.repartitionByRange(*keys).withColumn("range", F.spark_partition_id())
    return write_table(ranged, work_dir(rows.sparkSession, "sorted_ranges") + "/rows")


def running_totals(rows: DataFrame, value: str, amounts: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Add ``upto_<amount>``, the sum of an amount over all rows of the group up to this one, and ``next_<value>``.

    ``rows`` must have one row for each ``value`` of a group, and no NULL in either.
    ``next_<value>`` is the group's next greater value, NULL at its last.
    """
    ranged = in_ranges(rows, *groups, value)
    sums = ranged.groupBy("range", *groups).agg(F.min(value).alias("_first"), *(F.sum(a).alias(a) for a in amounts))
    order = Window.partitionBy(*groups or [F.lit(0)]).orderBy("range")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("range", *groups, F.lead("_first").over(order).alias("_after"), *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts))
    own = Window.partitionBy("range", *groups).orderBy(value)
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(carried, ["range", *groups]).select(
        *rows.columns,
        *((F.col(f"_{a}") + F.sum(a).over(upto)).alias(f"upto_{a}") for a in amounts),
        F.coalesce(F.lead(value).over(own), "_after").alias(f"next_{value}"),
    )
