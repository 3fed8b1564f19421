"""Histories from snapshots: when each version of a row's attributes was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(snapshots: DataFrame, keys: Sequence[str], time: str, attributes: Sequence[str]) -> DataFrame:
    """One row per version: keys, ``valid_from``, ``valid_to``, attributes and ``snapshots``, its number of rows.

    A version lasts as long as no attribute differs from the snapshot before; null equals
    null. A snapshot without the key ends no version, and values that return after a change
    start a new one. ``snapshots`` has one row per key and time, so a key's window is
    no longer than the number of snapshots.
    """
    by_time = Window.partitionBy(*keys).orderBy(time)
    now = F.struct(*attributes)
    changed = snapshots.withColumn("_new", (~now.eqNullSafe(F.lag(now).over(by_time))).cast("int"))
    numbered = changed.withColumn("_version", F.sum("_new").over(by_time))
    found = numbered.groupBy(*keys, "_version").agg(
        F.min(time).alias("valid_from"), F.max(time).alias("valid_to"), F.first(now).alias("_now"), F.count(F.lit(1)).alias("snapshots")
    )
    return found.select(*keys, "valid_from", "valid_to", *[F.col("_now")[a].alias(a) for a in attributes], "snapshots")
