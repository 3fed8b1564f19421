"""Current rows of a multi-load extract.

An extract may land the same snapshot more than once: exact repeats, and late
restated loads. For each key only the rows with the latest load time count, and
exact repeats count once. This is one window ranking on the key whose rank-one
filter Spark applies on each task before the shuffle, so repeats are collapsed
before data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_rows(
    df: DataFrame, keys: Sequence[str], loaded_at: str = "loaded_at", latest: bool = True
) -> DataFrame:
    """One row per key: the row with the greatest ``loaded_at`` (the smallest with ``latest=False``).

    Rows equal in key and load time are copies, so any one of them may stand for
    the key. The rank-one filter over the key window is planned with a group limit
    below the shuffle, so each task keeps one row per key before exchanging data.
    """
    order = F.col(loaded_at).desc() if latest else F.col(loaded_at).asc()
    window = Window.partitionBy(*keys).orderBy(order)
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def load_history(df: DataFrame, keys: Sequence[str], value: str, loaded_at: str = "loaded_at") -> DataFrame:
    """Per key, the first and last load with the value each carried.

    Output columns: keys, ``first_loaded_at``, ``last_loaded_at``, ``old_<value>``,
    ``new_<value>``.
    """
    first = F.min(F.struct(F.col(loaded_at).alias("t"), F.col(value).alias("v")))
    last = F.max(F.struct(F.col(loaded_at).alias("t"), F.col(value).alias("v")))
    return df.groupBy(*keys).agg(first.alias("_first"), last.alias("_last")).select(
        *keys,
        F.col("_first.t").alias("first_loaded_at"),
        F.col("_last.t").alias("last_loaded_at"),
        F.col("_first.v").alias(f"old_{value}"),
        F.col("_last.v").alias(f"new_{value}"),
    )
