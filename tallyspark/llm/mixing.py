"""Mix sources to target weights by repeating documents.

The words of each source are counted, a target share of the total is set for it, and each of its documents is
taken ``floor(rate)`` times, once more with the fraction of the rate as probability. That choice comes from
a hash of the document's key, so reruns agree. All steps are DataFrame operations, and only one row for each
source passes through a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_SAME = "__source"


def word_count(text: str = "text") -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words to take from each source: ``sizes`` (source, source_size) with a ``target`` column.

    In code-point order, null last, sources weigh ``weights``, repeating. They share the total size, but none
    gets over ``most`` times its own; what it can't use is shared by the others in proportion to their weights.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cyclic = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", cyclic).withColumn("cap", most * F.col("source_size"))
    # Sources fill up in the order of cap / weight. A source is full if its share of what those before it leave exceeds its cap.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = weighed.withColumn("level", level).withColumn("turn", F.row_number().over(filling)).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    # The first source that doesn't fill up sets the level of all that don't.
    shared = F.min(F.when(~F.col("full"), F.struct("turn", "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17, **how) -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__copies``: how often the mix takes each.

    A source without words is taken once or not at all; it has no effect on the mix. Rows with the same key
    are treated alike. Documents with a null source are a source of their own.
    """
    sized = docs.withColumn("__size", word_count(text))
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum("__size").alias("source_size"))
    targets = source_targets(sizes, **how).select(F.col("source").alias(_SAME), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"))
    rate = F.when(F.col("__source_size") > 0, F.col("__target") / F.col("__source_size")).otherwise(F.lit(1.0))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    copies = (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")
    return sized.join(targets, F.col(source).eqNullSafe(F.col(_SAME)), "left").withColumn("__copies", copies).drop(_SAME)


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = with_copies(docs, **how).withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies"))))
    return taken.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        (F.col("__size") * F.col("__copies")).alias("taken"),
    )
