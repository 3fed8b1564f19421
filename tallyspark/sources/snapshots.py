"""Snapshot stores: tables partitioned by tenant and business date (or period).

Layout: ``<root>/<table>/tenant=<tenant>/work_date=<yyyy-MM-dd>/part-*.parquet``.
Partition columns are always read back with an explicit schema, so tenant ``0101``
keeps its leading zero and dates stay dates, and a tenant/date filter prunes the
listing to the selected folders before any file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_SCOPE = ("tenant", "work_date")

# Rows that one task takes, roughly, where snapshots are dealt out by position.
ROWS_PER_TASK = 250_000


def extract_scan(spark: SparkSession, path: str, tenant: str, work_date: str) -> DataFrame:
    """One tenant's staged extract for one business date, exactly as landed."""
    df = spark.read.parquet(path)
    return df.where((F.col("tenant") == tenant) & (F.col("work_date") == work_date))


def write_snapshots(
    df: DataFrame, path: str, scope: Sequence[str] = SNAPSHOT_SCOPE, arranged: bool = False
) -> None:
    """Write every snapshot in ``df``, replacing just the snapshots it contains.

    Dynamic partition overwrite leaves every other tenant and date untouched. The
    rebalance hint clusters rows by snapshot before the write, so each snapshot gets
    few files; adaptive execution splits a skewed snapshot (the largest tenant) over
    several tasks and merges small ones. With ``arranged``, each snapshot's rows already
    lie in few tasks, which write them without moving them again.
    """
    rows = df if arranged else df.hint("rebalance", *scope)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*scope)
        .parquet(path)
    )


def deal_by_position(
    stored: DataFrame,
    tables: Sequence[tuple[DataFrame, Column]],
    scope: Sequence[str] = SNAPSHOT_SCOPE,
    rows_per_task: int = ROWS_PER_TASK,
) -> list[DataFrame]:
    """Deal tables out to the same tasks by a key they share, each snapshot to few tasks.

    ``tables`` has each table with its key. Snapshots are lined up, each as long as its
    rows in ``stored``, and the hash of a row's key is its position in its snapshot. The
    line is cut into equal blocks, one for each task; ``block`` is added as a column.
    Joins on scope, ``block`` and key need no other shuffle, and their rows can be
    written ``arranged``. Rows of one key stay in one task.
    """
    total = max(1, stored.count())
    tasks = max(stored.sparkSession.sparkContext.defaultParallelism, -(-total // rows_per_task))
    # One row for each snapshot, so that a single task can add them up.
    counts = stored.groupBy(*scope).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = F.sum("_rows").over(Window.orderBy(*scope)) - F.col("_rows")
    stretches = F.broadcast(counts.withColumn("_ahead", ahead))
    out = []
    for df, key in tables:
        place = F.xxhash64(key)
        # Rows of snapshots that ``stored`` lacks are spread over the whole line.
        position = F.coalesce(F.col("_ahead") + F.pmod(place, "_rows"), F.pmod(place, F.lit(total)))
        block = F.floor(position / -(-total // tasks)).cast("int")
        placed = df.join(stretches, list(scope), "left").withColumn("block", block).drop("_rows", "_ahead")
        out.append(placed.repartitionById(tasks, "block"))
    return out


def write_redone(df: DataFrame, path: str, redone: DataFrame, scope: Sequence[str] = SNAPSHOT_SCOPE) -> None:
    """Replace every snapshot listed in ``redone`` by its rows in ``df``; others stay.

    ``df`` has rows of listed snapshots only and is read twice, so store it first if it
    is costly. A listed snapshot without rows is
    emptied, which dynamic overwrite alone would not do. Listed snapshots are few: one
    row for each tenant and date.
    """
    write_snapshots(df, path, scope)
    gone = redone.select(*scope).distinct().join(df.select(*scope).distinct(), list(scope), "left_anti")
    for row in gone.collect():
        replace_snapshot(df.limit(0), path, row.asDict())


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back, so that several uses compute it once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_dir(path: str, values: dict[str, str]) -> str:
    from urllib.parse import quote

    parts = "/".join(f"{k}={quote(str(v), safe=' ')}" for k, v in values.items())
    return f"{path}/{parts}"


def replace_snapshot(df: DataFrame, path: str, values: dict[str, str]) -> None:
    """Replace one snapshot folder with the rows of ``df`` (which may be empty).

    Writing to the folder itself clears stale rows even when the new snapshot is
    empty, which dynamic overwrite would not do.
    """
    df.drop(*values.keys()).write.mode("overwrite").parquet(snapshot_dir(path, values))


def read_store(
    spark: SparkSession, path: str, schema: StructType | str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a partitioned store with its declared schema (partition columns included)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def snapshot_scan(
    spark: SparkSession, path: str, schema: StructType, tenant: str, work_date: str
) -> DataFrame:
    """One stored snapshot; the tenant and date filters prune the folder listing."""
    df = read_store(spark, path, schema)
    return df.where((F.col("tenant") == tenant) & (F.col("work_date") == F.to_date(F.lit(work_date), "yyyyMMdd")))


def period_scan(spark: SparkSession, path: str, schema: StructType, tenant: str, dates: Column) -> DataFrame:
    """All of a tenant's stored snapshots whose date passes ``dates`` (a calendar filter)."""
    df = read_store(spark, path, schema)
    return df.where((F.col("tenant") == tenant) & dates)
