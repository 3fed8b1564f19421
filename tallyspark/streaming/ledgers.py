"""Reconciliation reports kept current while ledger files and lines stream in.

File listings and lines arrive as two streams, in any order: a line may come
before its file's header, and a settlement may come before or after the
shipment it clears. State is stored as Parquet, laid out so that a micro-batch
touches only what it changes:

* ``files/batch=<id>``: arrived file rows (one row per file, small);
* ``lines/pb=<path bucket>/batch=<id>``: arrived raw lines, bucketed by a hash of
  their path, so the lines of a file that arrives late are found by pruning;
* ``keyed/kb=<key bucket>/batch=<id>``: lines whose file has arrived, with their
  normalised order key, bucketed by a hash of the key (``kb=-1`` for no key);
* ``report/kb=<key bucket>``: the report rows of each key bucket.

A batch keys its new lines (and the earlier lines of files that just arrived),
then recomputes the report of the key buckets those lines fall in, using the
same operators as the batch jobs. Every line of one key lives in one bucket, so a
bucket's report depends on that bucket alone. One marker row per recomputed
bucket makes a bucket whose report became empty replace its old rows. Writes
overwrite the batch's own partitions, so a replayed batch leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators import ledger as L

FILES_SCHEMA = "path string, header array<string>"
LINES_SCHEMA = "path string, line_no int, cells array<string>"
_STATE_FILES = "path string, header array<string>, batch bigint"
_STATE_LINES = "path string, line_no int, cells array<string>, pb int, batch bigint"

# A report takes keyed lines (the output of ``ledger_lines`` for all ledgers, key
# column optional) and returns its rows, which include ``source_file`` and ``order_key``.
Report = Callable[[DataFrame], DataFrame]


def _key_bucket(key, buckets: int):
    return F.when(key.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def _path_bucket(path, buckets: int):
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _arrivals(spark: SparkSession, files_source: str, lines_source: str, per_batch: int | None) -> DataFrame:
    def stream(source: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if per_batch:
            reader = reader.option("maxFilesPerTrigger", per_batch)
        return reader.parquet(source)

    files = stream(files_source, FILES_SCHEMA).select(
        F.lit("file").alias("kind"), "path", "header", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    lines = stream(lines_source, LINES_SCHEMA).select(
        F.lit("line").alias("kind"), "path", F.lit(None).cast("array<string>").alias("header"), "line_no", "cells"
    )
    return files.unionByName(lines)


def _process(report: Report, store: str, key_buckets: int, path_buckets: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_files = batch.where(F.col("kind") == "file").select("path", "header")
        new_lines = batch.where(F.col("kind") == "line").select(
            "path", "line_no", "cells", _path_bucket(F.col("path"), path_buckets).alias("pb"), F.lit(batch_id).alias("batch")
        )
        new_files.write.mode("overwrite").parquet(f"{store}/files/batch={batch_id}")
        _overwrite(new_lines, f"{store}/lines", "pb", "batch")

        files = spark.read.schema(_STATE_FILES).parquet(f"{store}/files")
        # A file's first listing counts: when it is listed again, its lines are keyed already.
        files = files.groupBy("path").agg(F.min(F.struct("batch", "header")).alias("first")).select("path", "first.*")
        arrived = files.where(F.col("batch") == batch_id).select("path")
        buckets = [r.pb for r in arrived.select(_path_bucket(F.col("path"), path_buckets).alias("pb")).distinct().collect()]
        lines = spark.read.schema(_STATE_LINES).parquet(f"{store}/lines")
        # Lines of files that arrived now (from any batch), and this batch's lines of files known before.
        of_known_files = lines.where(F.col("batch") == batch_id).join(arrived, "path", "left_anti")
        fresh = of_known_files
        if buckets:
            fresh = fresh.unionByName(lines.where(F.col("pb").isin(buckets)).join(arrived, "path", "left_semi"))
        keyed = L.ledger_lines(files, fresh.select("path", "line_no", "cells"), None, require_key=False)
        keyed = keyed.withColumn("kb", _key_bucket(F.col("order_key"), key_buckets)).withColumn("batch", F.lit(batch_id))
        staging = f"{store}/_staging/batch={batch_id}"
        keyed.write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)
        touched = [r.kb for r in staged.select("kb").distinct().collect()]
        if not touched:
            return
        _overwrite(staged, f"{store}/keyed", "kb", "batch")
        state = spark.read.option("basePath", f"{store}/keyed").parquet(f"{store}/keyed").where(F.col("kb").isin(touched))
        rows = report(state.drop("kb", "batch"))
        rows = rows.withColumn("kb", _key_bucket(F.col("order_key"), key_buckets)).withColumn("_marker", F.lit(False))
        markers = spark.createDataFrame([(kb,) for kb in touched], "kb int").select(
            *[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes if c not in ("kb", "_marker")],
            "kb",
            F.lit(True).alias("_marker"),
        )
        _overwrite(rows.unionByName(markers), f"{store}/report", "kb")

    return handle


def start_ledger_stream(
    spark: SparkSession,
    files_source: str,
    lines_source: str,
    store: str,
    checkpoint: str,
    report: Report,
    files_per_batch: int | None = None,
    available_now: bool = True,
    key_buckets: int = 64,
    path_buckets: int = 16,
) -> StreamingQuery:
    """Start keeping ``report`` current as ledger files and lines arrive.

    ``files_source`` and ``lines_source`` are folders or glob paths where Parquet
    files of file rows and of line rows land.
    """
    writer = (
        _arrivals(spark, files_source, lines_source, files_per_batch)
        .writeStream.foreachBatch(_process(report, store, key_buckets, path_buckets))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The current report (rows of every key bucket, markers dropped)."""
    df = spark.read.schema(f"{schema}, _marker boolean, kb int").parquet(f"{store}/report")
    return df.where(~F.col("_marker")).drop("_marker", "kb")
