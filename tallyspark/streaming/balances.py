"""Daily account totals kept current while extract loads stream in.

Loads may land weeks after their business date and may restate an account's
balance for an earlier date. Each micro-batch is merged into a stored table of
current account rows partitioned by tenant and date:

1. the batch is reduced to its latest row per (tenant, date, account);
2. only the snapshots the batch touches are read from the store, merged with it
   (latest load wins, so a restatement replaces and never adds), staged, and
   written back by dynamic partition overwrite;
3. the totals of those snapshots are recomputed from the merged rows and replace
   their stored totals.

Every step is idempotent, so replaying a batch after a failure (the streaming
checkpoint replays the last uncommitted batch) leaves the same state: no double
counting on restart.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyspark.operators.current import current_rows
from tallyspark.sources import snapshots as S

KEYS = ["tenant", "work_date", "acc_no"]
ACCOUNTS_SCHEMA = "acc_no string, bal double, loaded_at timestamp_ntz, tenant string, work_date string"
TOTALS_SCHEMA = "accounts bigint, total_bal double, tenant string, work_date string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` before the first batch wrote it."""
    try:
        return S.read_store(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Merge one micro-batch of extract rows into the account and totals stores."""
    spark = batch.sparkSession
    rows = current_rows(batch.select("acc_no", "bal", "loaded_at", "tenant", "work_date"), KEYS)
    touched = [(r.tenant, r.work_date) for r in rows.select("tenant", "work_date").distinct().collect()]
    if not touched:
        return
    accounts = f"{store}/accounts"
    wanted = F.concat_ws("|", "tenant", "work_date").isin([f"{t}|{d}" for t, d in touched])
    merged = rows
    stored = _stored(spark, accounts, ACCOUNTS_SCHEMA)
    if stored is not None:
        merged = current_rows(stored.where(wanted).unionByName(rows), KEYS)
    staging = f"{store}/_staging/batch={batch_id}"
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(ACCOUNTS_SCHEMA).parquet(staging)
    S.write_snapshots(staged, accounts)
    totals = staged.groupBy("tenant", "work_date").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("bal").alias("total_bal")
    )
    S.write_snapshots(totals, f"{store}/totals")


def start_daily_balance_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    schema: StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over extract files landing in ``source`` (a folder or a glob path)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: merge_batch(df, store, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily totals: tenant, work_date (date), accounts, total_bal."""
    df = S.read_store(spark, f"{store}/totals", TOTALS_SCHEMA)
    return df.select("tenant", F.to_date("work_date", "yyyyMMdd").alias("work_date"), "accounts", "total_bal")
