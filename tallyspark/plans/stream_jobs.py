"""Streaming jobs run to completion over the tables of a data folder.

Each job streams its tables from the folder (the file source picks up the table's
Parquet file), processes everything available and stops; rerunning with the same
checkpoint would resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import ledger as L
from tallyspark.session import new_run_dir
from tallyspark.streaming import balances, ledgers

UNSETTLED_SCHEMA = "source_file string, source_row int, order_key string, cells array<string>"
CLAIMS_SCHEMA = "source_file string, source_row int, order_key string, refund double, compensation double, supplier string"


UNSETTLED_COLUMNS = ("source_file", "source_row", "order_key", "cells")
CLAIMS_COLUMNS = ("source_file", "source_row", "order_key", "refund", "compensation", "supplier")


def _with_key(keyed: DataFrame, ledger: str) -> DataFrame:
    return keyed.where((F.col("ledger") == ledger) & F.col("key_position").isNotNull())


def unsettled_report(keyed: DataFrame) -> DataFrame:
    """Unsettled shipment lines among keyed ledger lines."""
    return L.unsettled(_with_key(keyed, L.SHIP), _with_key(keyed, L.SETTLE)).select(*UNSETTLED_COLUMNS)


def claims_report(keyed: DataFrame) -> DataFrame:
    """Payable claims with their first shipper among keyed ledger lines."""
    claims = keyed.where(F.col("ledger") == L.CLAIMS)
    return L.claims_with_supplier(claims, _with_key(keyed, L.SHIP)).select(*CLAIMS_COLUMNS)


def _table_source(data_dir: str, name: str) -> str:
    """A stream source path for a table stored as one Parquet file or as a folder of them."""
    return f"{data_dir}/{{{name}.parquet}}"


def daily_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily account totals maintained from the streamed account extract."""
    run = new_run_dir(spark, "balance_stream")
    schema = spark.read.parquet(f"{data_dir}/acct_snap.parquet").schema
    q = balances.start_daily_balance_stream(
        spark, _table_source(data_dir, "acct_snap"), f"{run}/store", f"{run}/checkpoint", schema
    )
    q.awaitTermination()
    return balances.read_totals(spark, f"{run}/store")


def _ledger_stream(spark: SparkSession, data_dir: str, job: str, report, schema: str) -> DataFrame:
    run = new_run_dir(spark, job)
    q = ledgers.start_ledger_stream(
        spark,
        _table_source(data_dir, "ledger_files"),
        _table_source(data_dir, "ledger_lines"),
        f"{run}/store",
        f"{run}/checkpoint",
        report,
    )
    q.awaitTermination()
    return ledgers.read_report(spark, f"{run}/store", schema)


def unsettled_shipments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsettled shipment lines kept current from streamed ledger files and lines."""
    return _ledger_stream(spark, data_dir, "unsettled_stream", unsettled_report, UNSETTLED_SCHEMA)


def claims_supplier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable claims attributed to suppliers from streamed ledger files and lines."""
    return _ledger_stream(spark, data_dir, "claims_stream", claims_report, CLAIMS_SCHEMA)
