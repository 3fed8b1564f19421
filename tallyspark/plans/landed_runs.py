"""Daily metrics kept current as extracts land.

Every calendar day on which rows land has a run. It redoes the metric for the
snapshots (tenant and business date) that those rows belong to, from all rows landed by
then, and leaves other stored snapshots alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.metrics import base_metric
from tallyspark.operators.star import DEFAULT_EXCLUDE
from tallyspark.plans.bank_jobs import POSITIVE_BALANCE_BY_PRODUCT_TYPE
from tallyspark.plans.facts import ACCOUNT, ACCOUNT_MAPPING, PRODUCT, PRODUCT_MAPPING, SCOPE, load_fact, table, wide_account
from tallyspark.session import new_run_dir
from tallyspark.sources import snapshots as S
from tallyspark.specs import Fact, Mapping, Metric

RUN = ("run_date", *SCOPE)


def touched_snapshots(extracts: Sequence[DataFrame]) -> DataFrame:
    """Which snapshots got rows on which day: run_date, tenant, work_date (as stored)."""
    landed = [e.select(F.to_date("loaded_at").alias("run_date"), *SCOPE).distinct() for e in extracts]
    out = landed[0]
    for more in landed[1:]:
        out = out.union(more)
    return out.distinct()


def _versions(extract: DataFrame, touched: DataFrame, fact: Fact, mapping: Mapping) -> DataFrame:
    """The fact's rows in the touched snapshots as each day's loads left them.

    ``run_date`` is the day on which a row landed, ``until`` that of its key's next load, if any.
    """
    landed = extract.join(touched.select(*SCOPE).distinct(), list(SCOPE), "left_semi").select(*extract.columns, F.to_date("loaded_at").alias("run_date"))
    key = extract.columns[dict(mapping.positions)[fact.key] - 1]
    later = Window.partitionBy(*SCOPE, key).orderBy(F.unix_date("run_date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return load_fact(landed.withColumn("until", F.min("run_date").over(later)), fact, mapping, scope=(*RUN, "until"))


def _holds(version: Callable[[str], Column], run_date: Column) -> Column:
    """Whether the run of a day sees a version as its key's latest."""
    return (version("run_date") <= run_date) & (version("until").isNull() | (version("until") > run_date))


def _seen(accounts: DataFrame, products: DataFrame, touched: DataFrame) -> DataFrame:
    """Wide account rows of the touched snapshots as each run sees them.

    Accounts meet all versions of their product at once. They are repeated for each run only after that, so that
    an aggregate takes the repeated rows up where they are made and none of them is shuffled.
    """
    added = [c for c in products.columns if c not in (*RUN, "until", PRODUCT.key, *DEFAULT_EXCLUDE)]
    versions = products.groupBy(*SCOPE, PRODUCT.key).agg(F.collect_list(F.struct("run_date", "until", *added)).alias("versions"))
    wide = wide_account(accounts, None, versions)
    runs = touched.select(F.col("run_date").alias("__run_date"), F.col("tenant").alias("__tenant"), F.to_date("work_date", "yyyyMMdd").alias("__work_date")).distinct()
    run_date = F.col("__run_date")
    same = [F.col(c) == F.col(f"__{c}") for c in SCOPE]
    seen = wide.join(F.broadcast(runs), [*same, _holds(F.col, run_date)])
    product = F.get(F.filter("versions", lambda v: _holds(v.getField, run_date)), F.lit(0))
    return seen.select(run_date.alias("run_date"), *SCOPE, *[f.name for f in ACCOUNT.fields], *[product.getField(c).alias(c) for c in added])


def run_landed(
    accounts: DataFrame,
    products: DataFrame,
    store: str,
    metric: Metric = POSITIVE_BALANCE_BY_PRODUCT_TYPE,
    run_dates: Sequence[date] | None = None,
    work_dates: Sequence[str] | None = None,
) -> DataFrame:
    """Run a metric of accounts with their products for each day on which rows landed.

    ``run_dates`` names the days to run, all by default. Given days must follow those
    run before; several are done together. ``work_dates`` (yyyyMMdd) limits the snapshots. Below
    ``store``, ``current`` holds each snapshot as its last run left it, and ``runs`` what each
    run computed. Returns the latter for these runs. Repeating a run changes nothing.
    """
    if work_dates is not None:
        accounts, products = (e.where(F.col("work_date").isin(list(work_dates))) for e in (accounts, products))
    touched = touched_snapshots([accounts, products])
    if run_dates is not None:
        touched = touched.where(F.col("run_date").isin(list(run_dates)))
    spark = accounts.sparkSession
    touched = S.stored(touched, new_run_dir(spark, "landed"))
    wide = _seen(_versions(accounts, touched, ACCOUNT, ACCOUNT_MAPPING), _versions(products, touched, PRODUCT, PRODUCT_MAPPING), touched)
    result = S.stored(base_metric(wide, metric, scope=RUN), new_run_dir(spark, "landed"))
    redone = touched.withColumn("work_date", F.to_date("work_date", "yyyyMMdd"))
    S.write_redone(result, f"{store}/runs", redone.select("run_date").distinct(), scope=("run_date",))
    runs = S.read_store(spark, f"{store}/runs", result.schema, result.columns)
    runs = runs.join(redone.select("run_date").distinct(), "run_date", "left_semi")
    last = redone.groupBy(*SCOPE).agg(F.max("run_date").alias("run_date"))
    S.write_redone(runs.join(last, list(RUN), "left_semi").drop("run_date"), f"{store}/current", last)
    return runs


def business_date_runs(spark: SparkSession, data_dir: str, work_dates: Sequence[str] | None = None) -> DataFrame:
    """Positive balance by product type as each day's run computed it, for the snapshots that the day's loads touched."""
    store = new_run_dir(spark, "landed")
    return run_landed(table(spark, data_dir, "acct_snap"), table(spark, data_dir, "prd_snap"), store, work_dates=work_dates)
