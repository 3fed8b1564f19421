"""Metric runs: batches of stored daily metrics, period roll-ups, composites and backfills.

Stored layout below a run folder:

* ``facts/<fact>/tenant=/work_date=`` for facts and the wide account fact;
* ``metrics/<metric>/tenant=/work_date=`` for daily metrics;
* ``periods/<metric>/tenant=/period=<label>`` for period metrics;
* ``composites/<name>/tenant=/work_date=`` for composites.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tallyspark.functions.dimensions import AREA
from tallyspark.functions.predicates import period_label
from tallyspark.operators.composite import composite
from tallyspark.operators.current import current_rows
from tallyspark.operators.metrics import base_metric, metric_condition, period_metric
from tallyspark.plans.bank_jobs import chosen_snapshot_dates
from tallyspark.plans.facts import (
    ACCOUNT,
    CUSTOMER,
    PRODUCT,
    WIDE_ACCOUNT,
    account_fact,
    customer_fact,
    load_and_store,
    product_fact,
    schema_of,
    store_wide_account,
    table,
    wide_account,
)
from tallyspark.session import new_run_dir
from tallyspark.sources import snapshots as S
from tallyspark.specs import DAILY, PERIOD, Metric, Predicate, metrics_from_tables, output_name


_LOG = logging.getLogger(__name__)


def _definitions(spark: SparkSession, data_dir: str, metric_type: str | None = None) -> list[Metric]:
    return metrics_from_tables(
        table(spark, data_dir, "metric_defs"),
        table(spark, data_dir, "metric_fields"),
        table(spark, data_dir, "metric_filters"),
        metric_type=metric_type,
    )


# Aggregates the single-pass batch computes from (sum, count, min, max) of a value.
_ONE_PASS = {"sum", "avg", "mean", "count", "min", "max"}


def _one_pass(m: Metric) -> bool:
    return bool(m.measures) and all(fn.strip().lower() in _ONE_PASS for _, fn in m.measures)


def one_pass_metrics(source: DataFrame, metrics: Sequence[Metric], scope: Sequence[str] = ("tenant", "work_date")) -> DataFrame:
    """All given metrics of one source in one scan and one shuffle.

    Each source row becomes one entry per (metric, measure) whose tenant and filter
    it passes (a global metric takes every row of its tenant, so each date keeps
    its row). Entries are grouped by scope, metric, measure and the metric's
    dimension values (as text), with sum, count, min and max of the value; the
    partial aggregation collapses them on each task before the shuffle.
    Output: scope, ``metric`` (index in ``metrics``), ``measure``, ``dims``
    (array of text), ``n``, ``total``, ``low``, ``high``.
    """
    entries = []
    for i, m in enumerate(metrics):
        cond = metric_condition(m)
        tenant_ok = F.col("tenant") == F.lit(m.tenant)
        passes = tenant_ok if cond is None else tenant_ok & F.coalesce(cond, F.lit(False))
        keep = tenant_ok if not m.dimensions else passes
        dims = F.array(*[F.col(d.strip()).cast("string") for d in m.dimensions]) if m.dimensions else F.array().cast("array<string>")
        for j, (f, fn) in enumerate(m.measures):
            value = F.col(f.strip())
            value = F.when(value.isNotNull(), F.lit(1.0)) if fn.strip().lower() == "count" else value.cast("double")
            if not m.dimensions and cond is not None:
                value = F.when(passes, value)
            entry = F.struct(F.lit(i).alias("metric"), F.lit(j).alias("measure"), dims.alias("dims"), value.alias("value"))
            entries.append(F.when(keep, entry))
    exploded = source.select(*scope, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return exploded.groupBy(*scope, "e.metric", "e.measure", "e.dims").agg(
        F.count("e.value").alias("n"),
        F.sum("e.value").alias("total"),
        F.min("e.value").alias("low"),
        F.max("e.value").alias("high"),
    )


def _typed(long: DataFrame, source: DataFrame, i: int, m: Metric, scope: Sequence[str]) -> DataFrame:
    """One metric's rows of the single-pass result, with its own columns and types."""
    rows = long.where(F.col("metric") == i)
    dim_types = {d: source.select(F.col(d.strip())).schema.fields[0].dataType for d in m.dimensions}
    measures = []
    for j, (_, fn, name) in enumerate(m.outputs):
        fn = fn.strip().lower()
        pick = {
            "sum": F.col("total"),
            "count": F.coalesce(F.col("total"), F.lit(0.0)).cast("bigint"),
            "min": F.col("low"),
            "max": F.col("high"),
        }.get(fn, F.col("total") / F.col("n"))
        measures.append(F.max(F.when(F.col("measure") == j, pick)).alias(name))
    wide = rows.groupBy(*scope, "dims").agg(*measures)
    source_types = dict(source.dtypes)
    out = wide.select(
        *scope,
        *[F.col("dims")[k].cast(dim_types[d]).alias(output_name(d)) for k, d in enumerate(m.dimensions)],
        *[name for _, _, name in m.outputs],
    )
    # Measures keep the type a direct aggregate would give: sums and extremes of the field's type.
    casts = []
    for f, fn, name in m.outputs:
        t = source_types.get(f.strip())
        if fn.strip().lower() in ("min", "max", "sum") and t in ("int", "bigint", "smallint"):
            casts.append(F.col(name).cast("bigint" if fn.strip().lower() == "sum" else t).alias(name))
        else:
            casts.append(F.col(name))
    return out.select(*scope, *[output_name(d) for d in m.dimensions], *casts)


def run_metric_batch(
    sources: dict[str, DataFrame], metrics: Iterable[Metric], root: str, rerun: bool = False
) -> list[tuple[Metric, str]]:
    """Compute and store daily metrics, reading each source once.

    Per source, metrics whose aggregates are sum, avg, count, min or max are
    computed together by :func:`one_pass_metrics`; that small result is kept in
    memory while each metric is written. Other metrics (detail metrics, other
    aggregates) run on their own. Each metric is stored per tenant and date under
    ``root/<metric>``. A metric whose source is unknown or lacks one of its fields
    cannot run: it is logged as a warning and absent from the returned list. With
    ``rerun`` the root may hold earlier results; snapshots of the sources for which a
    metric has no rows any more are emptied.
    """

    def store(result: DataFrame, m: Metric, source: DataFrame) -> None:
        path = f"{root}/{m.name}"
        if rerun:
            S.write_redone(result, path, source.where(F.col("tenant") == m.tenant))
        else:
            S.write_snapshots(result, path)
        stored.append((m, path))

    by_source: dict[str, list[Metric]] = {}
    for m in metrics:
        if m.type == DAILY:
            by_source.setdefault(m.source, []).append(m)
    stored = []
    scope = ("tenant", "work_date")
    for source, ms in by_source.items():
        if source not in sources:
            _LOG.warning("metrics %s not computed: unknown source %s", [(m.tenant, m.name) for m in ms], source)
            continue
        df = sources[source]
        runnable = []
        for m in ms:
            try:
                base_metric(df.where(F.col("tenant") == m.tenant), m)
            except AnalysisException as error:
                _LOG.warning("metric %s of tenant %s not computed: %s", m.name, m.tenant, error.getCondition())
                continue
            runnable.append(m)
        together = [m for m in runnable if _one_pass(m)]
        if together:
            long = one_pass_metrics(df, together, scope).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for i, m in enumerate(together):
                    store(_typed(long, df, i, m, scope), m, df)
            finally:
                long.unpersist()
        for m in runnable:
            if m in together:
                continue
            store(base_metric(df.where(F.col("tenant") == m.tenant), m), m, df)
    return stored


def _read_metric_counts(spark: SparkSession, stored: Sequence[tuple[Metric, str]]) -> DataFrame:
    """Rows per stored metric snapshot: tenant, index_name, work_date, rows."""
    out = None
    for m, path in stored:
        schema = StructType.fromDDL("tenant string, work_date date")
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
        counts = df.where(F.col("tenant") == m.tenant).groupBy("tenant", "work_date").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select("tenant", F.lit(m.name).alias("index_name"), "work_date", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def with_areas(customers: DataFrame) -> DataFrame:
    """Customers whose ``org`` also has its code's province, city and county, for metrics grouped by them."""
    org, areas = F.col("org"), AREA.expand(F.col("org.value"))
    for name in AREA.attribute_names:
        org = org.withField(name, areas.getField(name))
    return customers.withColumn("org", org)


def _sources(accounts: DataFrame, customers: DataFrame, products: DataFrame, wide: DataFrame | None = None):
    return {
        WIDE_ACCOUNT: wide if wide is not None else wide_account(accounts, customers, products),
        ACCOUNT.name: accounts,
        "w_cust_info": customers,
        CUSTOMER.name: customers,
        PRODUCT.name: products,
    }


def metric_batch(
    spark: SparkSession, data_dir: str, work_dates: Sequence[str] | None = None, store: str | None = None
) -> DataFrame:
    """Every tenant's daily metrics, stored; returns rows per stored snapshot.

    ``work_dates`` (yyyyMMdd) limits the run to some business dates. ``store`` names the folder of earlier runs: their
    other dates stay and are listed as well. By default all dates go to a new folder.
    """
    customers = with_areas(customer_fact(spark, data_dir, work_dates))
    sources = _sources(account_fact(spark, data_dir, work_dates), customers, product_fact(spark, data_dir, work_dates))
    root = f"{store or new_run_dir(spark, 'metrics')}/metrics"
    stored = run_metric_batch(sources, _definitions(spark, data_dir, DAILY), root, rerun=store is not None)
    return _read_metric_counts(spark, stored)


def metric_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every daily metric's stored snapshot on every date of its source, 0 included."""
    accounts, products = account_fact(spark, data_dir), product_fact(spark, data_dir)
    customers = with_areas(customer_fact(spark, data_dir))
    root = new_run_dir(spark, "metrics")
    stored = run_metric_batch(_sources(accounts, customers, products), _definitions(spark, data_dir, DAILY), root)
    # The wide account fact has the dates of the account fact.
    dated = _sources(accounts, customers, products, wide=accounts)
    expected = None
    for source in {m.source for m, _ in stored}:
        names = [F.when(F.col("tenant") == m.tenant, F.lit(m.name)) for m, _ in stored if m.source == source]
        days = dated[source].select("tenant", "work_date").distinct()
        days = days.withColumn("index_name", F.explode(F.array_compact(F.array(*names))))
        expected = days if expected is None else expected.unionByName(days)
    counted = expected.join(_read_metric_counts(spark, stored), ["tenant", "index_name", "work_date"], "left")
    return counted.select(F.col("tenant").alias("tenant_no"), "index_name", "work_date", F.coalesce("rows", F.lit(0)).alias("rows"))


def daily_metrics_run(
    spark: SparkSession, data_dir: str, work_dates: Sequence[str] | None = None, store: str | None = None
) -> DataFrame:
    """End to end: extracts to stored facts, the stored wide fact, then every daily metric.

    ``work_dates`` and ``store`` are those of :func:`metric_batch`; only the given dates' facts are read back.
    """
    run = store or new_run_dir(spark, "daily")

    facts = f"{run}/facts"

    def chosen(kept: DataFrame) -> DataFrame:
        if work_dates is None:
            return kept
        return kept.where(F.col("work_date").isin([datetime.strptime(d, "%Y%m%d").date() for d in work_dates]))

    accounts = chosen(load_and_store(spark, data_dir, ACCOUNT, facts, work_dates))
    customers = with_areas(chosen(load_and_store(spark, data_dir, CUSTOMER, facts, work_dates)))
    products = chosen(load_and_store(spark, data_dir, PRODUCT, facts, work_dates))
    wide = chosen(store_wide_account(accounts, customers, products, facts))
    sources = _sources(accounts, customers, products, wide)
    stored = run_metric_batch(sources, _definitions(spark, data_dir, DAILY), f"{run}/metrics", rerun=store is not None)
    return _read_metric_counts(spark, stored)


def _period_store(result: DataFrame, path: str, label: str) -> DataFrame:
    """Store a period result under its label and read it back by the label."""
    S.write_snapshots(result, path, scope=("tenant", "period"))
    back = S.read_store(result.sparkSession, path, result.schema)
    return back.where(F.col("period") == label)


DECEMBER_2024 = (Predicate("m_dec", "month", "=", "12"), Predicate("y_2024", "year", "=", "2024"))
POSITIVE_BALANCE_BY_PRODUCT_TYPE = Metric(
    "0101", "bal_by_prd_type", DAILY, "w_dept_acc", "f_pos", ("prd_type.value",), (("bal", "sum"),),
    (Predicate("f_pos", "bal", ">", "0"),),
)
DECEMBER_AVERAGE_BY_PRODUCT_TYPE = Metric(
    "0101", "bal_by_prd_type_dec", PERIOD, "bal_by_prd_type", "m_dec&y_2024", ("prd_type_value",), (("bal", "avg"),),
    DECEMBER_2024,
)


def december_average_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant 0101's December 2024 average of daily positive balance by product type.

    Only snapshots of the chosen dates are read. Their daily metric is stored per date, and the period metric under its period label.
    """
    daily, period = POSITIVE_BALANCE_BY_PRODUCT_TYPE, DECEMBER_AVERAGE_BY_PRODUCT_TYPE
    run = new_run_dir(spark, "period")
    dates = chosen_snapshot_dates(spark, data_dir, period)
    accounts = account_fact(spark, data_dir, dates).where(F.col("tenant") == period.tenant)
    wide = wide_account(accounts, None, product_fact(spark, data_dir, dates))
    daily_result = base_metric(wide, daily)
    path = f"{run}/metrics/{daily.name}"
    S.write_snapshots(daily_result, path)
    daily_back = S.read_store(spark, path, schema_of(daily_result))
    result = period_metric(daily_back.where(F.col("tenant") == period.tenant), period)
    return _period_store(result, f"{run}/periods/{period.name}", period_label(period.predicates))


def day_to_month_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sex group's balance on 2024-12-31 over its December 2024 average daily balance.

    Inputs are bound by period: the daily metric's 2024-12-31 snapshot and the
    period metric stored under its December label. The composite is stored for
    2024-12-31 per tenant.
    """
    run = new_run_dir(spark, "composite")
    m_day = Metric("*", "bal_by_sex", DAILY, "w_dept_acc", "", ("sex.value",), (("bal", "sum"),))
    m_month = Metric("*", "bal_by_sex_dec", PERIOD, "bal_by_sex", "m_dec&y_2024", ("sex_value",), (("bal", "avg"),), DECEMBER_2024)
    dates = chosen_snapshot_dates(spark, data_dir, m_month)
    wide = wide_account(account_fact(spark, data_dir, dates), customer_fact(spark, data_dir, dates), None)
    daily = base_metric(wide, m_day)
    S.write_snapshots(daily, f"{run}/metrics/{m_day.name}")
    stored_daily = S.read_store(spark, f"{run}/metrics/{m_day.name}", schema_of(daily))
    label = period_label(m_month.predicates)
    month = _period_store(period_metric(stored_daily, m_month), f"{run}/periods/{m_month.name}", label)
    day = stored_daily.where(F.col("work_date") == F.to_date(F.lit("20241231"), "yyyyMMdd")).drop("work_date")
    result = composite(
        {"m_day": day, "m_month": month.drop("period")},
        ["tenant", "sex_value"],
        [("day_bal", "m_day.bal"), ("month_avg_bal", "m_month.bal"), ("ratio", "m_day.bal / m_month.bal")],
    )
    path = f"{run}/composites/bal_day_to_month"
    S.write_snapshots(result.withColumn("work_date", F.to_date(F.lit("20241231"), "yyyyMMdd")), path)
    back = S.read_store(spark, path, schema_of(result.withColumn("work_date", F.to_date(F.lit("20241231"), "yyyyMMdd"))))
    return back.select("tenant", "sex_value", "day_bal", "month_avg_bal", "ratio")


# --- restartable backfill ----------------------------------------------------------------

_DONE_SCHEMA = "tenant string, work_date string"


def _completed(spark: SparkSession, progress: str) -> set[tuple[str, str]]:
    try:
        rows = spark.read.schema(_DONE_SCHEMA).parquet(progress).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {(r.tenant, r.work_date) for r in rows}


def daily_account_totals(extract: DataFrame) -> DataFrame:
    """Accounts and total balance per tenant and date over current rows."""
    cur = current_rows(extract, ["tenant", "work_date", "acc_no"])
    return cur.groupBy("tenant", F.to_date("work_date", "yyyyMMdd").alias("work_date")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("bal").alias("total_bal")
    )


def backfill_daily_totals(
    extract: DataFrame, store: str, dates_per_batch: int = 8, max_batches: int | None = None
) -> int:
    """Fill ``store`` with daily account totals, skipping snapshots already completed.

    Work goes in batches of snapshots. A batch is recorded in the progress log only
    after its results are committed, so a stop mid-batch leaves its snapshots
    unrecorded and the next run rewrites them whole (dynamic partition overwrite).
    Returns the number of batches run.
    """
    spark = extract.sparkSession
    progress = f"{store}/_progress"
    done = _completed(spark, progress)
    snapshots = sorted(
        (r.tenant, r.work_date) for r in extract.select("tenant", "work_date").distinct().collect()
    )
    pending = [s for s in snapshots if s not in done]
    batches = [pending[i : i + dates_per_batch] for i in range(0, len(pending), dates_per_batch)]
    if max_batches is not None:
        batches = batches[:max_batches]
    data = f"{store}/totals"
    for batch in batches:
        keys = [f"{t}|{d}" for t, d in batch]
        dates = sorted({d for _, d in batch})
        part = extract.where(F.col("work_date").isin(dates)).where(F.concat_ws("|", "tenant", "work_date").isin(keys))
        S.write_snapshots(daily_account_totals(part), data)
        spark.createDataFrame(batch, _DONE_SCHEMA).write.mode("append").parquet(progress)
    return len(batches)


TOTALS_SCHEMA = "accounts bigint, total_bal double, tenant string, work_date date"


def read_daily_totals(spark: SparkSession, store: str) -> DataFrame:
    return S.read_store(spark, f"{store}/totals", StructType.fromDDL(TOTALS_SCHEMA), ["tenant", "work_date", "accounts", "total_bal"])


def resumable_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily account totals for every snapshot, resuming from the progress log."""
    store = f"{new_run_dir(spark, 'backfill')}/daily_totals"
    backfill_daily_totals(table(spark, data_dir, "acct_snap"), store)
    return read_daily_totals(spark, store)
