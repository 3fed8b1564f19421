"""Laws that hold whatever the data: restarts, reruns, tenant isolation, row balance."""

import tempfile

from pyspark.sql import functions as F

from oracle import  same_rows, spark_rows
from tallyspark.operators import ledger as L
from tallyspark.plans import bank_jobs, facts
from tallyspark.sources import snapshots as S


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tally-test-")


def test_rewriting_snapshots_changes_nothing_and_empty_replace_clears(spark, small):
    store = f"{_scratch()}/acct"
    accounts = facts.account_fact(spark, small)
    S.write_snapshots(accounts, store)
    schema = facts.schema_of(accounts)
    before = S.read_store(spark, store, schema).count()
    S.write_snapshots(accounts, store)
    assert S.read_store(spark, store, schema).count() == before
    day = accounts.where((F.col("tenant") == "0205") & (F.col("work_date") == F.to_date(F.lit("20241215"), "yyyyMMdd")))
    dropped = day.count()
    S.replace_snapshot(accounts.limit(0), store, {"tenant": "0205", "work_date": "2024-12-15"})
    assert S.read_store(spark, store, schema).count() == before - dropped
    assert S.snapshot_scan(spark, store, schema, "0205", "20241215").count() == 0


def test_tenants_do_not_affect_each_other(spark, small):
    full = bank_jobs.positive_balance_by_product_type(spark, small).where(F.col("tenant") == "0318")
    alone = bank_jobs.base_metric(
        facts.wide_account(
            facts.account_fact(spark, small).where(F.col("tenant") == "0318"), None, facts.product_fact(spark, small)
        ),
        bank_jobs.POSITIVE_BALANCE_BY_PRODUCT_TYPE,
    )
    ok, msg = same_rows(spark_rows(alone), spark_rows(full))
    assert ok, msg


def test_daily_sums_add_up_to_the_direct_sum(spark, small):
    daily = bank_jobs.positive_balance_by_product_type(spark, small)
    by_date = daily.groupBy("tenant", "work_date").agg(F.sum("bal").alias("s"))
    direct = facts.account_fact(spark, small).where(F.col("bal") > 0).groupBy("tenant", "work_date").agg(F.sum("bal").alias("s"))
    ok, msg = same_rows(spark_rows(by_date), spark_rows(direct))
    assert ok, msg


def test_star_join_on_unique_keys_keeps_row_count(spark, small):
    accounts = facts.account_fact(spark, small)
    assert facts.wide_account(accounts, facts.customer_fact(spark, small), facts.product_fact(spark, small)).count() == accounts.count()


def test_matched_plus_unmatched_lines_equal_all_lines(spark, small):
    files, lines = facts.table(spark, small, "ledger_files"), facts.table(spark, small, "ledger_lines")
    ship, settle = L.ledger_lines(files, lines, L.SHIP), L.ledger_lines(files, lines, L.SETTLE)
    flagged = L.flag_matched(ship, L.distinct_keys(settle), flag="settled")
    assert flagged.where("settled").count() + L.unsettled(ship, settle).count() == ship.count()


def test_single_pass_batch_stores_what_each_metric_computes_alone(spark, small):
    from tallyspark.operators.metrics import base_metric
    from tallyspark.plans import metric_runs
    from tallyspark.specs import DAILY

    sources = metric_runs._sources(facts.account_fact(spark, small), facts.customer_fact(spark, small), facts.product_fact(spark, small))
    metrics = metric_runs._definitions(spark, small, DAILY)
    stored = metric_runs.run_metric_batch(sources, metrics, f"{_scratch()}/metrics")
    assert len(stored) >= 7
    for m, path in stored:
        direct = base_metric(sources[m.source].where(F.col("tenant") == m.tenant), m)
        back = S.read_store(spark, path, facts.schema_of(direct)).where(F.col("tenant") == m.tenant)
        ok, msg = same_rows(spark_rows(back.select(*direct.columns)), spark_rows(direct))
        assert ok, f"{m.name}: {msg}"
