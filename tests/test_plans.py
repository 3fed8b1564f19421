"""The physical plans have the shape the jobs rely on at scale."""

import re

from pyspark.sql import functions as F
from tallyspark.plans import bank_jobs, facts, ledger_jobs
from tallyspark.sources import snapshots as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_pass_the_current_row_step_into_the_scan(spark, small):
    # A tenant filter on the fact reaches the Parquet reader below the latest-load
    # aggregation; a balance filter must not, since it would change the latest row.
    plan = _plan(facts.account_fact(spark, small).where(F.col("tenant") == "0101"))
    assert "PushedFilters: [IsNotNull(tenant), EqualTo(tenant,0101)]" in plan


def test_metrics_run_without_python(spark, small):
    plan = _plan(bank_jobs.positive_balance_by_product_type(spark, small))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan


def test_reconciliation_needs_no_python_and_prunes_columns(spark, small):
    plan = _plan(ledger_jobs.unsettled_shipments(spark, small))
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<path:string,header:array<string>>" in plan


def test_attribute_filters_reach_the_stored_fact_scan(spark, small, tmp_path):
    wide = facts.wide_account_fact(spark, small)
    store = str(tmp_path / "wide")
    S.write_snapshots(wide, store)
    back = S.read_store(spark, store, facts.schema_of(wide))
    plan = _plan(back.where(F.col("birth.years").isin("1", "2", "5") & (F.col("data_dttm.month") == "12")))
    assert "birth.years" in plan.split("PushedFilters:")[1].split("]")[0]


def test_stored_facts_move_once_and_wide_rows_never(spark, small, monkeypatch):
    written = {}

    def write(df, path, **how):
        written[path.rsplit("/", 1)[-1]] = (_plan(df), how.get("arranged", False))
        S.write_snapshots(df, path, **how)

    monkeypatch.setattr(facts, "write_snapshots", write)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bank_jobs.widen_account_fact(spark, small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(written) == 4 and all(arranged for _, arranged in written.values())
    wide, _ = written.pop("w_dept_acc")
    assert all(len(re.findall(r"\bExchange ", plan)) == 1 for plan, _ in written.values())
    # Both sides of the join with customers, the topmost one, lie as they were dealt out.
    assert "SortMergeJoin" in wide.split("Exchange ", 1)[0]
    assert wide.count("shufflepartitionidpassthrough") == 2 and not re.search(r"hashpartitioning\([^)]*block", wide)


def test_wide_rows_are_those_of_the_plain_join(spark, tmp_path):
    # Made up for the test: one customer with most accounts, unknown and missing customers, a product without a match.
    n = F.col("id")
    snapshot = [F.format_string("t%d", n % 3).alias("tenant"), F.date_add(F.lit("2024-01-01").cast("date"), (n % 2).cast("int")).alias("work_date")]
    cust = F.when(n % 2 == 0, "big").when(n % 7 == 0, None).otherwise(F.format_string("c%d", n % 90))
    accounts = spark.range(3000).select(*snapshot, n.cast("string").alias("acc_no"), cust.alias("cust"), F.format_string("p%d", n % 5).alias("prd_no"))
    name = F.when(n < 6, "big").otherwise(F.format_string("c%d", (n / 6).cast("int")))
    customers = spark.range(480).select(*snapshot, name.alias("cust_no"), n.alias("sex"))
    products = spark.range(24).select(*snapshot, F.format_string("p%d", (n / 6).cast("int")).alias("prd_no"), n.alias("prd_type"))
    stored = facts.store_wide_account(accounts, customers, products, str(tmp_path))
    plain = facts.wide_account(accounts, customers, products)
    assert stored.columns == plain.columns and stored.count() == 3000
    assert stored.where("sex is not null").count() > 1500 and stored.where("sex is null").count() > 300
    assert stored.exceptAll(plain).count() == 0
    # Each snapshot is written by the few tasks whose blocks it touches, not by all eight.
    assert len(list(tmp_path.glob("w_dept_acc/*/*/*.parquet"))) <= 6 + 7
