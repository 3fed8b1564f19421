"""Jobs without an exact SQL statement: error bounds, findings and export laws."""

from pyspark.sql import functions as F

from tallyspark.operators import ledger as L
from tallyspark.plans import bank_jobs, facts, ledger_jobs


def test_distinct_orders_per_supplier_within_five_percent(spark, small):
    est = {r.supplier: r.orders_est for r in ledger_jobs.approx_distinct_orders_by_supplier(spark, small).collect()}
    ship = L.ledger_lines(facts.table(spark, small, "ledger_files"), facts.table(spark, small, "ledger_lines"), L.SHIP)
    for r in ship.groupBy("supplier").agg(F.count_distinct("order_key").alias("n")).collect():
        assert abs(est[r.supplier] - r.n) <= 0.05 * r.n


def test_stacked_shipments_have_every_header_column(spark, small):
    stacked = ledger_jobs.stacked_shipments(spark, small)
    files = L.read_files(facts.table(spark, small, "ledger_files"), L.SHIP)
    names = {h for r in files.collect() for h in r.header}
    assert names <= set(stacked.columns)
    lines = facts.table(spark, small, "ledger_lines").join(files.select("path"), "path", "left_semi")
    assert stacked.count() == lines.count()


def test_named_predicates_count_within_the_boolean_filter(spark, small):
    named = {(r.tenant_no, r.index_name, r.work_date): r.matched
             for r in bank_jobs.named_predicate_counts(spark, small).where("filter_name = 'f_pos'").collect()}
    passed = {(r.tenant_no, r.index_name, r.work_date): r.passed for r in bank_jobs.boolean_filter_counts(spark, small).collect()}
    # Metrics filtered by f_pos alone pass exactly the rows f_pos matches.
    keys = [k for k in named if k[1] in ("bal_by_prd_type", "acc_cnt_by_sex")]
    assert keys
    for key in keys:
        assert named[key] == passed[key]


def test_calendar_filters_choose_the_dates_of_their_periods(spark, small):
    found = bank_jobs.calendar_filter_dates(spark, small).where("index_name = 'bal_by_prd_type_dec'").collect()
    days = facts.table(spark, small, "acct_snap").select("tenant", "work_date").distinct().collect()
    december = {(d.tenant, d.work_date) for d in days if d.work_date.startswith("202412")}
    assert found and {r.tenant_no for r in found} <= {t for t, _ in december}
    assert {(r.tenant_no, r.work_date.strftime("%Y%m%d")) for r in found} == {d for d in december if d[0] in {r.tenant_no for r in found}}
