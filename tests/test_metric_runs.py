"""Batches of stored metrics against their definitions."""
from tallyspark.plans import metric_runs
from tallyspark.plans.facts import account_fact, customer_fact, product_fact, table
from tallyspark.session import new_run_dir


def test_every_defined_daily_metric_is_computed_and_stored(spark, small):
    day = ["20241231"]
    customers = metric_runs.with_areas(customer_fact(spark, small, day))
    sources = metric_runs._sources(account_fact(spark, small, day), customers, product_fact(spark, small, day))
    metrics = metric_runs._definitions(spark, small, "1")
    stored = metric_runs.run_metric_batch(sources, metrics, f"{new_run_dir(spark, 'test')}/metrics")
    defined = table(spark, small, "metric_defs").where("index_type = '1'").select("tenant_no", "index_name")
    assert {(m.tenant, m.name) for m, _ in stored} == {tuple(r) for r in defined.collect()}


def test_dates_run_one_at_a_time_equal_one_run(spark, small):
    days = ["20241130", "20241231"]
    together = metric_runs.daily_metrics_run(spark, small, days).collect()
    store = new_run_dir(spark, "test")
    for day in days:
        apart = metric_runs.daily_metrics_run(spark, small, [day], store)
    assert {r.work_date.strftime("%Y%m%d") for r in together} == set(days)
    assert sorted(apart.collect()) == sorted(together)


def test_run_dates_reach_the_scan(spark, small):
    plan = account_fact(spark, small, ["20241231"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(work_date,20241231)" in plan.split("PushedFilters:")[1].split("]")[0]
