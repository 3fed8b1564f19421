"""Composites and facts from definition rows, and runs for what lands, on rows made up for the tests."""

from datetime import date, datetime

import pytest

from tallyspark.plans.composites import MetricResults, run_composite
from tallyspark.plans.facts import ACCOUNT, ACCOUNT_MAPPING, PRODUCT, PRODUCT_MAPPING, load_fact_from
from tallyspark.plans.landed_runs import _seen, _versions, run_landed, touched_snapshots
from tallyspark.session import new_run_dir
from tallyspark.specs import (
    DAILY, PERIOD, Composite, CompositeInput, Metric, Predicate, composites_from_tables, facts_from_tables,
)

MAY, JUNE = (Predicate("m", "month", "=", "5"),), (Predicate("m", "month", "=", "6"),)
DAY = Metric("*", "day", DAILY, "sales", "", ("shop",), (("amount", "sum"),))
METRICS = [
    DAY,
    Metric("*", "high", PERIOD, "day", "m", ("shop",), (("amount", "max"),), JUNE),
    Metric("*", "all", DAILY, "sales", "", (), (("amount", "sum"),)),
]


@pytest.fixture
def results(spark):
    rows = [("t", date(2024, m, d), shop, float(v)) for m, d, shop, v in [
        (5, 1, "a", 4), (5, 2, "a", 6), (6, 1, "a", 10), (6, 2, "a", 30), (6, 2, "a", 20), (6, 2, "b", 7), (6, 2, None, 1)]]
    sales = spark.createDataFrame(rows, "tenant string, work_date date, shop string, amount double")
    return MetricResults({"sales": sales}, METRICS, new_run_dir(spark, "test"))


def computed(results, *inputs, formulas):
    composite = Composite("c", tuple(formulas), tuple(inputs))
    rows = run_composite(composite, results, results.sources["sales"]).drop("tenant").collect()
    return sorted((r[0].month, r[0].day, *r[1:]) for r in rows)


def test_inputs_are_bound_to_the_work_date_their_own_period_or_a_given_one(results):
    inputs = CompositeInput("now", "day"), CompositeInput("june", "high"), CompositeInput("may", "high", MAY)
    got = computed(results, *inputs, formulas=[("x", "now.amount"), ("y", "june.amount"), ("z", "may.amount"), ("w", "now.amount / (may.amount - 6)")])
    assert got == [(5, 1, "a", 4, 50, 6, None), (5, 2, "a", 6, 50, 6, None), (6, 1, "a", 10, 50, 6, None), (6, 2, "a", 50, 50, 6, None)]


def test_a_composite_of_periods_has_a_row_for_every_date(results):
    got = computed(results, CompositeInput("june", "high"), formulas=[("y", "june.amount")])
    assert got == [(m, d, shop, v) for m, d in ((5, 1), (5, 2), (6, 1), (6, 2)) for shop, v in (("a", 50), ("b", 7))]


def test_inputs_that_group_differently_are_refused(results):
    with pytest.raises(ValueError, match="same grouping fields"):
        computed(results, CompositeInput("now", "day"), CompositeInput("total", "all"), formulas=[("x", "now.amount")])
    with pytest.raises(ValueError, match="only a period metric"):
        computed(results, CompositeInput("now", "day", MAY), formulas=[("x", "now.amount")])


def test_the_order_of_definition_rows_does_not_matter(spark):
    fields = [("c", 2, "b", "x.n"), ("c", 1, "z", "y.n"), ("d", 1, "k", "x.n"), ("c", 1, "z", "y.n")]
    inputs = [("c", "y", "m1"), ("c", "x", "m2"), ("d", "x", "m1")]
    filters = [("c", "x", "year", "=", "2024"), ("c", "x", "month", "=", "5")]

    def built(turn):
        return composites_from_tables(
            spark.createDataFrame(fields[::turn], "composite_name string, field_seq int, field_name string, field_exp string"),
            spark.createDataFrame(inputs[::turn], "composite_name string, alias string, index_name string"),
            spark.createDataFrame(filters[::turn], "composite_name string, alias string, field_name string, oper_name string, oper_value string"))

    period = Predicate("p0", "month", "=", "5"), Predicate("p1", "year", "=", "2024")
    assert built(1) == built(-1) == [
        Composite("c", (("z", "y.n"), ("b", "x.n")), (CompositeInput("x", "m2", period), CompositeInput("y", "m1"))),
        Composite("d", (("k", "x.n"),), (CompositeInput("x", "m1"),))]


@pytest.mark.parametrize("turn", [1, -1])
def test_extracts_feed_one_fact_without_being_merged(spark, turn):
    fields = [("f", 1, "who", "String", None), ("f", 2, "sex", None, "Code"), ("f", 3, "n", "Int", None), ("f", 4, "none", "String", None)]
    mappings = [("f", "people", "who", 1), ("f", "people", "sex", 2), ("f", "orders", "who", 2), ("f", "orders", "n", 3)]
    ((fact, sources),) = facts_from_tables(
        spark.createDataFrame(fields[::turn], "fact_name string, field_seq int, field_name string, value_type string, dimension string"),
        spark.createDataFrame(mappings[::turn], "fact_name string, source_name string, field_name string, position int"))
    t1, t2, scope = datetime(2024, 1, 2), datetime(2024, 1, 3), "tenant string, work_date string, loaded_at timestamp"
    people = [("ann", None, "t", "20240101", t1), ("bo", "1", "t", "20240101", t1), ("bo", "2", "t", "20240101", t2)]
    orders = [("o1", "bo", "7", "t", "20240101", t1), ("o2", "bo", "x", "t", "20240101", t1), ("o1", "bo", "7", "t", "20240101", t1)]
    extracts = {"people": spark.createDataFrame(people, f"no string, sex string, {scope}"), "orders": spark.createDataFrame(orders, f"id string, buyer string, n string, {scope}")}
    got = load_fact_from(extracts, fact, sources)
    assert got.columns == ["tenant", "work_date", "who", "sex", "n", "none"]
    rows = [(r.who, r.sex and r.sex.value, r.n, r.none) for r in got.collect()]
    assert sorted(rows, key=str) == [("ann", "", None, None), ("bo", "2", None, None), ("bo", None, 7, None), ("bo", None, None, None)]


def test_runs_redo_only_what_landed_and_empty_what_a_correction_empties(spark):
    def account(no, bal, day, landed):
        return no, bal, "c", "p", None, "t", day, datetime(2024, 12, landed, 23)

    accounts = spark.createDataFrame(
        [account("1", 100.0, "20241201", 2), account("1", 80.0, "20241201", 9), account("2", 5.0, "20241202", 2), account("2", -5.0, "20241202", 5)],
        "acc_no string, bal double, cust_no string, prd_no string, dttm string, tenant string, work_date string, loaded_at timestamp")
    products = spark.createDataFrame(
        [("p", "A", "1", None, None, "t", d, datetime(2024, 12, 2)) for d in ("20241201", "20241202")],
        "prd_no string, prd_type string, dh_flag string, duration string, dttm string, tenant string, work_date string, loaded_at timestamp")
    whole, daily = new_run_dir(spark, "test"), new_run_dir(spark, "test")

    def rows(df):
        return sorted((r.run_date.day, r.work_date.day, r.prd_type_value, r.bal) for r in df.collect())

    expected = [(2, 1, "A", 100.0), (2, 2, "A", 5.0), (9, 1, "A", 80.0)]
    assert rows(run_landed(accounts, products, whole)) == expected
    for day in (2, 5, 9, 9):  # one run after the other, the last one repeated
        got = rows(run_landed(accounts, products, daily, run_dates=[date(2024, 12, day)]))
        assert got == [r for r in expected if r[0] == day]
    for store in (whole, daily):
        stored = spark.read.schema("bal double, prd_type_value string, tenant string, work_date date").parquet(f"{store}/current")
        assert [(r.work_date.day, r.prd_type_value, r.bal) for r in stored.collect()] == [(1, "A", 80.0)]
    assert rows(run_landed(accounts, products, new_run_dir(spark, "test"), work_dates=["20241202"])) == [(2, 2, "A", 5.0)]


def test_runs_see_the_product_of_their_day_and_shuffle_no_repeated_accounts(spark):
    columns = "tenant string, work_date string, loaded_at timestamp"
    accounts = spark.createDataFrame(
        [(str(n), 1.0, "c", p, None, "t", "20241201", datetime(2024, 12, 2)) for n, p in enumerate("pppq")],
        f"acc_no string, bal double, cust_no string, prd_no string, dttm string, {columns}")
    products = spark.createDataFrame(
        [("p", kind, "1", None, None, "t", "20241201", datetime(2024, 12, day, hour)) for day, hour, kind in [(3, 1, "A"), (5, 1, "B"), (5, 2, "C"), (5, 2, "C")]],
        f"prd_no string, prd_type string, dh_flag string, duration string, dttm string, {columns}")
    got = run_landed(accounts, products, new_run_dir(spark, "test"))
    assert sorted((r.run_date.day, r.prd_type_value or "", r.bal) for r in got.collect()) == [(2, "", 4.0), (3, "", 1.0), (3, "A", 3.0), (5, "", 1.0), (5, "C", 3.0)]

    touched = touched_snapshots([accounts, products])
    seen = _seen(_versions(accounts, touched, ACCOUNT, ACCOUNT_MAPPING), _versions(products, touched, PRODUCT, PRODUCT_MAPPING), touched)
    plan = seen._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert seen.count() == 12 and "Join" in plan[1] and "__run_date" in plan[1]  # accounts are repeated by the last join
    assert "BroadcastHashJoin" in plan[1]
