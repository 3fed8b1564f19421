"""A few bank rows: facts, star join, metrics, composites and filters."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.predicates import calendar_filter, period_label, row_filter
from tallyspark.functions.dimensions import area_province
from tallyspark.operators.composite import composite
from tallyspark.operators.mapping import cast_declared
from tallyspark.operators.metrics import base_metric
from tallyspark.plans.facts import (
    ACCOUNT_MAPPING, ACCOUNT, CUSTOMER, CUSTOMER_MAPPING, PRODUCT, PRODUCT_MAPPING, load_fact, wide_account,
)
from tallyspark.specs import DAILY, Metric, Predicate

# Bank rows made up for the test: a customer with two accounts, and one account last used the year before.
LOADED = "2024-07-01 04:00:00"
ACCOUNTS = [
    ("A-01", 250.0, "K1", "P10", "20240612 08:15:00"),
    ("A-02", 100.5, "K2", "P10", "20231105 14:00:00"),
    ("A-03", 75.25, "K3", "P20", "20240301 09:30:00"),
    ("A-04", 40.0, "K1", "P20", "20240630 23:59:59"),
]
PRODUCTS = [("P10", "701", "1", None, "20240101 00:00:00"), ("P20", "702", "2", "24", "20240101 00:00:00")]
CUSTOMERS = [
    ("K1", "2", "110105", "19840701", "1", "20240630"),
    ("K2", "1", "310115", "19900515", "2", "20240630"),
    ("K3", "1", "440305", "20060101", "1", "20240630"),
]
SCOPE = ("0042", "20240630")


def _extract(spark, rows, ddl):
    full = [(*r, *SCOPE, LOADED) for r in rows]
    df = spark.createDataFrame(full, f"{ddl}, tenant string, work_date string, loaded_at string")
    return df.withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))


@pytest.fixture(scope="module")
def wide(spark):
    accounts = load_fact(_extract(spark, ACCOUNTS, "acc_no string, bal double, cust_no string, prd_no string, dttm string"), ACCOUNT, ACCOUNT_MAPPING)
    products = load_fact(_extract(spark, PRODUCTS, "prd_no string, prd_type string, dh_flag string, duration string, dttm string"), PRODUCT, PRODUCT_MAPPING)
    customers = load_fact(
        _extract(spark, CUSTOMERS, "cust_no string, sex string, org string, birth string, marriage string, dttm string"),
        CUSTOMER, CUSTOMER_MAPPING,
    )
    return wide_account(accounts, customers, products).cache()


def _sums(df, dim):
    return {r[dim]: round(r["bal"], 6) for r in df.collect()}


def test_star_join_matches_every_account(wide):
    rows = wide.collect()
    assert len(rows) == 4
    assert all(r.sex is not None and r.prd_type is not None for r in rows)
    assert {r.acc_no: r.birth.ages for r in rows} == {"A-01": "39", "A-02": "34", "A-03": "18", "A-04": "39"}


@pytest.mark.parametrize(
    "field,expected",
    [
        ("sex.value", {"1": 175.75, "2": 290.0}),
        ("prd_type.value", {"701": 350.5, "702": 115.25}),
        ("data_dttm.year", {"2023": 100.5, "2024": 365.25}),
    ],
)
def test_sum_of_balance_by_attribute(wide, field, expected):
    metric = Metric("0042", "m", DAILY, "w_dept_acc", "", (field,), (("bal", "sum"),))
    out = base_metric(wide, metric)
    assert _sums(out, field.replace(".", "_")) == expected


def test_composite_ratio_of_two_metrics(wide):
    m1 = base_metric(wide, Metric("0042", "m1", DAILY, "w", "", ("sex.value",), (("bal", "sum"),)))
    m2 = base_metric(wide, Metric("0042", "m2", DAILY, "w", "", ("sex.value",), (("acc_no", "count"),)))
    out = composite({"m1": m1, "m2": m2}, ["tenant", "work_date", "sex_value"], [("avg", "m1.bal / m2.acc_no")])
    assert {r.sex_value: round(r.avg, 6) for r in out.collect()} == {"1": 87.875, "2": 145.0}


@pytest.mark.parametrize("expression", ["p|q&r", "(p|q)&r", "p & gone | r", "((q))", "r&(p|(q&gone))|q&p"])
def test_filter_expressions_follow_their_truth_table(spark, expression):
    switches = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    rows = spark.createDataFrame(switches, "a int, b int, c int").select(F.struct("a").alias("s"), "b", "c")
    named = {"p": Predicate("p", "s.a", "=", "1"), "q": Predicate("q", "b", ">", "0"), "r": Predicate("r", "c", "in", "(1, 7)")}
    formula = expression.replace("&", " and ").replace("|", " or ")
    expected = [x for x in switches if eval(formula, dict(zip("pqr", x), gone=0))]
    assert sorted((x.s.a, x.b, x.c) for x in rows.where(row_filter(expression, named)).collect()) == expected


def test_undefined_filter_name_is_false_and_empty_expression_keeps_all(wide):
    only_undefined = Metric("0042", "d", DAILY, "w", "f_missing", ("acc_no",))
    assert base_metric(wide, only_undefined).count() == 0
    no_filter = Metric("0042", "d", DAILY, "w", "   ", ("acc_no",))
    assert base_metric(wide, no_filter).count() == 4


def test_global_metric_keeps_scope_rows_when_nothing_passes(wide):
    metric = Metric("0042", "g", DAILY, "w", "f_neg", (), (("bal", "sum"),), (Predicate("f_neg", "bal", "<", "0"),))
    rows = base_metric(wide, metric).collect()
    assert len(rows) == 1 and rows[0].bal is None


@pytest.mark.parametrize(
    "attribute,of",
    [("quarter", lambda d: (d.month + 2) // 3), ("halfYear", lambda d: 1 + (d.month > 6)), ("day", lambda d: d.day), ("month", lambda d: d.month), ("year", lambda d: d.year)],
)
def test_calendar_filters_choose_the_days_of_a_calendar(spark, attribute, of):
    start = date(2019, 12, 28)
    days = [start + timedelta(n) for n in range(400)]
    table = spark.createDataFrame([(d,) for d in days], "work_date date")
    for op, values, passes in [("=", [2], lambda v: v == 2), ("!=", [1], lambda v: v != 1), ("in", [2, 4, 2020], {2, 4, 2020}.__contains__), ("notin", [3, 2019], lambda v: v not in (3, 2019))]:
        chosen = calendar_filter("x", {"x": Predicate("x", attribute, op, ",".join(map(str, values)))})
        assert sorted(r[0] for r in table.where(chosen).collect()) == [d for d in days if passes(of(d))]


def test_period_labels_name_each_filtered_slot():
    assert period_label([]) == "x-x-x-x-x"
    assert period_label([Predicate("one", "quarter", "in", "1,3"), Predicate("two", "day", "!=", "31")]) == "day!=31-x-x-quarterin1,3-x"


def test_calendar_values_compare_as_integers(spark):
    df = spark.createDataFrame([("20240205",)], "d string").select(F.to_date("d", "yyyyMMdd").alias("work_date"))
    assert df.where(calendar_filter("m", {"m": Predicate("m", "month", "=", "02")})).count() == 1
    assert df.where(calendar_filter("m", {"m": Predicate("m", "month", "like", "2")})).count() == 0


def test_repeated_filter_rows_count_once(spark):
    from tallyspark.specs import build_metrics
    from pyspark.sql import Row

    # Metadata rows made up for the test, one filter row given twice.
    defs = [Row(tenant_no="t", index_name="m", index_type="1", source_name="w", filter_exp="f")]
    fields = [Row(tenant_no="t", index_name="m", field_name="bal", api_name="sum")] * 2
    filters = [Row(tenant_no="t", index_name="m", filter_name="f", field_name="bal", oper_name=">", oper_value="0")] * 2
    (metric,) = build_metrics(defs, fields, filters)
    assert len(metric.predicates) == 1 and metric.measures == (("bal", "sum"),)


def test_filter_values_may_hold_operators(spark):
    df = spark.createDataFrame([("A&B", "x|y"), ("A", "x|y"), ("A&B", "x")], "name string, kind string")
    preds = {"n": Predicate("n", "name", "=", "'A&B'"), "k": Predicate("k", "kind", "=", "'x|y'")}
    assert df.where(row_filter("n & k", preds)).count() == 1
    assert df.where(row_filter("n | k", preds)).count() == 3


def test_digit_texts_end_where_the_digits_do(spark):
    df = spark.createDataFrame([("110105",), ("110105\n",)], "c string")
    assert [r[0] for r in df.select(area_province(F.col("c"))).collect()][0] == "11"
    assert [r[0] for r in df.select(area_province(F.col("c"))).collect()][1] != "11"
    assert [r[0] for r in df.select(cast_declared(F.col("c"), "int")).collect()] == [110105, None]
