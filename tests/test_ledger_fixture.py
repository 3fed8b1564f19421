"""A small ledger tree held as tables: key resolution, matching and reports.

All order numbers, suppliers and amounts below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.keys import normalize_key, parse_amount
from tallyspark.operators import ledger as L
from tallyspark.plans.ledger_jobs import carry_forward_open_items

FILES = [
    ("ship/acme/a.csv", ["订单号", "qty"]),
    ("ship/bolt/b.csv", ["qty", "订单编号"]),
    ("ship/bolt/c.xlsx", ["*:订单号", "note"]),
    ("ship/bolt/notes.csv", ["memo"]),
    ("ship/acme/no-settle.a.csv", ["订单号"]),
    ("ship/acme/~$a.csv", ["订单号"]),
    ("settle/s.csv", ["订单编号", "amount"]),
    ("claims/r.csv", ["订单号", "退款金额", "赔款金额"]),
]
LINES = [
    ("ship/acme/a.csv", 1, ["1001.0", "1"]),
    ("ship/acme/a.csv", 2, ["1002-1", "2"]),
    ("ship/acme/a.csv", 3, ["1002-2", "1"]),
    ("ship/bolt/b.csv", 1, ["5", "\t1003"]),
    ("ship/bolt/b.csv", 2, ["1", "1001"]),
    ("ship/bolt/b.csv", 3, ["9", None]),
    ("ship/bolt/c.xlsx", 1, ["007", "gift"]),
    ("ship/bolt/notes.csv", 1, ["hello"]),
    ("ship/acme/no-settle.a.csv", 1, ["9999"]),
    ("ship/acme/~$a.csv", 1, ["9999"]),
    ("settle/s.csv", 1, ["1001", "10"]),
    ("settle/s.csv", 2, ["1003", "50"]),
    ("settle/s.csv", 3, ["2000", "7"]),
    ("claims/r.csv", 1, ["1001", "5", "0"]),
    ("claims/r.csv", 2, ["1002-1", "0", "3"]),
    ("claims/r.csv", 3, ["1003", "0", "0"]),
    ("claims/r.csv", 4, ["3000", "1", None]),
]


@pytest.fixture(scope="module")
def tree(spark):
    files = spark.createDataFrame(FILES, "path string, header array<string>")
    lines = spark.createDataFrame(LINES, "path string, line_no int, cells array<string>")
    return files, lines


@pytest.fixture(scope="module")
def ship(tree):
    return L.ledger_lines(*tree, L.SHIP).cache()


@pytest.fixture(scope="module")
def settle(tree):
    return L.ledger_lines(*tree, L.SETTLE)


def test_file_filter_and_key_columns(tree):
    files, _ = tree
    read = {r.path: r.key_column for r in L.read_files(files).collect()}
    assert "ship/acme/no-settle.a.csv" not in read and "ship/acme/~$a.csv" not in read
    assert read["ship/bolt/notes.csv"] is None
    assert read["ship/bolt/c.xlsx"] == "*:订单号"


def test_collect_and_distinct_keys(ship):
    assert ship.count() == 7
    assert sorted(r.order_key for r in L.distinct_keys(ship).collect()) == ["007", "1001", "1002", "1003"]


def test_unsettled_and_unshipped(ship, settle):
    unsettled = sorted((r.source_file, r.source_row) for r in L.unsettled(ship, settle).collect())
    assert unsettled == [("ship/acme/a.csv", 2), ("ship/acme/a.csv", 3), ("ship/bolt/b.csv", 3), ("ship/bolt/c.xlsx", 1)]
    assert [r.order_key for r in L.unshipped(settle, ship).collect()] == ["2000"]


def test_claims_take_the_first_supplier(tree, ship):
    claims = L.ledger_lines(*tree, L.CLAIMS, require_key=False).select(
        "source_file", "source_row", "order_key", "cells", "header"
    )
    out = {r.order_key: r.supplier for r in L.claims_with_supplier(claims, ship).collect()}
    assert out == {"1001": "acme", "1002": "acme", "3000": None}


def test_unmatched_per_file(ship, settle):
    flagged = L.flag_matched(ship, L.distinct_keys(settle), flag="settled")
    summary = flagged.groupBy("source_file").agg(F.count_if(~F.col("settled")).alias("u"), F.count(F.lit(1)).alias("n"))
    got = {r.source_file: (r.u, r.n) for r in summary.collect()}
    assert got == {"ship/acme/a.csv": (2, 3), "ship/bolt/b.csv": (1, 3), "ship/bolt/c.xlsx": (1, 1)}


def test_open_items_carried_into_the_next_period(spark, ship, settle):
    open_now = L.unsettled(ship, settle).select("source_file", "source_row", "order_key", F.lit("202410").alias("month"))
    next_settle = spark.createDataFrame([("1002", "202411")], "order_key string, month string")
    no_new = open_now.limit(0)
    still = L.open_items_step(open_now, no_new, next_settle, "202411")
    assert sorted(r.order_key or "" for r in still.collect()) == ["", "007"]


@pytest.mark.parametrize(
    "raw,key",
    [("1001.0", "1001"), ("1001-2", "1001"), ("\t1003", "1003"), ("　1003 ", "1003"), ("2.41012E+17", "2"),
     ("007", "007"), ("", None), (" ", None), (None, None)],
)
def test_normalize_key(spark, raw, key):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(normalize_key(F.col("v"))).collect()[0][0] == key


@pytest.mark.parametrize("raw,value", [("12.5", 12.5), (" 0.00 ", 0.0), ("—", None), ("", None), (None, None), ("1e3", 1000.0)])
def test_parse_amount(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(parse_amount(F.col("v"))).collect()[0][0] == value


def test_open_items_of_months_between_periods_are_carried(spark, data_root):
    data = f"{data_root}/sf0.001"
    last = lambda df: sorted(tuple(r) for r in df.where("period = '202412'").select("source_file", "source_row").collect())
    assert last(carry_forward_open_items(spark, data, ("202410", "202412"))) == last(carry_forward_open_items(spark, data))
