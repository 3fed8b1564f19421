"""Dimension attributes on hand-made values, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.dimensions import DEFAULT_DIMENSIONS, born_before_1970, decade


def _expand(spark, cls, values, as_of=None):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    dim = DEFAULT_DIMENSIONS.get(cls)
    col = dim.expand(F.col("v"), F.lit(as_of) if as_of else None)
    return [tuple(r[0]) for r in df.select(col).collect()]


def test_date_attributes(spark):
    rows = _expand(spark, "Dttm", ["20161116 09:45:12", "20160113 10:45:12", None, "2024-12-03 10:00:00", "20241301", "2016"])
    assert rows[0] == ("2016", "2", "4", "11", "16")
    assert rows[1] == ("2016", "1", "1", "1", "13")
    assert rows[2:] == [("",) * 5] * 4


def test_birth_attributes_as_of_a_date(spark):
    births = ["20001010", "20011010", "20021010", "20031010", "19870909", "19870908", " 19870908", "1987/09/08", None]
    rows = _expand(spark, "Birth", births, as_of="20160909")
    assert [r[0] for r in rows[:4]] == ["0", "1", "2", "3"]
    assert [r[1] for r in rows[:4]] == ["15", "14", "13", "12"]
    assert rows[4] == ("7", "28")
    assert rows[5] == ("7", "29")
    assert rows[6:] == [("", "")] * 3


def test_area_and_code(spark):
    assert _expand(spark, "Area", ["232222", "2322", "23222x", None]) == [("23", "22", "22")] + [("", "", "")] * 3
    assert _expand(spark, "Code", ["1", " 9", None]) == [("1",), (" 9",), ("",)]


def test_user_dimension_is_registered_beside_built_ins(spark):
    registry = DEFAULT_DIMENSIONS.register("BirthDecade", {"decade": decade, "pre1970": born_before_1970})
    assert "Dttm" in registry and "BirthDecade" in registry and "BirthDecade" not in DEFAULT_DIMENSIONS
    df = spark.createDataFrame([("19870909",), ("19650101",), ("bad",)], "v string")
    rows = [tuple(r[0]) for r in df.select(registry.expand("BirthDecade", F.col("v"))).collect()]
    assert rows == [("1980", "0"), ("1960", "1"), ("", "")]


@pytest.mark.parametrize("cls", [None, "", "Unknown"])
def test_unknown_class_passes_value_through(spark, cls):
    df = spark.createDataFrame([("x",)], "v string")
    assert df.select(DEFAULT_DIMENSIONS.expand(cls, F.col("v"))).collect()[0][0] == "x"
