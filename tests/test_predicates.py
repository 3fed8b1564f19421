"""Filter text turned into Spark expressions."""

from pyspark.sql import functions as F

from tallyspark.functions.predicates import combine, filter_names, period_label, predicate_sql, row_filter
from tallyspark.specs import Predicate


def test_names_are_trimmed_and_operators_become_sql():
    assert filter_names(" a & (b| c ) ") == ["a", "b", "c"]
    text = combine(" a & (b| c ) ", {"a": "(x > 1)", "c": "(y = 2)"})
    assert " ".join(text.split()) == "(x > 1) AND ((false) OR (y = 2))"
    assert combine("   ", {}) is None


def test_numeric_comparison_on_a_text_attribute_is_null_safe(spark):
    # An empty attribute compared with a number is no match, not an error.
    df = spark.createDataFrame([("35",), ("",), ("7",)], "ages string").select(F.struct("ages").alias("birth"))
    cond = row_filter("old", {"old": Predicate("old", "birth.ages", ">", "30")})
    assert "try_cast" in predicate_sql(Predicate("old", "birth.ages", ">", "30"))
    assert [r.birth.ages for r in df.where(cond).collect()] == ["35"]


def test_period_label_with_a_missing_operator():
    preds = [Predicate("m", "month", "=", "12"), Predicate("y", "year", "", "2024")]
    assert period_label(preds) == "x-x-month=12-x-year2024"
