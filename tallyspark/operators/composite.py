"""Composite metrics: formulas over metrics aligned on their common dimensions.

Inputs are keyed by alias, so the same metric can appear twice (today against a
month, this year against last year). They are inner-joined on their dimensions: a
group missing from any input, or with a null key, drops out. Formulas are Spark SQL
expressions over ``alias.field``; like stored formulas elsewhere they divide with
null on a zero divisor, so they are evaluated in a sibling session with ANSI
arithmetic off, which leaves the caller's session untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_metrics(inputs: Mapping[str, DataFrame], dimensions: Sequence[str]) -> DataFrame:
    """Inner-join the inputs on ``dimensions``.

    Each input's other columns are nested in a struct named by its alias, so the
    result has the dimensions and one struct per alias (``m1.bal``). Groups with a
    null dimension drop out, also when there is a single input.
    """
    dims = list(dimensions)
    joined = None
    for alias, df in inputs.items():
        missing = [d for d in dims if d not in df.columns]
        if missing:
            raise ValueError(f"input {alias} lacks dimensions {missing}")
        extra = [c for c in df.columns if c not in dims]
        nested = df.select(*dims, F.struct(*[F.col(c) for c in extra]).alias(alias)).dropna(subset=dims)
        joined = nested if joined is None else joined.join(nested, on=dims, how="inner")
    if joined is None:
        raise ValueError("a composite needs at least one input")
    return joined


def evaluate_formulas(
    aligned: DataFrame, dimensions: Sequence[str], formulas: Sequence[tuple[str, str]]
) -> DataFrame:
    """Select the dimensions and one column per ``(name, formula)``."""
    spark = aligned.sparkSession
    view = f"tally_composite_{uuid.uuid4().hex}"
    aligned.createOrReplaceGlobalTempView(view)
    lenient = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if lenient.conf.isModifiable(key):
            lenient.conf.set(key, value)
    lenient.conf.set("spark.sql.ansi.enabled", "false")
    src = lenient.table(f"global_temp.{view}")
    out = src.select(*dimensions, *[F.expr(f).alias(n) for n, f in formulas])
    # The result is analysed, so the view is no longer needed.
    lenient.catalog.dropGlobalTempView(view)
    return out


def composite(
    inputs: Mapping[str, DataFrame], dimensions: Sequence[str], formulas: Sequence[tuple[str, str]]
) -> DataFrame:
    """Align the inputs and evaluate the formulas; only listed columns are output."""
    return evaluate_formulas(align_metrics(inputs, dimensions), dimensions, formulas)
