"""Metrics: filtered aggregates of one day, and their roll-up over calendar periods.

A base metric filters its source with its boolean filter expression, groups by its
dimension fields and aggregates its measures with any one-argument SQL aggregate
named in the definition. It keeps the snapshot scope (tenant, date) as grouping
columns, so one plan computes every tenant and date at once with a partial
aggregation before the shuffle.

A period metric re-aggregates a stored daily metric over the dates chosen by its
calendar filter; the filter becomes a partition filter on the stored dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.predicates import calendar_filter, period_label, row_filter
from tallyspark.specs import Metric, output_name

DEFAULT_SCOPE = ("tenant", "work_date")


def metric_condition(metric: Metric) -> Column | None:
    """The metric's row filter, ``None`` when it has no expression."""
    return row_filter(metric.filter_exp, metric.predicate_map())


def _aggregate(fn: str, value: Column) -> Column:
    return F.call_function(fn.strip().lower(), value)


def base_metric(source: DataFrame, metric: Metric, scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """Compute a daily metric for every scope value (tenant and date) of ``source``.

    * Dimensions and measures: filter, then group by scope and dimensions.
    * Measures only: one row per scope value present in the source; rows failing the
      filter do not contribute, so an all-failing scope gets the aggregate of nothing.
    * No measures: a detail metric, the filtered projection; duplicates stay.

    Dotted fields address struct attributes and are output as ``sex_value``.
    """
    cond = metric_condition(metric)
    dims = [F.col(d.strip()).alias(output_name(d)) for d in metric.dimensions]
    scope_cols = [F.col(s) for s in scope]
    if not metric.measures:
        rows = source if cond is None else source.where(cond)
        return rows.select(*scope_cols, *dims)
    if not metric.dimensions:
        aggs = [
            _aggregate(fn, F.col(f.strip()) if cond is None else F.when(cond, F.col(f.strip()))).alias(name)
            for f, fn, name in metric.outputs
        ]
        return source.groupBy(*scope_cols).agg(*aggs)
    rows = source if cond is None else source.where(cond)
    aggs = [_aggregate(fn, F.col(f.strip())).alias(name) for f, fn, name in metric.outputs]
    return rows.groupBy(*scope_cols, *dims).agg(*aggs)


def period_metric(
    daily: DataFrame,
    metric: Metric,
    date_col: str = "work_date",
    scope: Sequence[str] = ("tenant",),
) -> DataFrame:
    """Aggregate a daily metric over the dates its calendar filter chooses.

    The filter chooses dates and never rows. Output: scope, ``period`` (the period
    label), dimensions and measures.
    """
    cond = calendar_filter(metric.filter_exp, metric.predicate_map(), date_col)
    label = period_label(metric.predicates)
    chosen = daily.where(cond)
    dims = [output_name(d) for d in metric.dimensions]
    aggs = [_aggregate(fn, F.col(output_name(f))).alias(name) for f, fn, name in metric.outputs]
    grouped = chosen.groupBy(*scope, *dims).agg(*aggs)
    return grouped.select(
        *scope, F.lit(label).alias("period"), *dims, *[name for _, _, name in metric.outputs]
    )

