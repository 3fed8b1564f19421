"""Composite metrics from definitions: bind every input to its date or period, align, compute and store.

A run stores what it computes below its root folder: daily metrics under
``metrics/<metric>/tenant=/work_date=``, period metrics under
``periods/<metric>/tenant=/period=<label>`` and composites under
``composites/<name>/tenant=/work_date=``. Each metric and period is computed once,
however many composites use it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.predicates import period_label
from tallyspark.operators.composite import align_metrics, evaluate_formulas
from tallyspark.operators.metrics import base_metric, period_metric
from tallyspark.plans.facts import SCOPE, schema_of
from tallyspark.sources import snapshots as S
from tallyspark.specs import DAILY, PERIOD, Composite, CompositeInput, Metric, output_name


class MetricResults:
    """Stored results of metrics, each computed when it is first needed.

    ``sources`` are the facts that daily metrics name, ``metrics`` the definitions by name.
    """

    def __init__(self, sources: Mapping[str, DataFrame], metrics: Iterable[Metric], root: str):
        self.sources, self.metrics, self.root = sources, {m.name: m for m in metrics}, root
        self.read: dict[str, DataFrame] = {}

    def daily(self, name: str) -> DataFrame:
        """All snapshots of a daily metric: tenant, work_date, grouping fields and measures."""
        path = f"{self.root}/metrics/{name}"
        if path not in self.read:
            metric = self.metrics[name]
            result = base_metric(self.sources[metric.source], metric)
            S.write_snapshots(result, path)
            self.read[path] = S.read_store(result.sparkSession, path, schema_of(result), result.columns)
        return self.read[path]

    def period(self, metric: Metric) -> DataFrame:
        """A period metric's result under its label: tenant, grouping fields and measures.

        Only the snapshots of its source that the calendar filter chooses are read.
        """
        label = period_label(metric.predicates)
        path, scope = f"{self.root}/periods/{metric.name}", ("tenant", "period")
        if f"{path}/{label}" not in self.read:
            result = period_metric(self.daily(metric.source), metric)
            S.write_snapshots(result, path, scope)
            self.read[f"{path}/{label}"] = S.read_store(result.sparkSession, path, result.schema)
        return self.read[f"{path}/{label}"].where(F.col("period") == label).drop("period")


def bound_metric(given: CompositeInput, metric: Metric) -> Metric:
    """The metric as a composite's input binds it: with the input's own period, if it sets one."""
    if not given.predicates:
        return metric
    if metric.type != PERIOD:
        raise ValueError(f"input {given.alias}: only a period metric has a period, and {metric.name} is a daily one")
    return replace(metric, filter_exp="&".join(p.name for p in given.predicates), predicates=given.predicates)


def run_composite(composite: Composite, results: MetricResults, work_dates: DataFrame) -> DataFrame:
    """Compute a composite for every tenant and date of ``work_dates``, store it and read it back.

    All inputs must have the same grouping fields. A group that any input lacks, or
    whose key is null, drops out.
    """
    metrics = {i.alias: bound_metric(i, results.metrics[i.metric]) for i in composite.inputs}
    groupings = {alias: sorted(map(output_name, m.dimensions)) for alias, m in metrics.items()}
    if not metrics or any(g != next(iter(groupings.values())) for g in groupings.values()):
        raise ValueError(f"the inputs of {composite.name} need the same grouping fields: {groupings}")
    dimensions = next(iter(groupings.values()))
    aligned = work_dates.select(*SCOPE).distinct()
    dated = {alias: results.daily(m.name) for alias, m in metrics.items() if m.type == DAILY}
    if dated:
        aligned = align_metrics(dated, [*SCOPE, *dimensions]).join(aligned, list(SCOPE), "left_semi")
    whole = {alias: results.period(m) for alias, m in metrics.items() if m.type == PERIOD}
    if whole:
        aligned = aligned.join(align_metrics(whole, ["tenant", *dimensions]), ["tenant", *(dimensions if dated else ())])
    result = evaluate_formulas(aligned, [*SCOPE, *dimensions], composite.formulas)
    path = f"{results.root}/composites/{composite.name}"
    S.write_snapshots(result, path)
    return S.read_store(work_dates.sparkSession, path, schema_of(result), result.columns)
