"""Plain specifications that drive the jobs.

Specs are frozen dataclasses. They hold names, positions and expressions only; the
data itself always stays in DataFrames. Metric specs can be built from the three
metadata tables (definitions, fields, filters) with :func:`metrics_from_tables`,
which collects those small tables to the driver.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame

# Metric types as stored in the definition table.
DAILY = "1"
PERIOD = "2"


@dataclass(frozen=True)
class Field:
    """One fact field: its declared type, dimension class and related fact."""

    name: str
    type: str = "String"
    dimension: str | None = None
    related: str | None = None


@dataclass(frozen=True)
class Fact:
    """An ordered list of fields; the first one is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no field {name}")


@dataclass(frozen=True)
class Mapping:
    """Which extract column (1-based position) feeds each fact field.

    A field mapped to ``None`` has no source and stays null. ``key`` is the position
    of the column that identifies the extract's rows, by default the one that feeds
    the fact's key.
    """

    source: str
    fact: str
    positions: tuple[tuple[str, int | None], ...]
    key: int | None = None


@dataclass(frozen=True)
class Predicate:
    """A named row filter ``field operator value``, as written in the metadata."""

    name: str
    field: str
    op: str
    value: str


@dataclass(frozen=True)
class Metric:
    """A metric definition.

    ``dimensions`` are grouping fields (a dotted name addresses a struct attribute)
    and ``measures`` are ``(field, aggregate)`` pairs. A metric without measures is a
    detail metric (a filtered projection). For a period metric the predicates are
    calendar filters that choose snapshot dates of its source metric.
    """

    tenant: str
    name: str
    type: str
    source: str
    filter_exp: str = ""
    dimensions: tuple[str, ...] = ()
    measures: tuple[tuple[str, str], ...] = ()
    predicates: tuple[Predicate, ...] = ()

    def predicate_map(self) -> dict[str, Predicate]:
        return {p.name.strip(): p for p in self.predicates}

    @property
    def outputs(self) -> tuple[tuple[str, str, str], ...]:
        """``(field, aggregate, column)`` of every measure.

        The column has the field's name. A field with several aggregates gives one
        column for each: ``bal_sum`` and ``bal_avg``.
        """
        uses = Counter(f.strip() for f, _ in self.measures)
        return tuple(
            (f, fn, output_name(f) + (f"_{fn.strip().lower()}" if uses[f.strip()] > 1 else "")) for f, fn in self.measures
        )


@dataclass(frozen=True)
class CompositeInput:
    """A metric under the alias that formulas use.

    A daily metric is bound to the composite's work date, a period metric to the
    period of its own filters. ``predicates`` choose another period for it.
    """

    alias: str
    metric: str
    predicates: tuple[Predicate, ...] = ()


@dataclass(frozen=True)
class Composite:
    """Formulas over aligned metrics: ``formulas`` are ``(column, expression)`` pairs."""

    name: str
    formulas: tuple[tuple[str, str], ...]
    inputs: tuple[CompositeInput, ...]


def output_name(field_name: str) -> str:
    """Column name of a metric field: ``sex.value`` becomes ``sex_value``."""
    return field_name.strip().replace(".", "_")


def metrics_from_tables(
    defs: DataFrame,
    fields: DataFrame,
    filters: DataFrame,
    tenant: str | None = None,
    metric_type: str | None = None,
) -> list[Metric]:
    """Build metric specs from the definition, field and filter tables.

    The metadata tables are small and fixed in size, so they are collected.
    """

    def scoped(df: DataFrame) -> DataFrame:
        return df if tenant is None else df.where(df.tenant_no == tenant)

    def_rows = scoped(defs).collect()
    field_rows = scoped(fields).collect()
    filter_rows = scoped(filters).collect()
    return build_metrics(def_rows, field_rows, filter_rows, metric_type)


def build_metrics(
    def_rows: Iterable, field_rows: Iterable, filter_rows: Iterable, metric_type: str | None = None
) -> list[Metric]:
    by_metric_fields: dict[tuple[str, str], list] = {}
    for r in field_rows:
        by_metric_fields.setdefault((r.tenant_no, r.index_name), []).append(r)
    by_metric_filters: dict[tuple[str, str], list] = {}
    for r in filter_rows:
        by_metric_filters.setdefault((r.tenant_no, r.index_name), []).append(r)
    out = []
    seen = set()
    for d in sorted(def_rows, key=lambda r: (r.tenant_no, r.index_name)):
        key = (d.tenant_no, d.index_name)
        if key in seen or (metric_type is not None and d.index_type != metric_type):
            continue
        seen.add(key)
        frows = sorted(by_metric_fields.get(key, []), key=lambda r: r.field_name)
        # Repeated field rows count once.
        dims = tuple(dict.fromkeys(r.field_name for r in frows if not (r.api_name or "").strip()))
        measures = tuple(
            dict.fromkeys((r.field_name, r.api_name.strip()) for r in frows if (r.api_name or "").strip())
        )
        # One predicate per filter name; a repeated filter row counts once.
        by_name: dict[str, Predicate] = {}
        for r in sorted(by_metric_filters.get(key, []), key=lambda r: (r.filter_name, r.field_name or "")):
            by_name.setdefault(r.filter_name, Predicate(r.filter_name, r.field_name, r.oper_name or "", r.oper_value or ""))
        preds = tuple(by_name.values())
        out.append(
            Metric(
                tenant=d.tenant_no,
                name=d.index_name,
                type=d.index_type,
                source=d.source_name,
                filter_exp=d.filter_exp or "",
                dimensions=dims,
                measures=measures,
                predicates=preds,
            )
        )
    return out


def composites_from_tables(fields: DataFrame, inputs: DataFrame, filters: DataFrame) -> list[Composite]:
    """Build composite specs from their definition tables, which are small and fixed in size.

    ``fields``: composite_name, field_seq, field_name, field_exp. ``inputs``:
    composite_name, alias, index_name. ``filters``: composite_name, alias, field_name,
    oper_name, oper_value; an input without rows here keeps its own binding. Neither
    the order of the rows nor repeated rows matter.
    """
    formulas: dict[str, list] = {}
    for r in sorted(set(fields.select("composite_name", "field_seq", "field_name", "field_exp").collect())):
        formulas.setdefault(r.composite_name, []).append((r.field_name, r.field_exp))
    periods: dict[tuple[str, str], list[Predicate]] = {}
    for r in sorted(set(filters.select("composite_name", "alias", "field_name", "oper_name", "oper_value").collect())):
        chosen = periods.setdefault((r.composite_name, r.alias), [])
        chosen.append(Predicate(f"p{len(chosen)}", r.field_name, r.oper_name, r.oper_value))
    bound: dict[str, list[CompositeInput]] = {}
    for r in sorted(set(inputs.select("composite_name", "alias", "index_name").collect())):
        chosen = tuple(periods.get((r.composite_name, r.alias), ()))
        bound.setdefault(r.composite_name, []).append(CompositeInput(r.alias, r.index_name, chosen))
    return [Composite(name, tuple(exps), tuple(bound.get(name, ()))) for name, exps in formulas.items()]


def facts_from_tables(fields: DataFrame, mappings: DataFrame) -> list[tuple[Fact, tuple[Mapping, ...]]]:
    """Build fact specs, each with the mappings of all extracts that feed it.

    ``fields``: fact_name, field_seq, field_name, value_type, dimension (a dimension
    class or null). ``mappings``: fact_name, source_name, field_name, position (1-based
    column of the extract). An extract's first column identifies its rows. Neither the
    order of the rows nor repeated rows matter.
    """
    declared: dict[str, list[Field]] = {}
    columns = "fact_name", "field_seq", "field_name", "value_type", "dimension"
    for r in sorted(set(fields.select(*columns).collect()), key=lambda r: r[:3]):
        declared.setdefault(r.fact_name, []).append(Field(r.field_name, r.value_type or "String", r.dimension))
    positions: dict[tuple[str, str], list[tuple[str, int]]] = {}
    for r in sorted(set(mappings.select("fact_name", "source_name", "field_name", "position").collect())):
        positions.setdefault((r.fact_name, r.source_name), []).append((r.field_name, r.position))
    return [
        (Fact(name, tuple(own)), tuple(Mapping(source, fact, tuple(p), key=1) for (fact, source), p in positions.items() if fact == name))
        for name, own in declared.items()
    ]
