"""Row filters and calendar filters from their stored text.

A named predicate is ``field operator value`` exactly as stored, so it is handed to
Spark's own SQL expression parser; a dotted field addresses a struct attribute.
A filter expression combines predicate names with ``&``, ``|`` and parentheses.
Each name is replaced by its predicate's SQL (``false`` when undefined), ``&`` and
``|`` become ``AND`` and ``OR``, and Spark parses the result, so SQL precedence
applies and Catalyst can push the whole condition into the scan.

Calendar filters choose snapshot dates of a period metric with ``=``, ``!=``, ``in``
and ``notin`` on five attributes of the date, compared as integers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.specs import Predicate

_NAME_RUN = re.compile(r"[^&|()]+")
_NUMERIC_LITERAL = re.compile(r"^\(?\s*[+-]?[0-9]+(\.[0-9]+)?(\s*,\s*[+-]?[0-9]+(\.[0-9]+)?)*\s*\)?$")


def filter_names(filter_exp: str) -> list[str]:
    """The predicate names used in a filter expression, trimmed, in order."""
    return [m.group().strip() for m in _NAME_RUN.finditer(filter_exp or "") if m.group().strip()]


def predicate_sql(p: Predicate) -> str:
    """SQL text of one named predicate.

    A struct attribute is text; when it is compared with a bare number it is read with
    ``try_cast`` so that an empty attribute is simply not a match.
    """
    field = p.field.strip()
    value = (p.value or "").strip()
    if "." in field and _NUMERIC_LITERAL.match(value):
        field = f"try_cast({field} AS double)"
    return f"({field} {p.op.strip()} {value})"


def combine(filter_exp: str, name_sql: dict[str, str]) -> str | None:
    """SQL text of a filter expression; ``None`` when there is nothing to filter.

    Undefined names are ``false``; spaces around names are ignored.
    """
    if not filter_exp or not filter_exp.strip():
        return None

    def sub(m: re.Match) -> str:
        name = m.group().strip()
        if not name:
            return m.group()
        return name_sql.get(name, "(false)")

    # Operators are replaced between the names only, so values may hold '&' and '|'.
    parts = re.split("([&|])", filter_exp)
    return "".join({"&": " AND ", "|": " OR "}.get(part) or _NAME_RUN.sub(sub, part) for part in parts)


def row_filter(filter_exp: str, predicates: dict[str, Predicate]) -> Column | None:
    """The boolean Column of a metric's row filter, or ``None`` for no filter."""
    text = combine(filter_exp, {n: predicate_sql(p) for n, p in predicates.items()})
    return None if text is None else F.expr(text)


# --- calendar filters ----------------------------------------------------------

CALENDAR_ATTRIBUTES = ("year", "halfYear", "quarter", "month", "day")


def calendar_attribute_sql(attribute: str, date_col: str) -> str:
    if attribute == "year":
        return f"year({date_col})"
    if attribute == "halfYear":
        return f"(CASE WHEN month({date_col}) > 6 THEN 2 ELSE 1 END)"
    if attribute == "quarter":
        return f"quarter({date_col})"
    if attribute == "month":
        return f"month({date_col})"
    if attribute == "day":
        return f"dayofmonth({date_col})"
    raise ValueError(f"unknown calendar attribute {attribute!r}")


def _int_list(value: str) -> list[int]:
    items = [v.strip() for v in (value or "").split(",") if v.strip()]
    if not items:
        raise ValueError(f"empty calendar filter value {value!r}")
    return [int(v) for v in items]


def calendar_predicate_sql(p: Predicate, date_col: str = "work_date") -> str:
    """SQL text of one calendar filter on a date column.

    A filter on an unknown attribute, with an unknown or missing operator, or with
    a value that is not a list of integers chooses no date.
    """
    field = (p.field or "").strip()
    op = (p.op or "").strip().lower()
    if field not in CALENDAR_ATTRIBUTES or op not in ("=", "!=", "in", "notin"):
        return "(false)"
    try:
        values = _int_list(p.value)
    except ValueError:
        return "(false)"
    attr = calendar_attribute_sql(field, date_col)
    if op == "=":
        return f"({attr} = {values[0]})"
    if op == "!=":
        return f"({attr} != {values[0]})"
    if op == "in":
        return f"({attr} IN ({', '.join(map(str, values))}))"
    return f"({attr} NOT IN ({', '.join(map(str, values))}))"


def calendar_filter(filter_exp: str, predicates: dict[str, Predicate], date_col: str = "work_date") -> Column:
    """Boolean Column choosing the dates that pass a period metric's calendar filter.

    A period metric must have a filter expression.
    """
    text = combine(filter_exp, {n: calendar_predicate_sql(p, date_col) for n, p in predicates.items()})
    if text is None:
        raise ValueError("a period metric needs a calendar filter expression")
    return F.expr(text)


# Slot order of a period label.
PERIOD_SLOTS = ("day", "halfYear", "month", "quarter", "year")


def period_label(predicates) -> str:
    """Canonical period name: five slots joined by '-', 'x' where unfiltered.

    A filtered slot is field, operator and value written together, so month = 12 and
    year = 2024 give ``x-x-month=12-x-year=2024``.
    """
    by_field: dict[str, Predicate] = {}
    for p in sorted(predicates, key=lambda p: p.name):
        by_field.setdefault(p.field, p)
    slots = []
    for attr in PERIOD_SLOTS:
        p = by_field.get(attr)
        slots.append("x" if p is None else f"{p.field}{p.op or ''}{p.value or ''}")
    return "-".join(slots)
