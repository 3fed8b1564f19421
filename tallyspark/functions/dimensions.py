"""Dimension classes: named functions that expand one value into string attributes.

A dimension is not a table. It is a set of Column expressions that turn one field
(a date text, a birth date, an area code, a plain code) into a struct of string
attributes, evaluated inside whole-stage codegen. Null or malformed input gives
``''`` for every attribute, so filters on attributes never fail.

Users add their own classes with :meth:`DimensionRegistry.register`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An attribute function gets the field value and the as-of date text (yyyyMMdd).
AttributeFn = Callable[[Column, Column], Column]


def yyyymmdd(c: Column) -> Column:
    """The first eight characters, when they are digits; null otherwise."""
    head = F.substring(c, 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), head)


def valid_day_text(c: Column) -> Column:
    """First eight characters of ``c`` when they form a digit date with month 01-12 and day 01-31."""
    head = yyyymmdd(c)
    month = F.substring(head, 5, 2).cast("int")
    day = F.substring(head, 7, 2).cast("int")
    return F.when(month.between(1, 12) & day.between(1, 31), head)


def _or_empty(valid: Column, value: Column) -> Column:
    return F.when(valid.isNotNull(), value).otherwise(F.lit(""))


# --- date (class Dttm) ---------------------------------------------------------


def _month_int(c: Column) -> Column:
    return F.substring(valid_day_text(c), 5, 2).cast("int")


def date_year(c: Column, as_of: Column | None = None) -> Column:
    d = valid_day_text(c)
    return _or_empty(d, F.substring(d, 1, 4))


def date_half_year(c: Column, as_of: Column | None = None) -> Column:
    d = valid_day_text(c)
    return _or_empty(d, F.when(_month_int(c) > 6, F.lit("2")).otherwise(F.lit("1")))


def date_quarter(c: Column, as_of: Column | None = None) -> Column:
    d = valid_day_text(c)
    return _or_empty(d, (F.floor((_month_int(c) - 1) / 3) + 1).cast("int").cast("string"))


def date_month(c: Column, as_of: Column | None = None) -> Column:
    d = valid_day_text(c)
    return _or_empty(d, _month_int(c).cast("string"))


def date_day(c: Column, as_of: Column | None = None) -> Column:
    d = valid_day_text(c)
    return _or_empty(d, F.substring(d, 7, 2).cast("int").cast("string"))


# --- birth date (class Birth) --------------------------------------------------


def birth_years(c: Column, as_of: Column | None = None) -> Column:
    """Last digit of the birth year (1987 gives '7')."""
    b = yyyymmdd(c)
    return _or_empty(b, F.substring(b, 4, 1))


def birth_ages(c: Column, as_of: Column) -> Column:
    """Whole years from birth to ``as_of``; the age goes up the day after the birthday."""
    b = yyyymmdd(c)
    years = F.substring(as_of, 1, 4).cast("int") - F.substring(b, 1, 4).cast("int")
    passed = F.substring(as_of, 5, 4) > F.substring(b, 5, 4)
    age = years - F.when(passed, F.lit(0)).otherwise(F.lit(1))
    return _or_empty(b, age.cast("string"))


# --- area code (class Area) ----------------------------------------------------


def _six_digits(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{6}\z"), c)


def area_province(c: Column, as_of: Column | None = None) -> Column:
    a = _six_digits(c)
    return _or_empty(a, F.substring(a, 1, 2))


def area_city(c: Column, as_of: Column | None = None) -> Column:
    a = _six_digits(c)
    return _or_empty(a, F.substring(a, 3, 2))


def area_county(c: Column, as_of: Column | None = None) -> Column:
    a = _six_digits(c)
    return _or_empty(a, F.substring(a, 5, 2))


# --- plain code (class Code) ---------------------------------------------------


def code_value(c: Column, as_of: Column | None = None) -> Column:
    """The code as text, unchanged; '' for null."""
    return F.coalesce(c.cast("string"), F.lit(""))


@dataclass(frozen=True)
class Dimension:
    """A named dimension class: ordered attribute names and their functions."""

    name: str
    attributes: tuple[tuple[str, AttributeFn], ...]

    def expand(self, value: Column, as_of: Column | None = None) -> Column:
        as_of = as_of if as_of is not None else F.lit(None).cast("string")
        return F.struct(*[fn(value, as_of).alias(attr) for attr, fn in self.attributes])

    @property
    def attribute_names(self) -> tuple[str, ...]:
        return tuple(a for a, _ in self.attributes)


DTTM = Dimension(
    "Dttm",
    (
        ("year", date_year),
        ("halfYear", date_half_year),
        ("quarter", date_quarter),
        ("month", date_month),
        ("day", date_day),
    ),
)
BIRTH = Dimension("Birth", (("years", birth_years), ("ages", birth_ages)))
AREA = Dimension("Area", (("province", area_province), ("city", area_city), ("county", area_county)))
CODE = Dimension("Code", (("value", code_value),))


class DimensionRegistry:
    """Dimension classes by name. Unknown or empty class names pass values through."""

    def __init__(self, dimensions: dict[str, Dimension] | None = None):
        self._dims = dict(dimensions or {})

    def register(self, name: str, attributes: dict[str, AttributeFn]) -> "DimensionRegistry":
        """A new registry that also holds the user-defined class ``name``."""
        dims = dict(self._dims)
        dims[name] = Dimension(name, tuple(attributes.items()))
        return DimensionRegistry(dims)

    def get(self, name: str | None) -> Dimension | None:
        if not name:
            return None
        return self._dims.get(name)

    def expand(self, name: str | None, value: Column, as_of: Column | None = None) -> Column:
        dim = self.get(name)
        return value if dim is None else dim.expand(value, as_of)

    def __contains__(self, name: str) -> bool:
        return name in self._dims


DEFAULT_DIMENSIONS = DimensionRegistry({d.name: d for d in (DTTM, BIRTH, AREA, CODE)})


def decade(c: Column, as_of: Column | None = None) -> Column:
    """Decade of a yyyyMMdd birth date: its first three characters and '0'."""
    b = yyyymmdd(c)
    return _or_empty(b, F.concat(F.substring(b, 1, 3), F.lit("0")))


def born_before_1970(c: Column, as_of: Column | None = None) -> Column:
    """'1' when the birth year is before 1970, else '0'."""
    b = yyyymmdd(c)
    return _or_empty(b, F.when(F.substring(b, 1, 4).cast("int") < 1970, F.lit("1")).otherwise(F.lit("0")))
