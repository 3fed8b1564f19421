"""Extract-to-fact mapping: pick columns by position, type them and expand dimensions.

Everything here is a projection of Column expressions, so a mapping compiles into
one whole-stage-codegen span after the scan and only the referenced extract columns
are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dimensions import DEFAULT_DIMENSIONS, DimensionRegistry
from tallyspark.specs import Fact, Mapping

# Plain declared types and their Spark types.
_SIMPLE_TYPES = {"string": "string", "double": "double", "int": "int"}
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def map_columns(df: DataFrame, mapping: Mapping, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select extract columns by 1-based position into fact field names.

    One position may feed several fields; a field mapped to ``None`` is a null
    string. Columns named in ``keep`` (such as tenant and date) follow unchanged.
    """
    cols = df.columns
    out: list[Column] = []
    for dest, pos in mapping.positions:
        if pos is None:
            out.append(F.lit(None).cast("string").alias(dest))
        else:
            if not 1 <= pos <= len(cols):
                raise ValueError(f"{mapping.source} has no column at position {pos}")
            out.append(F.col(f"`{cols[pos - 1]}`").alias(dest))
    return df.select(*out, *[F.col(k) for k in keep])


def cast_declared(c: Column, declared: str) -> Column:
    """Cast a text value to a declared field type.

    ``Int`` accepts only an optional sign and digits within 32-bit range; anything
    else is null. ``Double`` uses a tolerant cast. A valid Spark type name is
    honoured; other names stay as they are.
    """
    t = declared.strip().lower()
    if t in ("int", "integer"):
        text = c.cast("string")
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    if t == "double":
        return c.try_cast("double")
    if t in ("string",):
        return c.cast("string")
    if t in ("bigint", "long", "smallint", "float", "boolean", "date", "timestamp"):
        return c.try_cast(t)
    return c


def conform_schema(df: DataFrame, fact: Fact, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give mapped rows the fact's declared field order and types."""
    cols = []
    for f in fact.fields:
        if f.dimension:
            cols.append(F.col(f.name))
        else:
            cols.append(cast_declared(F.col(f.name), f.type).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def expand_dimensions(
    df: DataFrame,
    fact: Fact,
    as_of: Column | None = None,
    registry: DimensionRegistry = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """Replace each field with a registered dimension class by its attribute struct.

    ``as_of`` is the reference date text (yyyyMMdd) for age-like attributes. A field
    whose class is empty or unknown passes through unchanged.
    """
    declared = {f.name: f for f in fact.fields}
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        f = declared.get(name)
        if f is None or registry.get(f.dimension) is None:
            cols.append(F.col(name))
            continue
        value = F.col(name)
        if types.get(name) in ("date", "timestamp", "timestamp_ntz"):
            value = F.date_format(value, "yyyyMMdd")
        cols.append(registry.expand(f.dimension, value, as_of).alias(name))
    return df.select(*cols)
