"""Star join: widen a fact with the attributes of the facts its fields refer to.

Each foreign key is left-joined to the related fact's primary key within the same
tenant and snapshot date. Keys compare exactly, the foreign key itself stays, and
the related fact's own key, scope columns and excluded columns are not added.

Join strategy is left to Catalyst and adaptive execution: a related fact whose
measured size is below the broadcast threshold is broadcast, a large one is joined
by sort-merge on (tenant, date, key), and a skewed key (a corporate customer) is
split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.specs import Fact

DEFAULT_SCOPE = ("tenant", "work_date")
DEFAULT_EXCLUDE = ("data_dttm", "dttm")


def join_related(
    left: DataFrame,
    foreign_key: str,
    right: DataFrame,
    right_key: str,
    scope: Sequence[str] = DEFAULT_SCOPE,
    exclude: Sequence[str] = DEFAULT_EXCLUDE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``right`` on scope columns and ``foreign_key == right_key``.

    ``columns`` limits the related columns added. A name that clashes with a column
    already present is prefixed with the foreign key's name.
    """
    skip = {right_key, *scope, *exclude}
    adds = [c for c in right.columns if c not in skip and (columns is None or c in columns)]
    renamed = {c: (f"{foreign_key}_{c}" if c in left.columns else c) for c in adds}
    r = right.select(
        *[F.col(s).alias(f"__r_{s}") for s in scope],
        F.col(right_key).alias("__r_key"),
        *[F.col(c).alias(renamed[c]) for c in adds],
    )
    cond = [left[s] == r[f"__r_{s}"] for s in scope] + [left[foreign_key] == r["__r_key"]]
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"__r_{s}" for s in scope], "__r_key")


def star_join(
    fact_df: DataFrame,
    fact: Fact,
    related: Mapping[str, tuple[DataFrame, Fact]],
    scope: Sequence[str] = DEFAULT_SCOPE,
    exclude: Sequence[str] = DEFAULT_EXCLUDE,
) -> DataFrame:
    """Join every field that names a related fact present in ``related``.

    The result has one row per fact row when related keys are unique within their
    scope; duplicated related keys fan out, as an SQL left join does.
    """
    out = fact_df
    for f in fact.fields:
        if f.related and f.related in related:
            rdf, rfact = related[f.related]
            out = join_related(out, f.name, rdf, rfact.key, scope, exclude)
    return out
