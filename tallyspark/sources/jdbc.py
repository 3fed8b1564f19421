"""Metadata tables read from a relational database, one tenant at a time.

Metric definitions may live in a database rather than in files. The tenant filter
and a name prefix are applied to the JDBC relation, and Spark pushes both into the
database query (``WHERE tenant_no = ? AND index_name LIKE 'bal%'``), so only that
tenant's rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tenant_table(
    spark: SparkSession,
    url: str,
    table: str,
    tenant: str,
    properties: dict[str, str] | None = None,
    name_prefix: str | None = None,
    tenant_column: str = "tenant_no",
    name_column: str = "index_name",
) -> DataFrame:
    """Rows of ``table`` for one tenant, optionally only names starting with ``name_prefix``."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    cond = F.col(tenant_column) == tenant
    if name_prefix is not None:
        cond = cond & F.col(name_column).startswith(name_prefix)
    return df.where(cond)
