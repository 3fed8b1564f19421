"""Text tables in CSV files that each have a header of their own.

Spark's CSV writer gives all files of a write one header. Here every record is put
together as text, quoted throughout, so that cells with quotes, separators, line breaks
or white space around them come back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _record(cells: str) -> Column:
    quoted = F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")


def write_records(rows: DataFrame, path: str, scope: Sequence[str], order: str) -> None:
    """Write one file for each value of ``scope``: its header, then its lines by ``order``.

    ``rows`` has the columns ``header`` and ``cells``, both lists of text, and positive
    numbers in ``order``. The rows of a file have the same header. A file is written by
    one task, so it must be of a size that a spreadsheet can have.
    """
    heads = rows.groupBy(*scope).agg(F.first("header").alias("cells")).withColumn(order, F.lit(0))
    lines = rows.select(*scope, order, "cells").unionByName(heads)
    ordered = lines.repartition(*scope).sortWithinPartitions(*scope, order)
    ordered.select(*scope, _record("cells").alias("value")).write.partitionBy(*scope).text(path)


def read_records(spark: SparkSession, path: str, scope: Sequence[str], width: int) -> DataFrame:
    """Read such files back: ``scope``, ``header`` and ``cells``, an empty cell being null.

    ``width`` is the number of columns that the widest file has, or more.
    """
    columns = [f"c{i}" for i in range(width)]
    read = spark.read.schema(", ".join(f"`{c}` string" for c in (*columns, *scope))).option("basePath", path)
    # A file is read by one task from its start, so numbers rise from the header on.
    raw = read.option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("nullValue", "\u0000").csv(path)
    numbered = raw.select(*scope, F.array_compact(F.array(*columns)).alias("cells"), F.monotonically_increasing_id().alias("at"))
    by_file = Window.partitionBy(*scope).orderBy("at")
    lines = numbered.select(*scope, "at", F.first("cells").over(by_file).alias("header"), "cells", F.row_number().over(by_file).alias("line"))
    return lines.where("line > 1").select(*scope, "header", F.transform("cells", lambda c: F.nullif(c, F.lit(""))).alias("cells"))
