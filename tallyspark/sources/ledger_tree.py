"""Read a folder tree of ledger spreadsheets (CSV and workbooks) on the executors.

Spark has no workbook reader, and its CSV reader applies one header to every file
of a read and numbers no rows. Ledger folders mix headers from file to file and
the reports need each line's position, so files are listed with the
``binaryFile`` source and decoded by ``mapInPandas``: each task decodes whole files
(a spreadsheet is bounded in size). Workbooks give their first sheet.

The result has the shape of the ledger tables: files ``(path, header, error)``
and lines ``(path, line_no, cells)``, paths relative to the root. Every value stays
text; empty cells are null. Binary ``.xls`` workbooks cannot be decoded and are
reported through ``error`` instead of being skipped silently.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.workbooks import sheet_rows

DECODED_SCHEMA = "path string, line_no int, cells array<string>, error string"
SPREADSHEET_GLOB = "*.{csv,xls,xlsx,CSV,XLS,XLSX}"

# The decoders run in executor Python workers; ship this module's code with the
# tasks so the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def csv_rows(data: bytes, encoding: str) -> list[list[str]]:
    text = data.decode(encoding)
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(1 << 30)  # a cell may be as long as a file
    return list(csv.reader(io.StringIO(text, newline="")))


def _relative(path: str, root: str) -> str:
    marker = root.rstrip("/") + "/"
    i = path.find(marker)
    return path[i + len(marker) :] if i >= 0 else path


def _decoder(root: str, encoding: str):
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rel = _relative(path, root_path)
                ext = rel.rsplit(".", 1)[-1].lower() if "." in rel.rsplit("/", 1)[-1] else ""
                rows: list[list[str | None]] = []
                error = None
                try:
                    if ext == "xlsx":
                        rows = list(sheet_rows(bytes(content)))
                    elif ext == "xls":
                        error = "binary .xls workbooks are not readable"
                    else:
                        rows = csv_rows(bytes(content), encoding)
                except Exception as exc:
                    rows, error = [], f"{type(exc).__name__}: {exc}"
                header = rows[0] if rows else []
                out = [(rel, 0, list(header), error)]
                for i, cells in enumerate(rows[1:], start=1):
                    out.append((rel, i, [c if c not in ("", None) else None for c in cells], None))
                yield pd.DataFrame(out, columns=["path", "line_no", "cells", "error"])

    return decode


def decode_tree(spark: SparkSession, root: str, encoding: str = "GB18030", glob: str = SPREADSHEET_GLOB) -> DataFrame:
    """Decoded rows of every spreadsheet below ``root``; ``line_no`` 0 is the header."""
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "content")
    )
    return raw.mapInPandas(_decoder(root, encoding), DECODED_SCHEMA)


def stage_tree(spark: SparkSession, root: str, out: str, encoding: str = "GB18030") -> tuple[DataFrame, DataFrame]:
    """Decode the tree once into ``out`` and return its (files, lines) tables.

    Staging cuts the lineage: later jobs read Parquet and never decode twice.
    """
    decoded = decode_tree(spark, root, encoding)
    decoded.write.mode("overwrite").parquet(out)
    staged = spark.read.schema(DECODED_SCHEMA).parquet(out)
    files = staged.where(F.col("line_no") == 0).select("path", F.col("cells").alias("header"), "error")
    lines = staged.where(F.col("line_no") > 0).select("path", "line_no", "cells")
    return files, lines


def fields_by_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line as a map from its own file's header names to its cells.

    Cells beyond the header are dropped and missing ones are null. Of columns with the
    same name the leftmost counts.
    """
    names = files.select("path", F.array_distinct("header").alias("names"), "header")
    places = F.transform("names", lambda name: F.array_position(F.col("header"), name).cast("int"))
    joined = lines.join(names.select("path", "names", places.alias("places")), "path", "inner")
    values = F.transform("places", lambda place: F.try_element_at(F.col("cells"), place))
    return joined.select(
        F.col("path").alias("source_file"),
        F.col("line_no").alias("source_row"),
        F.map_from_arrays(F.col("names"), values).alias("fields"),
    )


def header_audit(files: DataFrame) -> DataFrame:
    """Column names of every spreadsheet that is not a lock file, as written."""
    name = F.element_at(F.split("path", "/"), -1)
    ext = F.substring_index(name, ".", -1)
    keep = name.contains(".") & ext.isin("csv", "xls", "xlsx") & ~F.substring_index(name, ".", 1).contains("~")
    return files.where(keep).select(F.col("path").alias("source_file"), F.col("header").alias("columns"))
