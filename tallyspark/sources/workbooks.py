"""Read sheets of ``.xlsx`` workbooks row by row, and export spreadsheets as CSV files.

Spark's writers name their own files and can't copy bytes, so these exports write each file from the task that reads its
source, through pyarrow's file systems. A file appears under its name only once it is complete, and a repeated task
writes the same bytes again. ``out`` is an absolute path or URI that all executors reach.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice
from xml.etree import ElementTree

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_LETTERS = re.compile("[A-Z]+")

# Tasks carry this module's code, so that workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _text_of(node: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN_NS}t"))


def _column(reference: str) -> int:
    n = 0
    for letter in reference:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _sheet_file(z: zipfile.ZipFile, sheet: int | str) -> str:
    sheets = ElementTree.fromstring(z.read("xl/workbook.xml")).findall(f"{_MAIN_NS}sheets/{_MAIN_NS}sheet")
    names = [s.get("name") for s in sheets]
    if sheet not in names and not (isinstance(sheet, int) and sheet < len(sheets)):
        raise ValueError(f"no sheet {sheet!r}; there are {names}")
    chosen = sheets[sheet if isinstance(sheet, int) else names.index(sheet)].get(f"{_REL_NS}id")
    for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == chosen:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError(f"sheet {sheet!r} has no content")


def sheet_rows(data: bytes, sheet: int | str = 0) -> Iterator[list[str | None]]:
    """Rows of one sheet, chosen by position from 0 or by name; every cell is text, and rows left out of the file are empty.

    Only the row being read and the workbook's shared texts are held.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text_of(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN_NS}si")]
        with z.open(_sheet_file(z, sheet)) as xml:
            rows_in, done = None, 0
            for event, node in ElementTree.iterparse(xml, ("start", "end")):
                if event == "start" and node.tag == f"{_MAIN_NS}sheetData":
                    rows_in = node
                elif event == "end" and node.tag == f"{_MAIN_NS}row":
                    at = int(node.get("r") or done + 1)
                    yield from ([] for _ in range(done + 1, at))
                    yield _cells(node, shared)
                    done = at
                    rows_in.clear()


def _cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    out: list[str | None] = []
    for cell in row.iter(f"{_MAIN_NS}c"):
        reference = _LETTERS.match(cell.get("r") or "")
        at = _column(reference[0]) if reference else len(out)
        out += [None] * (at + 1 - len(out))
        value, inline = cell.find(f"{_MAIN_NS}v"), cell.find(f"{_MAIN_NS}is")
        if cell.get("t") == "inlineStr":
            out[at] = None if inline is None else _text_of(inline)
        elif value is not None:
            out[at] = shared[int(value.text)] if cell.get("t") == "s" else value.text
    return out


def _store(out: str, name: str, write: Callable) -> None:
    """Write a file below ``out`` that appears once it is complete."""
    system, root = FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", out))
    target = f"{root.rstrip('/')}/{name}"
    system.create_dir(target.rsplit("/", 1)[0], recursive=True)
    part = f"{target}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as sink:
        write(sink)
    system.move(part, target)


def _store_csv(out: str, name: str, rows: Iterable[list[str | None]], encoding: str) -> int:
    """Write rows as CSV, each at least as wide as the first; returns how many follow the first."""
    written = -1

    def write(sink) -> None:
        nonlocal written
        text, width = io.TextIOWrapper(sink, encoding, newline=""), None
        lines = csv.writer(text, lineterminator="\r\n")
        for row in rows:
            width = len(row) if width is None else width
            lines.writerow(["" if c is None else c for c in row] + [""] * (width - len(row)))
            written += 1
        text.flush()
        text.detach()

    _store(out, name, write)
    return max(written, 0)


def _per_file(spark: SparkSession, root: str, glob: str, out: str, make: Callable[[str, bytes], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``make`` to every file below ``root`` once; what it returns is kept as a table beside its files."""
    plain = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = list(make(path[path.index(plain) + len(plain) :], bytes(content)))
                except Exception as error:
                    raise ValueError(f"{path} can't be exported: {error}") from error
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    files.select("path", "content").mapInPandas(run, schema).write.parquet(f"{out}/written")
    return spark.read.schema(schema).parquet(f"{out}/written")


def _is_lock(name: str) -> bool:
    return "~" in name.rsplit("/", 1)[-1].split(".", 1)[0]


def convert_to_csv(spark: SparkSession, root: str, out: str, encoding: str = "GB18030") -> DataFrame:
    """Give every spreadsheet below ``root`` one file below ``out``; returns (source_file, converted, rows).

    The first sheet of a workbook becomes ``converted/<its path>.csv``. CSV files and the lock files that an open workbook leaves
    are copied byte for byte to ``copied/<their path>``. ``rows`` counts the records after the header; a quoted line break
    makes no new record, and a lock file that is no workbook has none. Files without a byte are passed over, as Spark lists none. A workbook that can't be read ends the job with its name.
    """
    def convert(name: str, data: bytes) -> Iterator[tuple]:
        workbook = name.rsplit(".", 1)[-1] in ("xls", "xlsx")
        if workbook and not _is_lock(name):
            yield name, True, _store_csv(out, f"converted/{name}.csv", sheet_rows(data), encoding)
            return
        _store(out, f"copied/{name}", lambda sink: sink.write(data))
        csv.field_size_limit(1 << 30)
        if workbook:
            rows = sheet_rows(data) if zipfile.is_zipfile(io.BytesIO(data)) else ()
        else:
            rows = csv.reader(io.StringIO(data.decode(encoding), newline=""))
        yield name, False, max(sum(1 for _ in rows) - 1, 0)

    return _per_file(spark, root, "*.{csv,xls,xlsx,CSV,XLS,XLSX}", out, convert, "source_file string, converted boolean, rows long")


def export_sheet(spark: SparkSession, root: str, out: str, sheet: int | str, lines: int = 30_000, encoding: str = "GB18030") -> DataFrame:
    """Export one sheet of every workbook below ``root`` as CSV files of at most ``lines`` lines, each with the sheet's header.

    A file is named ``<workbook's path>/<position of its first line>.csv``. Returns (source_file, first_row, rows) for each. Blank
    lines are kept; a sheet without lines has no file. A workbook without the sheet ends the job with its name. Lock files are passed over.
    """
    def export(name: str, data: bytes) -> Iterator[tuple]:
        rows = iter(()) if _is_lock(name) else sheet_rows(data, sheet)
        header = next(rows, None)
        for first in count(0, lines):
            start = next(rows, None)
            if start is None:
                return
            yield name, first, _store_csv(out, f"{name}/{first}.csv", chain([header, start], islice(rows, lines - 1)), encoding)

    return _per_file(spark, root, "*.{xlsx,XLSX}", out, export, "source_file string, first_row long, rows long")
