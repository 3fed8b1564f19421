"""Order-ledger reconciliation on DataFrames.

A ledger tree is held as two DataFrames, whatever its files were:

* files: ``path`` (relative, '/'-separated) and ``header`` (array of column names
  as written);
* lines: ``path``, ``line_no`` (1-based data line) and ``cells`` (array of text in
  header order).

Files are classified once (readable or not, ledger, supplier folder, position of
the order-number column) and joined to their lines. The file side holds one row
per file, so Spark broadcasts it whenever its measured size allows.

Keys are matched as text after normalisation; a null key never matches. Every
key-based join first replaces a null key by a per-line sentinel that matches
nothing, so lines without a key never pile up in one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import normalize_key, parse_amount

SHIP, SETTLE, CLAIMS = "ship", "settle", "claims"
# Tags that mark earlier output reports written beside the inputs.
REPORT_TAGS = ("no-settle", "no-send", "with-sender")
# Spreadsheet extensions that are read.
READ_EXTENSIONS = ("csv", "xls", "xlsx")
# Header text that marks the order-number column ('*:订单号' contains '订单号').
ORDER_KEY_PATTERN = "订单号|订单编号"
BILL_KEY_PATTERN = "账单编号"
REFUND_HEADER = "退款金额"
COMPENSATION_HEADER = "赔款金额"
SETTLED_AMOUNT_HEADER = "结算金额"
SHIPPED_HEADER = "发货时间"
SETTLED_HEADER = "结算时间"


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def is_readable(path: Column) -> Column:
    """Spreadsheets only; no lock file ('~' before the first '.'); no earlier report."""
    name = file_name(path)
    ext = F.when(name.contains("."), F.substring_index(name, ".", -1))
    lock = F.substring_index(name, ".", 1).contains("~")
    report = F.arrays_overlap(F.split(name, r"\."), F.array(*[F.lit(t) for t in REPORT_TAGS]))
    return F.coalesce(ext.isin(*READ_EXTENSIONS) & ~lock & ~report, F.lit(False))


def header_position(header: Column, pattern: str) -> Column:
    """1-based position of the leftmost header entry containing ``pattern`` (a regex); null if none."""
    hits = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
        lambda i: F.coalesce(F.try_element_at(header, i).rlike(pattern), F.lit(False)),
    )
    return F.try_element_at(hits, F.lit(1))


def exact_header_position(header: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    return F.when(pos > 0, pos.cast("int"))


def classify_files(files: DataFrame) -> DataFrame:
    """Per file: readability, ledger, supplier folder, month folder and key column."""
    path = F.col("path")
    parts = F.split(path, "/")
    key_pos = header_position(F.col("header"), ORDER_KEY_PATTERN)
    return files.select(
        "path",
        "header",
        is_readable(path).alias("readable"),
        F.element_at(parts, 1).alias("ledger"),
        F.when(F.size(parts) >= 2, F.element_at(parts, -2)).alias("supplier"),
        F.when(F.size(parts) >= 3, F.element_at(parts, 2)).alias("folder"),
        file_name(path).alias("file_name"),
        key_pos.cast("int").alias("key_position"),
        F.when(key_pos.isNotNull(), F.try_element_at(F.col("header"), key_pos)).alias("key_column"),
    )


def read_files(files: DataFrame, ledger: str | None = None) -> DataFrame:
    """Classified files that are read, optionally of one ledger."""
    out = classify_files(files).where(F.col("readable"))
    return out if ledger is None else out.where(F.col("ledger") == ledger)


def ledger_lines(
    files: DataFrame, lines: DataFrame, ledger: str | None = None, require_key: bool = True
) -> DataFrame:
    """Lines of read files with their file attributes and normalised order key.

    Output: source_file, source_row, cells, header, ledger, supplier, folder,
    file_name, key_position, raw_key, order_key. With ``require_key`` files without
    an order-number column contribute nothing.
    """
    f = read_files(files, ledger)
    if require_key:
        f = f.where(F.col("key_position").isNotNull())
    joined = lines.join(f.drop("readable"), "path", "inner")
    raw = F.try_element_at(F.col("cells"), F.col("key_position"))
    return joined.select(
        F.col("path").alias("source_file"),
        F.col("line_no").alias("source_row"),
        "cells",
        "header",
        "ledger",
        "supplier",
        "folder",
        "file_name",
        "key_position",
        raw.alias("raw_key"),
        normalize_key(raw).alias("order_key"),
    )


def cell_under(header_name: str) -> Column:
    """The cell under the header named exactly ``header_name``; null when absent or short."""
    pos = exact_header_position(F.col("header"), header_name)
    return F.try_element_at(F.col("cells"), pos)


def cell_matching(pattern: str) -> Column:
    """The cell under the leftmost header containing ``pattern``."""
    return F.try_element_at(F.col("cells"), header_position(F.col("header"), pattern))


def _join_key(df: DataFrame, key: str) -> Column:
    """The key, or a per-line sentinel that equals no real key when it is null."""
    sentinel = F.concat(F.lit("\u0000"), F.col("source_file"), F.lit("\u0000"), F.col("source_row").cast("string"))
    return F.coalesce(F.col(key), sentinel)


def distinct_keys(lines: DataFrame, key: str = "order_key") -> DataFrame:
    """Distinct non-null keys (pre-aggregated on each partition before the shuffle)."""
    return lines.where(F.col(key).isNotNull()).select(key).distinct()


def without_keys(left: DataFrame, keys: DataFrame, key: str = "order_key") -> DataFrame:
    """Lines of ``left`` whose key is null or absent from ``keys``; repeats all stay."""
    k = keys.select(F.col(key).alias("_jk")).distinct()
    return left.withColumn("_jk", _join_key(left, key)).join(k, "_jk", "left_anti").drop("_jk")


def flag_matched(left: DataFrame, keys: DataFrame, key: str = "order_key", flag: str = "matched") -> DataFrame:
    """``left`` with a boolean column telling whether its key is in ``keys``."""
    k = keys.select(F.col(key).alias("_jk")).distinct().withColumn("_hit", F.lit(True))
    joined = left.withColumn("_jk", _join_key(left, key)).join(k, "_jk", "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_jk", "_hit")


def lookup(left: DataFrame, table: DataFrame, key: str = "order_key") -> DataFrame:
    """Left-join a table that holds one row per key; null keys find nothing."""
    t = table.withColumnRenamed(key, "_jk")
    return left.withColumn("_jk", _join_key(left, key)).join(t, "_jk", "left").drop("_jk")


def first_supplier(ship_lines: DataFrame) -> DataFrame:
    """One supplier per shipped key: that of its first line by path, then line number."""
    first = F.min(F.struct("source_file", "source_row", "supplier"))
    return (
        ship_lines.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(first.alias("_first"))
        .select("order_key", F.col("_first.supplier").alias("supplier"))
    )


def first_day(lines: DataFrame, header_name: str, day: str) -> DataFrame:
    """Per key, the earliest date under a header: the leading yyyy-MM-dd of its cells; other cells have none."""
    text = F.substring(F.regexp_replace(cell_under(header_name), r"(?U)^\s+", ""), 1, 10)
    found = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    dated = lines.select("order_key", found.alias(day)).dropna()
    return dated.groupBy("order_key").agg(F.min(day).alias(day))


def full_lines(ship: DataFrame, settle: DataFrame, claims: DataFrame) -> DataFrame:
    """The lines of all reports with their whole content: report, source_file, source_row, header, cells.

    A line has as many cells as its header; an empty one is null. Payable claims get the
    order key and the supplier as two more columns, ``orderid`` and ``sender``.
    """
    cells = F.transform("header", lambda _, i: F.nullif(F.try_element_at(F.col("cells"), i + 1), F.lit("")))

    def report(tag: str, lines: DataFrame, names: Column, values: Column) -> DataFrame:
        return lines.select(F.lit(tag).alias("report"), "source_file", "source_row", names.alias("header"), values.alias("cells"))

    sent = claims_with_supplier(claims, ship)
    names = F.concat("header", F.array(F.lit("orderid"), F.lit("sender")))
    out = report(REPORT_TAGS[0], unsettled(ship, settle), F.col("header"), cells)
    out = out.unionByName(report(REPORT_TAGS[1], unshipped(settle, ship), F.col("header"), cells))
    return out.unionByName(report(REPORT_TAGS[2], sent, names, F.concat(cells, F.array("order_key", "supplier"))))


def payable_claims(claim_lines: DataFrame) -> DataFrame:
    """Claim lines whose refund or compensation is above zero."""
    with_amounts = claim_lines.withColumn("refund", parse_amount(cell_under(REFUND_HEADER))).withColumn(
        "compensation", parse_amount(cell_under(COMPENSATION_HEADER))
    )
    return with_amounts.where((F.col("refund") > 0) | (F.col("compensation") > 0))


def claims_with_supplier(claim_lines: DataFrame, ship_lines: DataFrame) -> DataFrame:
    """Payable claims with the supplier that first shipped their order (null when none)."""
    return lookup(payable_claims(claim_lines.drop("supplier")), first_supplier(ship_lines))


def unsettled(ship_lines: DataFrame, settle_lines: DataFrame) -> DataFrame:
    """Shipment lines whose key is null or in no settlement."""
    return without_keys(ship_lines, distinct_keys(settle_lines))


def unshipped(settle_lines: DataFrame, ship_lines: DataFrame) -> DataFrame:
    """Settlement lines whose key is null or in no shipment."""
    return without_keys(settle_lines, distinct_keys(ship_lines))


def shipment_month(file_name_col: Column) -> Column:
    """yyyyMM from the first eight digits of a shipment file name."""
    digits = F.regexp_replace(file_name_col, "[^0-9]", "")
    return F.when(F.length(digits) >= 8, F.substring(digits, 1, 6))


def open_items_step(
    carried: DataFrame | None, new_lines: DataFrame, settlements: DataFrame, period: str
) -> DataFrame:
    """One period of carrying open shipment lines forward.

    ``carried`` are last period's open items and ``new_lines`` this period's
    shipments (source_file, source_row, order_key, month). A line stays open when
    its key is null or no settlement of a month from its own through ``period``
    holds it.
    """
    candidates = new_lines if carried is None else carried.unionByName(new_lines)
    settled = (
        settlements.where(F.col("order_key").isNotNull() & (F.col("month") <= period))
        .select(F.col("order_key").alias("_jk"), F.col("month").alias("_settle_month"))
        .distinct()
    )
    keyed = candidates.withColumn("_jk", _join_key(candidates, "order_key"))
    cond = (keyed["_jk"] == settled["_jk"]) & (settled["_settle_month"] >= keyed["month"])
    return keyed.join(settled, cond, "left_anti").drop("_jk")


def union_by_header(lines: DataFrame, header_names: Sequence[str]) -> DataFrame:
    """Stack lines of files with different headers into one column per header name.

    A file without a given column gets null there; cells beyond a file's header are
    dropped.
    """
    return lines.select(
        "source_file",
        "source_row",
        *[F.try_element_at(F.col("cells"), exact_header_position(F.col("header"), h)).alias(h) for h in header_names],
    )
