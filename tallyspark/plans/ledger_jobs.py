"""Order-ledger reconciliation jobs over a ledger tree held as tables.

The tree is given as ``ledger_files`` (path, modified_at, header) and
``ledger_lines`` (path, line_no, cells) in a data folder; :mod:`tallyspark.sources.ledger_tree`
produces the same two tables from a folder of CSV and workbook files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.keys import normalize_key, parse_amount
from tallyspark.operators import ledger as L
from tallyspark.plans.facts import table
from tallyspark.session import new_run_dir
from tallyspark.sources.records import read_records, write_records
from tallyspark.sources.snapshots import stored


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "ledger_files"), table(spark, data_dir, "ledger_lines")


def _lines(spark: SparkSession, data_dir: str, ledger: str | None, require_key: bool = True) -> DataFrame:
    files, lines = _tables(spark, data_dir)
    return L.ledger_lines(files, lines, ledger, require_key)


def read_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of the ledger tree that are read, with their ledger."""
    files, _ = _tables(spark, data_dir)
    return L.read_files(files).select("path", "ledger")


def key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-number column of every read file; null for files that have none."""
    files, _ = _tables(spark, data_dir)
    return L.read_files(files).select("path", "key_column", "key_position")


def normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw order-number cell of the read ledgers with its matching key."""
    return _lines(spark, data_dir, None).select(F.col("raw_key").alias("raw")).distinct().select(
        "raw", normalize_key(F.col("raw")).alias("order_key")
    )


def settlement_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-number and bill-number keys of every settlement line."""
    settle = _lines(spark, data_dir, L.SETTLE, require_key=False)
    return settle.select(
        "source_file",
        "source_row",
        "order_key",
        normalize_key(L.cell_matching(L.BILL_KEY_PATTERN)).alias("bill_key"),
    )


def shipment_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment line tagged with the supplier folder holding its file."""
    return _lines(spark, data_dir, L.SHIP).select("source_file", "source_row", "order_key", "supplier")


def payable_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with a refund or compensation above zero."""
    claims = _lines(spark, data_dir, L.CLAIMS, require_key=False)
    return L.payable_claims(claims).select("source_file", "source_row", "order_key", "refund", "compensation")


def shipment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised order key of every shipment line, nulls and repeats kept."""
    return _lines(spark, data_dir, L.SHIP).select("source_file", "source_row", "order_key")


def distinct_shipment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null shipment keys."""
    return L.distinct_keys(_lines(spark, data_dir, L.SHIP))


def stacked_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All read shipment files stacked by column name, missing columns null.

    The column list is the union of the shipment headers, in order of first
    appearance; only the file listing (one row per file) reaches the driver.
    """
    files, lines = _tables(spark, data_dir)
    ship_files = L.read_files(files, L.SHIP).select("path", "header").orderBy("path").collect()
    names: list[str] = []
    for row in ship_files:
        for h in row.header or []:
            if h is not None and h not in names:
                names.append(h)
    ship = L.ledger_lines(files, lines, L.SHIP, require_key=False)
    return L.union_by_header(ship, names)


def shipment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten shipment lines by path and line number, with the total line count."""
    ship = _lines(spark, data_dir, L.SHIP)
    total = ship.count()
    top = ship.orderBy("source_file", "source_row").limit(10)
    return top.select("source_file", "source_row", "order_key", F.lit(total).cast("bigint").alias("total_rows"))


def unsettled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment lines whose order number appears in no settlement."""
    ship = _lines(spark, data_dir, L.SHIP)
    settle = _lines(spark, data_dir, L.SETTLE)
    return L.unsettled(ship, settle).select("source_file", "source_row", "order_key", "cells")


def unshipped_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement lines whose order number appears in no shipment."""
    ship = _lines(spark, data_dir, L.SHIP)
    settle = _lines(spark, data_dir, L.SETTLE)
    return L.unshipped(settle, ship).select("source_file", "source_row", "order_key", "cells")


def first_supplier_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One supplier per shipped order: that of its first shipment line."""
    return L.first_supplier(_lines(spark, data_dir, L.SHIP))


def _claims_with_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = _lines(spark, data_dir, L.CLAIMS, require_key=False)
    ship = _lines(spark, data_dir, L.SHIP)
    payable = L.payable_claims(claims).select("source_file", "source_row", "order_key", "refund", "compensation")
    return L.lookup(payable, L.first_supplier(ship))


def claims_with_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable claims with the supplier that shipped their order, null when unknown."""
    return _claims_with_supplier(spark, data_dir).select(
        "source_file", "source_row", "order_key", "refund", "compensation", "supplier"
    )


def _ship_with_settled_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    ship = _lines(spark, data_dir, L.SHIP)
    settle = _lines(spark, data_dir, L.SETTLE)
    return L.flag_matched(ship, L.distinct_keys(settle), flag="settled")


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipment file: its lines and how many are unsettled."""
    flagged = _ship_with_settled_flag(spark, data_dir)
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(~F.col("settled")).alias("unmatched_rows")
    )


def supplier_unsettled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: shipped lines, unsettled lines and their share."""
    flagged = _ship_with_settled_flag(spark, data_dir)
    grouped = flagged.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("settled")).alias("unsettled_lines")
    )
    return grouped.withColumn("unsettled_share", F.col("unsettled_lines") / F.col("lines"))


def claims_without_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines whose order number has no settlement line."""
    claims = _lines(spark, data_dir, L.CLAIMS)
    settle = _lines(spark, data_dir, L.SETTLE)
    return L.without_keys(claims, L.distinct_keys(settle)).select("source_file", "source_row", "order_key")


def claims_payable_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier (null included): payable claim count and amounts."""
    return _claims_with_supplier(spark, data_dir).groupBy("supplier").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("refund"), F.lit(0.0)).alias("refund"),
        F.coalesce(F.sum("compensation"), F.lit(0.0)).alias("compensation"),
    )


def settlement_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers settled on two or more lines, with line, file and amount totals."""
    settle = _lines(spark, data_dir, L.SETTLE).where(F.col("order_key").isNotNull())
    amounts = settle.withColumn("amount", parse_amount(L.cell_under(L.SETTLED_AMOUNT_HEADER)))
    grouped = amounts.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.sum("amount").alias("total_amount"),
    )
    return grouped.where(F.col("lines") >= 2)


def order_status_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per order number across the shipment, settlement and claim ledgers."""
    lines = _lines(spark, data_dir, None).where(
        F.col("order_key").isNotNull() & F.col("ledger").isin(L.SHIP, L.SETTLE, L.CLAIMS)
    )
    is_ship = F.col("ledger") == L.SHIP
    grouped = lines.groupBy("order_key").agg(
        F.count_if(is_ship).alias("ship_lines"),
        F.count_if(F.col("ledger") == L.SETTLE).alias("settle_lines"),
        F.count_if(F.col("ledger") == L.CLAIMS).alias("claim_lines"),
        F.min(F.when(is_ship, F.struct("source_file", "source_row", "supplier"))).alias("_first"),
    )
    status = (
        F.when((F.col("ship_lines") > 0) & (F.col("settle_lines") > 0), F.lit("settled"))
        .when(F.col("ship_lines") > 0, F.lit("unsettled"))
        .when(F.col("settle_lines") > 0, F.lit("unshipped"))
        .otherwise(F.lit("claim_only"))
    )
    return grouped.select(
        "order_key",
        "ship_lines",
        "settle_lines",
        "claim_lines",
        F.col("_first.supplier").alias("supplier"),
        status.alias("status"),
    )


def settled_amount_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled amounts per settlement month and the supplier that shipped each order."""
    settle = _lines(spark, data_dir, L.SETTLE).select(
        "source_file",
        "source_row",
        "order_key",
        F.col("folder").alias("month"),
        parse_amount(L.cell_under(L.SETTLED_AMOUNT_HEADER)).alias("amount"),
    )
    ship = _lines(spark, data_dir, L.SHIP)
    attributed = L.lookup(settle, L.first_supplier(ship))
    return attributed.groupBy("month", "supplier").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )


def reconciliation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reconciliation reports as one table tagged by report."""
    keyed, folder = ["source_file", "source_row", "order_key"], new_run_dir(spark, "keyed_lines")
    ship = stored(_lines(spark, data_dir, L.SHIP).select(*keyed, "supplier"), f"{folder}/shipments")
    settle = stored(_lines(spark, data_dir, L.SETTLE).select(*keyed), f"{folder}/settlements")
    claims = _lines(spark, data_dir, L.CLAIMS, require_key=False)
    return build_reports(ship, settle, claims)


def build_reports(ship: DataFrame, settle: DataFrame, claims: DataFrame) -> DataFrame:
    cols = ["source_file", "source_row", "order_key"]
    no_settle = L.unsettled(ship, settle).select(
        F.lit("no-settle").alias("report"), *cols, F.lit(None).cast("string").alias("supplier")
    )
    no_send = L.unshipped(settle, ship).select(
        F.lit("no-send").alias("report"), *cols, F.lit(None).cast("string").alias("supplier")
    )
    payable = L.payable_claims(claims).select(*cols)
    with_sender = L.lookup(payable, L.first_supplier(ship)).select(F.lit("with-sender").alias("report"), *cols, "supplier")
    return no_settle.unionByName(no_send).unionByName(with_sender)


def write_reports(reports: DataFrame, out_dir: str) -> None:
    """Write one all-text CSV per report tag and source file that has rows.

    Rows of one (report, source file) pair are brought to one task so each pair
    gives exactly one file.
    """
    text = reports.select(*[F.col(c).cast("string").alias(c) for c in reports.columns])
    (
        text.repartition("report", "source_file")
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("report", "source_file")
        .csv(out_dir)
    )


def reconcile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three reports per tag and source file; return the report rows."""
    reports = reconciliation_reports(spark, data_dir)
    out = f"{new_run_dir(spark, 'reports')}/reports"
    write_reports(reports, out)
    return read_reports(spark, out)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "source_row string, order_key string, supplier string, report string, source_file string"
    df = spark.read.schema(schema).option("header", True).option("multiLine", True).option("basePath", out_dir).csv(out_dir)
    return df.select(
        "report", "source_file", F.col("source_row").cast("int").alias("source_row"), "order_key", "supplier"
    )


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and list each written file with its row count."""
    reports = reconciliation_reports(spark, data_dir)
    out = f"{new_run_dir(spark, 'reports')}/reports"
    write_reports(reports, out)
    schema = "source_row string, order_key string, supplier string, report string, source_file string"
    df = spark.read.schema(schema).option("header", True).option("multiLine", True).option("basePath", out).csv(out)
    per_file = df.groupBy("report", "source_file", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_file.select("report", "source_file", "rows")


def full_line_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports with all columns of the reported lines and read them back."""
    ship, settle = _lines(spark, data_dir, L.SHIP), _lines(spark, data_dir, L.SETTLE)
    reports = L.full_lines(ship, settle, _lines(spark, data_dir, L.CLAIMS, require_key=False))
    folder = new_run_dir(spark, "full_reports")
    reports = stored(reports, f"{folder}/lines")
    write_records(reports, f"{folder}/reports", ["report", "source_file"], "source_row")
    return read_records(spark, f"{folder}/reports", ["report", "source_file"], reports.agg(F.max(F.size("header"))).first()[0] or 1)


def settlement_delay_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an order's first shipment to its first settlement, per supplier."""
    ship = _lines(spark, data_dir, L.SHIP)
    shipped = L.first_day(ship, L.SHIPPED_HEADER, "shipped")
    settled = L.first_day(_lines(spark, data_dir, L.SETTLE), L.SETTLED_HEADER, "settled")
    orders = shipped.join(settled, "order_key").join(L.first_supplier(ship), "order_key")
    days = F.datediff("settled", "shipped")
    return orders.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days).alias("avg_days"),
        F.median(days).alias("median_days"),  # exact: it counts how often each number of days occurs
        F.max(days).cast("bigint").alias("max_days"),
    )


def supplier_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and supplier: amounts settled, charged back for claims, and what is left."""
    ship, nothing = L.first_supplier(_lines(spark, data_dir, L.SHIP)), F.lit(None).cast("double")
    settle, claims = _lines(spark, data_dir, L.SETTLE), L.payable_claims(_lines(spark, data_dir, L.CLAIMS, require_key=False))
    keys = ["source_file", "source_row", "order_key", F.col("folder").alias("month")]
    amount = parse_amount(L.cell_under(L.SETTLED_AMOUNT_HEADER))
    rows = settle.select(*keys, amount.alias("settled"), nothing.alias("refund"), nothing.alias("compensation"))
    rows = L.lookup(rows.unionByName(claims.select(*keys, nothing.alias("settled"), "refund", "compensation")), ship)
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("settled", "refund", "compensation")]
    net = F.round(F.col("settled") - F.col("refund") - F.col("compensation"), 2)
    return rows.groupBy("month", "supplier").agg(*sums).withColumn("net", net)


# Months carried forward by default.
CARRY_PERIODS = ("202410", "202411", "202412")


def carry_forward_open_items(spark: SparkSession, data_dir: str, periods=CARRY_PERIODS) -> DataFrame:
    """Roll unsettled shipment lines forward month by month.

    Each month's open items are stored and become the next month's starting ledger;
    the inputs are only read.
    """
    ship = _lines(spark, data_dir, L.SHIP).select(
        "source_file", "source_row", "order_key", L.shipment_month(F.col("file_name")).alias("month")
    )
    settle = _lines(spark, data_dir, L.SETTLE).select("order_key", F.col("folder").alias("month"))
    store = f"{new_run_dir(spark, 'open_items')}/open_items"
    carried = None
    for i, period in enumerate(periods):
        new = F.col("month") <= period
        if i:  # months between two periods are new as well
            new &= F.col("month") > periods[i - 1]
        open_now = L.open_items_step(carried, ship.where(new), settle, period)
        path = f"{store}/period={period}"
        open_now.write.mode("overwrite").parquet(path)
        carried = spark.read.schema(open_now.schema).parquet(path)
    schema = "source_file string, source_row int, order_key string, month string, period string"
    out = spark.read.schema(schema).option("basePath", store).parquet(store)
    return out.select("period", "source_file", "source_row", "order_key")


def approx_distinct_orders_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders shipped per supplier (HyperLogLog++, 1% relative error)."""
    ship = _lines(spark, data_dir, L.SHIP)
    return ship.groupBy("supplier").agg(
        F.approx_count_distinct("order_key", 0.01).cast("double").alias("orders_est")
    )
