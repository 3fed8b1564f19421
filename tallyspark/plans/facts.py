"""The bank deposit fact model and its extract-to-fact loads.

Three staged extracts land every business date for every tenant: deposit accounts,
customers and products. Each is loaded into a fact: current rows only (latest load
per key, repeats once), columns mapped by position, typed, and dimension fields
expanded into struct attributes. The account fact refers to the customer and
product facts, which the wide account fact joins within the same tenant and date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyspark.functions.dimensions import DEFAULT_DIMENSIONS, DimensionRegistry
from tallyspark.operators.current import current_rows
from tallyspark.operators.mapping import conform_schema, expand_dimensions, map_columns
from tallyspark.operators.star import star_join
from tallyspark.sources.snapshots import deal_by_position, read_store, write_snapshots
from tallyspark.specs import Fact, Field, Mapping

ACCOUNT = Fact(
    "f_dept_acc",
    (
        Field("acc_no"),
        Field("bal", "Double"),
        Field("cust", related="f_cust_info"),
        Field("prd_no", related="f_dept_prd"),
        Field("data_dttm", dimension="Dttm"),
    ),
)
CUSTOMER = Fact(
    "f_cust_info",
    (
        Field("cust_no"),
        Field("sex", dimension="Code"),
        Field("org", dimension="Code"),
        Field("birth", dimension="Birth"),
        Field("marriage", dimension="Code"),
        Field("data_dttm", dimension="Dttm"),
    ),
)
PRODUCT = Fact(
    "f_dept_prd",
    (
        Field("prd_no"),
        Field("prd_type", dimension="Code"),
        Field("dh_flag", dimension="Code"),
        Field("duration", dimension="Code"),
        Field("data_dttm", dimension="Dttm"),
    ),
)

# Extract column positions feeding each fact field.
ACCOUNT_MAPPING = Mapping(
    "acct_snap", "f_dept_acc", (("acc_no", 1), ("bal", 2), ("cust", 3), ("prd_no", 4), ("data_dttm", 5))
)
CUSTOMER_MAPPING = Mapping(
    "cust_snap",
    "f_cust_info",
    (("cust_no", 1), ("sex", 2), ("org", 3), ("birth", 4), ("marriage", 5), ("data_dttm", 6)),
)
PRODUCT_MAPPING = Mapping(
    "prd_snap",
    "f_dept_prd",
    (("prd_no", 1), ("prd_type", 2), ("dh_flag", 3), ("duration", 4), ("data_dttm", 5)),
)

WIDE_ACCOUNT = "w_dept_acc"

SCOPE = ("tenant", "work_date")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A staged table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_fact(
    extract: DataFrame,
    fact: Fact,
    mapping: Mapping,
    registry: DimensionRegistry = DEFAULT_DIMENSIONS,
    current: bool = True,
    scope: Sequence[str] = SCOPE,
) -> DataFrame:
    """Map one extract into its fact for every tenant and date it holds.

    Output: tenant, work_date (date), then the fact's fields in order. A longer
    ``scope`` keeps more columns of the extract, and latest loads are chosen within it.
    """
    key_col = extract.columns[(mapping.key or dict(mapping.positions)[fact.key]) - 1]
    rows = current_rows(extract, [*scope, key_col]) if current else extract
    mapped = map_columns(rows, mapping, keep=tuple(scope))
    typed = conform_schema(mapped, fact, keep=tuple(scope))
    expanded = expand_dimensions(typed, fact, as_of=F.col("work_date"), registry=registry)
    dated = expanded.withColumn("work_date", F.to_date("work_date", "yyyyMMdd"))
    return dated.select(*scope, *[f.name for f in fact.fields])


def load_fact_from(extracts: dict[str, DataFrame], fact: Fact, mappings: Sequence[Mapping]) -> DataFrame:
    """One fact from several extracts, given by name: each one's current rows, never merged.

    A field that an extract's mapping leaves out is null in its rows, a dimension's
    whole struct included. A field that no extract feeds is a null text.
    """
    parts = []
    for mapping in mappings:
        fed = {name for name, position in mapping.positions if position is not None}
        part = Fact(fact.name, tuple(f for f in fact.fields if f.name in fed))
        parts.append(load_fact(extracts[mapping.source], part, mapping))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    missing = {f.name: F.lit(None).cast("string") for f in fact.fields if f.name not in rows.columns}
    return rows.withColumns(missing).select(*SCOPE, *[f.name for f in fact.fields])


def extract(spark: SparkSession, data_dir: str, name: str, work_dates: Sequence[str] | None = None) -> DataFrame:
    """A staged extract, optionally only some business dates (yyyyMMdd).

    The date filter is on the stored text column, so it reaches the Parquet reader
    and skips row groups of other dates before any deduplication.
    """
    df = table(spark, data_dir, name)
    return df if work_dates is None else df.where(F.col("work_date").isin(list(work_dates)))


def account_fact(spark: SparkSession, data_dir: str, work_dates: Sequence[str] | None = None) -> DataFrame:
    return load_fact(extract(spark, data_dir, "acct_snap", work_dates), ACCOUNT, ACCOUNT_MAPPING)


def customer_fact(spark: SparkSession, data_dir: str, work_dates: Sequence[str] | None = None) -> DataFrame:
    return load_fact(extract(spark, data_dir, "cust_snap", work_dates), CUSTOMER, CUSTOMER_MAPPING)


def product_fact(spark: SparkSession, data_dir: str, work_dates: Sequence[str] | None = None) -> DataFrame:
    return load_fact(extract(spark, data_dir, "prd_snap", work_dates), PRODUCT, PRODUCT_MAPPING)


def wide_account(
    accounts: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    scope: Sequence[str] = SCOPE,
) -> DataFrame:
    """The account fact with customer and product attributes of the same tenant and date."""
    related = {}
    if customers is not None:
        related[CUSTOMER.name] = (customers, CUSTOMER)
    if products is not None:
        related[PRODUCT.name] = (products, PRODUCT)
    return star_join(accounts, ACCOUNT, related, scope)


def wide_account_fact(spark: SparkSession, data_dir: str, customers: bool = True, products: bool = True) -> DataFrame:
    """Wide account rows built straight from the extracts (no store)."""
    return wide_account(
        account_fact(spark, data_dir),
        customer_fact(spark, data_dir) if customers else None,
        product_fact(spark, data_dir) if products else None,
    )


def schema_of(df: DataFrame) -> StructType:
    """Store schema of a fact DataFrame: its columns, with the scope columns typed."""
    fields = []
    for f in df.schema.fields:
        if f.name == "work_date":
            fields.append(StructField("work_date", DateType(), True))
        else:
            fields.append(StructField(f.name, f.dataType, True))
    return StructType(fields)


def store_fact(df: DataFrame, root: str, name: str, arranged: bool = False) -> DataFrame:
    """Write a fact's snapshots under ``root/name`` and read them back.

    ``arranged`` is that of :func:`write_snapshots`.
    """
    path = f"{root}/{name}"
    write_snapshots(df, path, arranged=arranged)
    return read_store(df.sparkSession, path, schema_of(df), df.columns)


_LOADS = {
    ACCOUNT.name: ("acct_snap", ACCOUNT_MAPPING),
    CUSTOMER.name: ("cust_snap", CUSTOMER_MAPPING),
    PRODUCT.name: ("prd_snap", PRODUCT_MAPPING),
}


def load_and_store(
    spark: SparkSession, data_dir: str, fact: Fact, root: str, work_dates: Sequence[str] | None = None
) -> DataFrame:
    """Load the account, customer or product fact from its extract, store it under ``root`` and read it back.

    The extract's rows move once: ranges of tenant, date and key hold all loads of a
    key, and few of them make up a snapshot, so each task chooses the current rows of
    its range and writes them.
    """
    name, mapping = _LOADS[fact.name]
    rows = extract(spark, data_dir, name, work_dates)
    key_col = rows.columns[dict(mapping.positions)[fact.key] - 1]
    loaded = load_fact(rows.repartitionByRange(*SCOPE, key_col), fact, mapping)
    return store_fact(loaded, root, fact.name, arranged=True)


def store_wide_account(accounts: DataFrame, customers: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Store the wide account fact of stored facts under ``root`` and read it back.

    Accounts meet their customers in tasks that hold few snapshots, so the same tasks
    write the wide rows, which never move. Accounts without a customer are spread by
    their own number.
    """
    with_products = wide_account(accounts, None, products)
    keys = [(with_products, F.coalesce("cust", ACCOUNT.key)), (customers, F.col(CUSTOMER.key))]
    wide = wide_account(*deal_by_position(accounts, keys), scope=(*SCOPE, "block"))
    columns = wide_account(accounts, customers, products).columns
    return store_fact(wide.select(*columns), root, WIDE_ACCOUNT, arranged=True)
