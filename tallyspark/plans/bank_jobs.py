"""Bank metric jobs over the staged extracts of a data folder.

Each job takes a session and the folder holding the staged tables and returns a
DataFrame. Jobs that store tables write below a fresh run folder of the shared
checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dimensions import DEFAULT_DIMENSIONS, born_before_1970, decade, valid_day_text
from tallyspark.functions.predicates import calendar_filter, predicate_sql
from tallyspark.operators.composite import composite
from tallyspark.operators.current import current_rows
from tallyspark.operators.history import versions
from tallyspark.operators.mapping import conform_schema, expand_dimensions, map_columns
from tallyspark.operators.metrics import base_metric, metric_condition, period_metric
from tallyspark.plans.facts import (
    ACCOUNT,
    CUSTOMER,
    CUSTOMER_MAPPING,
    PRODUCT,
    PRODUCT_MAPPING,
    account_fact,
    customer_fact,
    load_and_store,
    product_fact,
    store_wide_account,
    table,
    wide_account,
    wide_account_fact,
)
from tallyspark.session import new_run_dir
from tallyspark.sources import snapshots as S
from tallyspark.specs import DAILY, PERIOD, Fact, Field, Mapping, Metric, Predicate, metrics_from_tables

# --- mapping and dimensions ----------------------------------------------------


def map_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer extract columns mapped by position; org feeds two fields, risk_level has no source."""
    mapping = Mapping(
        "cust_snap",
        "f_cust_info",
        (
            ("cust_no", 1),
            ("sex", 2),
            ("org", 3),
            ("org_area", 3),
            ("birth", 4),
            ("marriage", 5),
            ("data_dttm", 6),
            ("risk_level", None),
            ("tenant", 7),
            ("work_date", 8),
        ),
    )
    return map_columns(table(spark, data_dir, "cust_snap"), mapping)


def conform_product_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product extract rows with declared names, order and types (integer flags)."""
    fact = Fact(
        "f_dept_prd",
        (
            Field("prd_no"),
            Field("prd_type"),
            Field("dh_flag", "Int"),
            Field("duration", "Int"),
            Field("data_dttm"),
        ),
    )
    mapped = map_columns(table(spark, data_dir, "prd_snap"), PRODUCT_MAPPING, keep=("tenant", "work_date", "loaded_at"))
    return conform_schema(mapped, fact, keep=("tenant", "work_date", "loaded_at"))


def expand_customer_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer extract row with code, area, birth and date attributes.

    ``marriage`` is given a class that is not registered, so it passes through.
    """
    fact = Fact(
        "f_cust_info",
        (
            Field("cust_no"),
            Field("sex", dimension="Code"),
            Field("org", dimension="Area"),
            Field("birth", dimension="Birth"),
            Field("marriage", dimension="Marital"),
            Field("data_dttm", dimension="Dttm"),
        ),
    )
    mapped = map_columns(table(spark, data_dir, "cust_snap"), CUSTOMER_MAPPING, keep=("tenant", "work_date"))
    expanded = expand_dimensions(mapped, fact, as_of=F.col("work_date"))
    return expanded.select("tenant", "work_date", *[f.name for f in fact.fields])


def _flat(struct_col: str, attrs) -> list:
    return [F.col(f"{struct_col}.{a}").alias(a) for a in attrs]


def date_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date attributes of every distinct last-activity text of the account extract."""
    dttm = DEFAULT_DIMENSIONS.get("Dttm")
    distinct = table(spark, data_dir, "acct_snap").select("dttm").distinct()
    return distinct.select("dttm", dttm.expand(F.col("dttm")).alias("d")).select(
        "dttm", *_flat("d", dttm.attribute_names)
    )


def birth_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-year digit and age as of the snapshot date, per distinct (birth, date)."""
    birth = DEFAULT_DIMENSIONS.get("Birth")
    distinct = table(spark, data_dir, "cust_snap").select("birth", "work_date").distinct()
    return distinct.select(
        "birth", "work_date", birth.expand(F.col("birth"), F.col("work_date")).alias("b")
    ).select("birth", "work_date", *_flat("b", birth.attribute_names))


def area_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, city and county of every distinct customer area code."""
    area = DEFAULT_DIMENSIONS.get("Area")
    distinct = table(spark, data_dir, "cust_snap").select("org").distinct()
    return distinct.select("org", area.expand(F.col("org")).alias("a")).select("org", *_flat("a", area.attribute_names))


def code_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code attribute of every distinct sex and marriage code."""
    code = DEFAULT_DIMENSIONS.get("Code")
    cust = table(spark, data_dir, "cust_snap")
    pairs = cust.select(
        F.explode(
            F.array(
                F.struct(F.lit("sex").alias("field"), F.col("sex").alias("raw")),
                F.struct(F.lit("marriage").alias("field"), F.col("marriage").alias("raw")),
            )
        ).alias("p")
    ).select("p.field", "p.raw").distinct()
    return pairs.select("field", "raw", code.expand(F.col("raw")).getField("value").alias("value"))


# A user-defined birth dimension registered beside the built-in classes.
BIRTH_DECADE = "BirthDecade"
CUSTOM_DIMENSIONS = DEFAULT_DIMENSIONS.register(BIRTH_DECADE, {"decade": decade, "pre1970": born_before_1970})


def custom_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade and born-before-1970 attributes of every distinct birth date."""
    dim = CUSTOM_DIMENSIONS.get(BIRTH_DECADE)
    distinct = table(spark, data_dir, "cust_snap").select("birth").distinct()
    return distinct.select("birth", dim.expand(F.col("birth")).alias("b")).select(
        "birth", *_flat("b", dim.attribute_names)
    )


# --- facts -----------------------------------------------------------------------


def load_account_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the account fact per tenant and date and read it back."""
    return load_and_store(spark, data_dir, ACCOUNT, new_run_dir(spark, "facts"))


def load_customer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer fact (ages as of each snapshot date) and read it back."""
    return load_and_store(spark, data_dir, CUSTOMER, new_run_dir(spark, "facts"))


def load_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product fact per tenant and date and read it back."""
    return load_and_store(spark, data_dir, PRODUCT, new_run_dir(spark, "facts"))


def load_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three facts and report the rows stored per fact and snapshot."""
    root = new_run_dir(spark, "facts")
    out = None
    for fact in (ACCOUNT, CUSTOMER, PRODUCT):
        stored = load_and_store(spark, data_dir, fact, root)
        counts = stored.groupBy("tenant", "work_date").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(fact.name).alias("fact"), "tenant", "work_date", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def widen_account_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide account fact under its own name and read it back."""
    root = new_run_dir(spark, "facts")
    accounts, customers, products = (load_and_store(spark, data_dir, f, root) for f in (ACCOUNT, CUSTOMER, PRODUCT))
    return store_wide_account(accounts, customers, products, root)


def star_join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account fact rows with their product's attributes of the same tenant and date."""
    wide = wide_account(account_fact(spark, data_dir), None, product_fact(spark, data_dir))
    return wide.select("tenant", "work_date", "acc_no", "bal", "prd_no", "prd_type", "dh_flag", "duration")


# --- filters ----------------------------------------------------------------------


def _definitions(spark: SparkSession, data_dir: str, metric_type: str | None = None, tenant: str | None = None):
    return metrics_from_tables(
        table(spark, data_dir, "metric_defs"),
        table(spark, data_dir, "metric_fields"),
        table(spark, data_dir, "metric_filters"),
        tenant=tenant,
        metric_type=metric_type,
    )


def _metric_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Sources a daily metric may name, all tenants at once."""
    return {
        "w_dept_acc": wide_account_fact(spark, data_dir),
        "f_dept_acc": account_fact(spark, data_dir),
        "w_cust_info": customer_fact(spark, data_dir),
        "f_cust_info": customer_fact(spark, data_dir),
        "f_dept_prd": product_fact(spark, data_dir),
    }


# Row counts over these sources equal those over the source they map to: the wide
# account fact has one row per account row and all of its columns, and the customer
# sources are the same fact. Counting them together scans each extract once.
_COUNT_SOURCE = {"f_dept_acc": "w_dept_acc", "f_cust_info": "w_cust_info"}


def _per_source_counts(source: DataFrame, tests: list[tuple[tuple[str, ...], str, F.Column]], id_names) -> DataFrame:
    """Count rows passing each ``(ids, tenant, condition)`` per tenant and date in one pass."""
    aggs = [
        F.count_if((F.col("tenant") == F.lit(tenant)) & F.coalesce(cond, F.lit(False))).alias(f"c{i}")
        for i, (_, tenant, cond) in enumerate(tests)
    ]
    grouped = source.groupBy("tenant", "work_date").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(tenant).alias("t"),
                *[F.lit(v).alias(n) for n, v in zip(id_names, ids)],
                F.col(f"c{i}").alias("n"),
            )
            for i, (ids, tenant, _) in enumerate(tests)
        ]
    )
    exploded = grouped.select("tenant", "work_date", F.explode(entries).alias("e"))
    return exploded.where(F.col("tenant") == F.col("e.t"))


def named_predicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matching each stored row filter of the daily metrics, per snapshot date."""
    sources = _metric_sources(spark, data_dir)
    out = None
    metrics = _definitions(spark, data_dir, DAILY)
    by_source: dict[str, list] = {}
    for m in metrics:
        for p in m.predicates:
            source = _COUNT_SOURCE.get(m.source, m.source)
            by_source.setdefault(source, []).append(((m.tenant, m.name, p.name), m.tenant, F.expr(predicate_sql(p))))
    for source, tests in by_source.items():
        counts = _per_source_counts(sources[source], tests, ("tenant_no", "index_name", "filter_name"))
        rows = counts.select(
            F.col("e.tenant_no").alias("tenant_no"),
            F.col("e.index_name").alias("index_name"),
            F.col("e.filter_name").alias("filter_name"),
            "work_date",
            F.col("e.n").alias("matched"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def boolean_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing each daily metric's boolean filter expression, per snapshot date."""
    sources = _metric_sources(spark, data_dir)
    by_source: dict[str, list] = {}
    for m in _definitions(spark, data_dir, DAILY):
        cond = metric_condition(m)
        source = _COUNT_SOURCE.get(m.source, m.source)
        by_source.setdefault(source, []).append(((m.tenant, m.name), m.tenant, F.lit(True) if cond is None else cond))
    out = None
    for source, tests in by_source.items():
        counts = _per_source_counts(sources[source], tests, ("tenant_no", "index_name"))
        rows = counts.select(
            F.col("e.tenant_no").alias("tenant_no"),
            F.col("e.index_name").alias("index_name"),
            "work_date",
            F.col("e.n").alias("passed"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def attribute_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide account rows of customers born in years ending 1, 2 or 5 with December activity."""
    metric = Metric(
        tenant="*",
        name="bal_birth_digit_december",
        type=DAILY,
        source="w_dept_acc",
        filter_exp="f_years&f_december",
        dimensions=("acc_no", "bal"),
        predicates=(
            Predicate("f_years", "birth.years", "in", "('1', '2', '5')"),
            Predicate("f_december", "data_dttm.month", "=", "'12'"),
        ),
    )
    wide = wide_account_fact(spark, data_dir, customers=True, products=False)
    return base_metric(wide, metric)


def calendar_filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each period metric, the account snapshot dates its calendar filter chooses."""
    dates = (
        table(spark, data_dir, "acct_snap")
        .select("tenant", F.to_date("work_date", "yyyyMMdd").alias("work_date"))
        .distinct()
    )
    chosen = [
        F.when((F.col("tenant") == m.tenant) & calendar_filter(m.filter_exp, m.predicate_map()), F.lit(m.name))
        for m in _definitions(spark, data_dir, PERIOD)
    ]
    names = F.array_compact(F.array(F.lit(None).cast("string"), *chosen))
    return dates.select(F.col("tenant").alias("tenant_no"), F.explode(names).alias("index_name"), "work_date")


def chosen_snapshot_dates(spark: SparkSession, data_dir: str, metric: Metric) -> list[str]:
    """Account snapshot dates, as staged, that a period metric's calendar filter chooses; at most one for each calendar day."""
    dates = table(spark, data_dir, "acct_snap").select("work_date", F.to_date("work_date", "yyyyMMdd").alias("day")).distinct()
    chosen = dates.where(calendar_filter(metric.filter_exp, metric.predicate_map(), "day"))
    return sorted(r.work_date for r in chosen.collect())


# --- metrics ----------------------------------------------------------------------


LARGE_BALANCES = Metric(
    "0101", "bal_detail_big", DAILY, "f_dept_acc", "f_big", ("acc_no", "bal"), (), (Predicate("f_big", "bal", ">=", "1000000"),)
)
NON_NEGATIVE_TOTAL = Metric(
    "*", "bal_total", DAILY, "f_dept_acc", "f_pos | f_zero", (), (("bal", "sum"),),
    (Predicate("f_pos", "bal", ">", "0"), Predicate("f_zero", "bal", "=", "0")),
)
SECOND_HALF_MAXIMUM = Metric(
    "0205", "bal_by_prd_type_h2", PERIOD, "bal_by_prd_type", "h2&yr", ("prd_type_value",), (("bal", "max"),),
    (Predicate("h2", "halfYear", "=", "2"), Predicate("yr", "year", "!=", "2023")),
)


def detail_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant 0101's detail metric of large balances: the filtered projection."""
    accounts = account_fact(spark, data_dir).where(F.col("tenant") == LARGE_BALANCES.tenant)
    return base_metric(accounts, LARGE_BALANCES)


POSITIVE_BALANCE_BY_PRODUCT_TYPE = Metric(
    tenant="*",
    name="bal_by_prd_type",
    type=DAILY,
    source="w_dept_acc",
    filter_exp="f_pos",
    dimensions=("prd_type.value",),
    measures=(("bal", "sum"),),
    predicates=(Predicate("f_pos", "bal", ">", "0"),),
)


def positive_balance_by_product_type(spark: SparkSession, data_dir: str, work_dates: list[str] | None = None) -> DataFrame:
    """Daily total positive balance by product type, every tenant and date or those given."""
    wide = wide_account(account_fact(spark, data_dir, work_dates), None, product_fact(spark, data_dir, work_dates))
    return base_metric(wide, POSITIVE_BALANCE_BY_PRODUCT_TYPE)


def non_negative_balance_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total of non-negative balances (no grouping field), every tenant."""
    return base_metric(account_fact(spark, data_dir), NON_NEGATIVE_TOTAL)


def max_daily_balance_second_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant 0205's period metric: largest daily positive-balance total per product type."""
    dates = chosen_snapshot_dates(spark, data_dir, SECOND_HALF_MAXIMUM)
    daily = positive_balance_by_product_type(spark, data_dir, dates).where(F.col("tenant") == SECOND_HALF_MAXIMUM.tenant)
    return period_metric(daily, SECOND_HALF_MAXIMUM)


def _balance_and_count_by_sex(spark: SparkSession, data_dir: str, dates: list[str] | None = None) -> DataFrame:
    """Sum of balance and count of accounts per tenant, date and customer sex value.

    Both measures group the same rows by the same dimension with no filter, so they
    are one aggregation over one scan instead of two metrics joined afterwards.
    """
    wide = wide_account(account_fact(spark, data_dir, dates), customer_fact(spark, data_dir, dates), None)
    both = Metric("*", "bal_and_count_by_sex", DAILY, "w_dept_acc", "", ("sex.value",), (("bal", "sum"), ("acc_no", "count")))
    return base_metric(wide, both)


def align_sex_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance total and account count per tenant and sex on 2024-12-31, aligned."""
    m = _balance_and_count_by_sex(spark, data_dir, ["20241231"])
    dims = ["tenant", "work_date", "sex_value"]
    out = composite({"m": m}, dims, [("bal", "m.bal"), ("acc_no", "m.acc_no")])
    return out.select("tenant", "sex_value", "bal", "acc_no")


def average_balance_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite bal / acc_no (average balance per account) per tenant, date and sex."""
    m = _balance_and_count_by_sex(spark, data_dir)
    dims = ["tenant", "work_date", "sex_value"]
    return composite({"m": m}, dims, [("avg_bal", "m.bal / m.acc_no")])


def _at(df: DataFrame, work_date: str) -> DataFrame:
    return df.where(F.col("work_date") == F.to_date(F.lit(work_date), "yyyyMMdd")).drop("work_date")


def month_over_month_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of positive balances by product type, 2024-12-31 against 2024-11-30."""
    dates = ["20241231", "20241130"]
    wide = wide_account(account_fact(spark, data_dir, dates), None, product_fact(spark, data_dir, dates))
    daily = base_metric(wide, POSITIVE_BALANCE_BY_PRODUCT_TYPE)
    dims = ["tenant", "prd_type_value"]
    return composite(
        {"cur": _at(daily, "20241231"), "prev": _at(daily, "20241130")},
        dims,
        [("cur_bal", "cur.bal"), ("prev_bal", "prev.bal"), ("growth", "(cur.bal - prev.bal) / prev.bal")],
    )


def year_over_year_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance by customer province, November 2024 month-end against November 2023."""
    dates = ["20241130", "20231130"]
    wide = wide_account(account_fact(spark, data_dir, dates), customer_fact(spark, data_dir, dates), None).withColumn(
        "province",
        F.when(F.col("org").isNotNull(), DEFAULT_DIMENSIONS.get("Area").expand(F.col("org.value")).getField("province")),
    )
    metric = Metric("*", "bal_by_province", DAILY, "w_dept_acc", "", ("province",), (("bal", "sum"),))
    daily = base_metric(wide, metric)
    dims = ["tenant", "province"]
    return composite(
        {"cur": _at(daily, "20241130"), "prev": _at(daily, "20231130")},
        dims,
        [("cur_bal", "cur.bal"), ("prev_bal", "prev.bal"), ("change", "cur.bal - prev.bal")],
    )


def customer_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily customer counts by age in whole years, every tenant."""
    metric = Metric("*", "cust_cnt_by_age", DAILY, "w_cust_info", "", ("birth.ages",), (("cust_no", "count"),))
    out = base_metric(customer_fact(spark, data_dir), metric)
    return out.select("tenant", "work_date", F.col("birth_ages").alias("ages"), F.col("cust_no").alias("customers"))


def demand_balance_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive demand-deposit balance by the customer's province, every tenant."""
    wide = wide_account_fact(spark, data_dir).withColumn(
        "province",
        F.when(F.col("org").isNotNull(), DEFAULT_DIMENSIONS.get("Area").expand(F.col("org.value")).getField("province")),
    )
    metric = Metric(
        "*",
        "bal_by_area",
        DAILY,
        "w_dept_acc",
        "f_pos&f_demand",
        ("province",),
        (("bal", "sum"),),
        (Predicate("f_pos", "bal", ">", "0"), Predicate("f_demand", "dh_flag.value", "=", "'1'")),
    )
    return base_metric(wide, metric)


def account_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and snapshot date: accounts held, opened and closed since the previous snapshot.

    Snapshot dates are numbered per tenant (a small window over the distinct dates,
    broadcast back). Each account's presence is then ordered by that number in a
    window per account, which holds at most one row per snapshot date: a gap
    before a presence is an opening, a gap after one is a closing at the next
    snapshot. The first snapshot of a tenant has no previous one, so its opened and
    closed counts are null.
    """
    keys = table(spark, data_dir, "acct_snap").select("tenant", "work_date", "acc_no").distinct()
    keys = S.stored(keys, f"{new_run_dir(spark, 'churn')}/keys")
    dates = keys.select("tenant", "work_date").distinct()
    numbered = dates.withColumn(
        "idx", F.dense_rank().over(Window.partitionBy("tenant").orderBy("work_date"))
    ).withColumn("last_idx", F.max("idx").over(Window.partitionBy("tenant")))
    held = keys.join(numbered, ["tenant", "work_date"])
    per_account = Window.partitionBy("tenant", "acc_no").orderBy("idx")
    marked = held.select(
        "tenant",
        "idx",
        "last_idx",
        ((F.col("idx") > 1) & F.coalesce(F.lag("idx").over(per_account) != F.col("idx") - 1, F.lit(True))).alias("opened"),
        (
            (F.col("idx") < F.col("last_idx"))
            & F.coalesce(F.lead("idx").over(per_account) != F.col("idx") + 1, F.lit(True))
        ).alias("closes_next"),
    )
    held_counts = marked.groupBy("tenant", "idx").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("opened").alias("opened")
    )
    closed = (
        marked.where("closes_next")
        .groupBy("tenant", (F.col("idx") + 1).alias("idx"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    out = numbered.join(held_counts, ["tenant", "idx"]).join(closed, ["tenant", "idx"], "left")
    first = F.col("idx") == 1
    return out.select(
        "tenant",
        F.to_date("work_date", "yyyyMMdd").alias("work_date"),
        "accounts",
        F.when(~first, F.col("opened")).alias("opened"),
        F.when(~first, F.coalesce(F.col("closed"), F.lit(0))).cast("bigint").alias("closed"),
    )


# Days without activity after which an account counts as dormant.
DORMANT_AFTER_DAYS = 180


def dormant_accounts(spark: SparkSession, data_dir: str, days: int = DORMANT_AFTER_DAYS) -> DataFrame:
    """Per tenant and snapshot date: accounts, dormant accounts and their balance.

    An account is dormant when its last activity (the date part of ``dttm``) lies
    more than ``days`` days before the snapshot date. Accounts whose activity text is
    not a valid date are counted apart as ``unknown_activity``.
    """
    cur = current_rows(table(spark, data_dir, "acct_snap"), ["tenant", "work_date", "acc_no"])
    snapshot = F.to_date("work_date", "yyyyMMdd")
    activity = F.try_to_date(valid_day_text(F.col("dttm")), "yyyyMMdd")
    idle = F.datediff(snapshot, activity)
    dormant = idle > days
    return cur.groupBy("tenant", snapshot.alias("work_date")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(dormant).alias("dormant"),
        F.sum(F.when(dormant, F.col("bal"))).alias("dormant_bal"),
        F.count_if(activity.isNull()).alias("unknown_activity"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a customer's attributes with the snapshot dates between which it was valid."""
    current = current_rows(table(spark, data_dir, "cust_snap"), ["tenant", "work_date", "cust_no"])
    dated = current.withColumn("work_date", F.to_date("work_date", "yyyyMMdd"))
    return versions(dated, ["tenant", "cust_no"], "work_date", ["sex", "org", "birth", "marriage"])
