"""Files with a header each, repeated header names, and metric batches over dates without rows."""

from pyspark.sql import functions as F

from tallyspark.plans import metric_runs
from tallyspark.session import new_run_dir
from tallyspark.sources.ledger_tree import fields_by_header
from tallyspark.sources.records import read_records, write_records


def test_records_come_back_unchanged_under_their_own_header(spark):
    # Cells made up for the test: quotes, separators, white space and line breaks of all kinds.
    odd = ['a"b', ' x ', "1\r\n2", "\n", "\r", ",", "\t007", "\\", '\\"', "", None, "＃"]
    rows = [("one", 1, ["n"], [None]), ("one", 2, ["n"], ["5"]), ("a/b=c d", 1, [f"h{i}\n" for i in range(12)], odd)]
    table = spark.createDataFrame(rows, "file string, line int, header array<string>, cells array<string>")
    path = f"{new_run_dir(spark, 'test')}/files"
    write_records(table, path, ["file"], "line")
    back = read_records(spark, path, ["file"], 12).collect()
    assert sorted(map(tuple, back), key=str) == sorted([(f, h, [c or None for c in cells]) for f, _, h, cells in rows], key=str)


def test_of_repeated_header_names_the_leftmost_counts(spark):
    files = spark.createDataFrame([("f", ["a", "b", "a", "c"])], "path string, header array<string>")
    lines = spark.createDataFrame([("f", 1, ["1", "2", "3"])], "path string, line_no int, cells array<string>")
    assert fields_by_header(files, lines).collect()[0].fields == {"a": "1", "b": "2", "c": None}


def test_summary_lists_every_metric_on_every_date_of_its_source(spark, small):
    rows = {(r.tenant_no, r.index_name, r.work_date): r.rows for r in metric_runs.metric_batch_summary(spark, small).collect()}
    accounts = spark.read.parquet(f"{small}/acct_snap.parquet").select("tenant", F.to_date("work_date", "yyyyMMdd").alias("d")).distinct()
    dates = {t: {r.d for r in accounts.collect() if r.tenant == t} for t in ("0101", "0318")}
    assert {d for t, m, d in rows if (t, m) == ("0318", "bal_by_area")} == dates["0318"]
    assert {d: n for (t, m, d), n in rows.items() if (t, m) == ("0101", "bal_total")} == dict.fromkeys(dates["0101"], 1)
    stored = {(r.tenant, r.index_name, r.work_date): r.rows for r in metric_runs.metric_batch(spark, small).collect()}
    assert {k: n for k, n in rows.items() if n} == stored
