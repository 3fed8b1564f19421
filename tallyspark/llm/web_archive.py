"""Write pages as WARC archives, and merge their indexes into ordered capture histories.

Archives are plain WARC files (gzip) that Spark's text writer lays down, so they may lie in any store that Spark
writes to. A page whose payload another one holds too becomes a revisit record that refers to it. Each reading
task sorts its index entries into runs; runs then meet by ranges of URL key and capture time, where a loser tree
merges them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import new_run_dir

_LINE = "\r\n"
_FIELDS = "url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Entries that a task sorts at a time.
RUN_ENTRIES = 200_000


def url_key(url: str) -> str:
    """A URL with its host's parts reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, path: str, captured: Column, least_revisit: int = 0, key: str = "page_id", url: str = "url", payload: str = "html") -> str:
    """Write one record per page below ``path`` and return the mark that starts each record there.

    Of equal payloads of at least ``least_revisit`` bytes, the page with the largest key is a response and the others
    are revisits of it; rows that repeat that key and payload are responses too. A null payload is empty.
    """
    mark = f"WARC/1.1{_LINE}WARC-Archive-Run: {uuid.uuid4()}{_LINE}"
    rows = pages.select(F.col(key).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]+", "%0A").alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"),
                        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    rows = rows.withColumns({"sha": F.sha1("payload"), "bytes": F.octet_length("payload")})
    repeated = rows.where(F.col("bytes") >= least_revisit).groupBy("sha").agg(F.max("id").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, "sha", "left")
    revisit = F.col("origin").isNotNull() & ~F.col("origin").eqNullSafe(F.col("id"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE))
    record = F.concat(
        F.lit(mark), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")), F.coalesce(header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))), F.lit("")),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("origin"), F.lit(">")))).otherwise(""),
        header("WARC-Target-URI", F.col("url")), F.coalesce(header("WARC-Date", F.col("captured")), F.lit("")), header("WARC-Payload-Digest", F.concat(F.lit("sha1-hex:"), F.col("sha"))),
        header("WARC-Payload-Length", F.col("bytes")), F.lit(f"Content-Type: text/html{_LINE}"), header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(_LINE), F.when(revisit, "").otherwise(F.col("payload")), F.lit(_LINE),
    )
    rows.select(record.alias("value")).write.option("lineSep", _LINE).option("compression", "gzip").text(path)
    return mark


def _entry(record: bytes) -> tuple:
    """A record's index entry; a response's size and digest come from its payload."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(_LINE))
    number = lambda name: int(fields[name][10:-1]) if name in fields else None
    size, digest = int(fields["WARC-Payload-Length"]), bytes.fromhex(fields["WARC-Payload-Digest"].removeprefix("sha1-hex:"))
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])]
        if len(payload) != size or hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    url = fields["WARC-Target-URI"]
    return url_key(url), fields.get("WARC-Date", ""), number("WARC-Record-ID"), url, size, base64.b32encode(digest).decode(), fields["WARC-Type"], number("WARC-Refers-To")


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison for each level and entry."""
    k = len(runs)
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    keys = [None if h is None else _order(h) for h in heads]
    before = lambda a, b: keys[b] is None or (keys[a] is not None and (keys[a], a) < (keys[b], b))
    losers = [0] * max(k, 1)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        won, losers[node] = (a, b) if before(a, b) else (b, a)
        return won

    winner = play(1) if k else 0
    while k and keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = None if heads[winner] is None else _order(heads[winner])
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _batch(entries: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*entries), kinds)], schema=kinds)


def capture_histories(spark: SparkSession, path: str, mark: str) -> DataFrame:
    """The index of all archives below ``path``, ordered by URL key, capture time and page within and across partitions."""
    kinds = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in _FIELDS.split(", ")])
    with_run = kinds.append(pa.field("run", pa.int64()))

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, run = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            held += [_entry(r) for r in batch["value"].cast(pa.binary()).to_pylist() if r]
            if len(held) >= RUN_ENTRIES:
                yield _batch([(*e, run) for e in sorted(held, key=_order)], with_run)
                held, run = [], run + 1
        if held:
            yield _batch([(*e, run) for e in sorted(held, key=_order)], with_run)

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run: dict[int, list[tuple]] = {}
        for batch in batches:
            for *entry, run in zip(*(c.to_pylist() for c in batch.columns)):
                by_run.setdefault(run, []).append(tuple(entry))
        # A shuffle may hand a run's entries over in pieces; sorting one that is in order costs one pass.
        out = []
        for entry in merge_runs([sorted(r, key=_order) for _, r in sorted(by_run.items())]):
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out, kinds)
                out = []
        if out:
            yield _batch(out, kinds)

    records = spark.read.option("lineSep", mark).text(path)
    return records.mapInArrow(runs, f"{_FIELDS}, run long").repartitionByRange("url_key", "captured", "page_id").mapInArrow(merged, _FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages, read the archives back and tell each page's record.

    The pages carry no time of capture, so each counts as captured as many seconds after 1970 as its id says.
    """
    pages, path = spark.read.parquet(f"{data_dir}/pages.parquet"), new_run_dir(spark, "archives")
    mark = write_archives(pages, path, F.timestamp_seconds("page_id"))
    return capture_histories(spark, path, mark).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
