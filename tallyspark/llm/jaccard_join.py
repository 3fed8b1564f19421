"""Exact similarity join of texts on their sets of word n-grams, by prefixes of token combinations.

Texts link when ``100 * shared >= percent * united`` of their distinct n-grams ("tokens"). All tokens
are put in one order: rare ones first, then frequent ones by how often they occur, and longer ones before shorter
ones, since long n-grams rarely repeat by chance. A text of n tokens misses at most ``n - ceil(n * percent / 100)`` of a partner's tokens. So two
linked texts share at least k of the first that many plus k: the prefix. k is two, and more for long texts.

- A rare token in the prefix is indexed alone.
- Frequent tokens in the prefix of a short text are indexed as combinations of two: if linked texts share no rare
  token there, they share such a pair. Long texts have too many pairs, so theirs are indexed alone.
- How many index entries linked texts share at least follows from both sizes. So of the entries that a text has in common
  with any other, put in order with the rarest first, only the first few are joined: a partner that shares none of these
  can't share enough of the rest.
- Groups of copies can hold thousands, so under an entry of many texts, each is first compared with one only: that with
  the largest part of its prefix shared, most likely what the others were copied from. Then what is not yet in one
  component is compared across.

Equal sets are collapsed first. A bitmap of each set, a thirtieth of its size, bounds from above what two sets share;
candidates that pass it are verified on the full sets. The result is exact but for
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyspark.llm.arrow_text import find_words, mix, shingles, slices
from tallyspark.llm.components import connected_components
from tallyspark.session import new_run_dir

#: At most so many tokens count as frequent: those that occur most often, three times or more.
MOST_FREQUENT = 1_000_000
#: Tokens that are counted together before repeated ones go on to the total.
COUNTED_TOGETHER = 4 << 20
#: Texts of up to so many tokens index pairs of frequent tokens; those of 'percent' of it index single ones (both in between).
SHORT = 60
#: Entries with more texts than this are first compared with their smallest one.
CROWD = 8


def token_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' distinct tokens in order of their hash: hashes, the bytes of each one's words (not of the space between, which varies), and each text's first position.

    A text with fewer than ``size`` words is one token; one without words has none.
    """
    words = find_words(texts)
    hashes, count = words.hashes(lower=True), np.diff(words.first)
    tokens, at = shingles(words, hashes, size)
    text = words.texts()[at]
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    span = letters[at + size] - letters[at]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.array([mix(np.array([int(h) for h in hashes[words.first[i] : words.first[i + 1]]] + [count[i]], np.uint64).cumsum() * np.uint64(31)).sum() for i in short], np.uint64)
    tokens, text, span = np.concatenate([tokens, whole]), np.concatenate([text, short]), np.concatenate([span, np.zeros(len(short), np.int64)])
    order = np.lexsort((tokens, text))
    tokens, text, span = tokens[order], text[order], span[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return tokens[new], span[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _keys(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's token set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(0xA5A5A5A5)))])
    n = np.diff(first).astype(np.uint64)
    return np.where(n > 0, mix(sums[first[1:]] - sums[first[:-1]] + n), 0).view(np.int64)


def _bitmaps(tokens: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Per text a bitmap of the cells that its tokens fall into, of at least two cells for each token."""
    n = np.diff(first)
    cells = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * n, 1))).astype(np.int64))
    start = np.concatenate([[0], np.cumsum(cells)])
    marks = np.zeros(start[-1], bool)
    marks[np.repeat(start[:-1], n) + (tokens & np.repeat(cells - 1, n).astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(marks, bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip((start[:-1] >> 3).tolist(), (start[1:] >> 3).tolist())]


def _may_link(x: bytes, y: bytes, n: int, m: int, percent: int) -> bool:
    """False if the bitmaps prove that sets of n and m tokens share too few."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    least = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(b.reshape(-1, least), axis=0) for b in (x, y))
    most = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
    return 100 * most >= percent * (n + m - most)


def _repeated(tokens: np.ndarray) -> pa.RecordBatch:
    """(token, n) for those that occur twice or more; sorts ``tokens`` in place, so that no copy is made."""
    tokens.sort()
    same = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
    first, last = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
    return pa.RecordBatch.from_arrays([pa.array(tokens[first].view(np.int64)), pa.array(last - first + 1)], names=["token", "n"])


def _frequent_tokens(docs: DataFrame, size: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that repeat most within parts of the corpus: their sorted hashes, and a level that rises with their number."""
    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.empty(COUNTED_TOGETHER, np.uint64), 0
        for part in slices(batches, "text"):
            tokens = token_sets(part["text"], size)[0]
            while len(tokens):
                now = tokens[: len(held) - n]
                held[n : n + len(now)] = now
                tokens, n = tokens[len(now) :], n + len(now)
                if n == len(held):
                    yield _repeated(held)
                    n = 0
        if n:
            yield _repeated(held[:n])

    counts = docs.select("text").mapInArrow(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where("n > 2")
    counts.select("token", F.floor(8 * F.log2("n")).cast("int").alias("level")).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    least, held = 0, 0
    for level, n in counts.groupBy("level").count().orderBy(F.desc("level")).toLocalIterator():
        held += n
        if held > MOST_FREQUENT:
            least = level + 1
            break
    often = counts.where(F.col("level") >= least).toArrow()
    token = often["token"].to_numpy().view(np.uint64)
    order = np.argsort(token)
    return token[order], often["level"].to_numpy()[order].astype(np.int16)


def _index(docs: DataFrame, size: int, percent: int, frequent) -> DataFrame:
    """(entry, node, n): what each distinct token set is indexed by."""
    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, levels = frequent.value
        for part in slices(batches, "text"):
            tokens, span, first = token_sets(part["text"], size)
            n, nodes = np.diff(first), _keys(tokens, first)
            text = np.repeat(np.arange(len(n)), n)
            level = np.zeros(len(tokens), np.int16)
            if len(often):
                at = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
                level = np.where(often[at] == tokens, levels[at], 0)
            common = level > 0
            order = np.lexsort((tokens, -span, level, text))
            prefix = n - -(-n * percent // 100) + 2 + np.where(n > SHORT, n // 20, 0)  # as in _least_shared
            kept = order[np.arange(len(tokens)) - first[text] < prefix[text]]
            long = n[text[kept]] * 100 >= SHORT * percent
            single = kept[~common[kept] | long]
            entry, node, sizes = [tokens[single]], [nodes[text[single]]], [n[text[single]]]
            paired = kept[common[kept] & (n[text[kept]] <= SHORT)]
            for own in np.split(paired, np.flatnonzero(np.diff(text[paired])) + 1):
                if len(own):
                    pool = np.sort(tokens[own])
                    i, j = np.triu_indices(len(pool), 0 if n[text[own[0]]] == 1 else 1)
                    entry.append(mix(pool[i] * np.uint64(3) + pool[j]))
                    node.append(np.full(len(i), nodes[text[own[0]]]))
                    sizes.append(np.full(len(i), n[text[own[0]]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entry).view(np.int64)), pa.array(np.concatenate(node)), pa.array(np.concatenate(sizes))], names=["entry", "node", "n"])

    return docs.select("text").mapInArrow(entries, "entry long, node long, n long")


def _sets_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, tokens) for ``nodes``; texts of others are left out where they are read, but for a few."""
    n = nodes.count()
    bits = 1 << max(16, min(28, (16 * n).bit_length()))  # at most 32 MB
    cells = nodes.select(F.pmod("node", F.lit(bits)).alias("cell")).groupBy(F.expr("cell div 65536").alias("page")).agg(F.collect_set(F.col("cell") % 65536).alias("cells"))
    marked = np.zeros(bits, bool)
    for page, own in cells.toLocalIterator():
        marked[page * 65536 + np.array(own)] = True
    marked = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens, _, first = token_sets(part["text"], size)
            keys = _keys(tokens, first)
            cell = keys % bits
            wanted = np.flatnonzero((marked.value[cell >> 3] >> (7 - (cell & 7)) & 1 == 1) & (np.diff(first) > 0))
            wanted = wanted[np.unique(keys[wanted], return_index=True)[1]]
            packed = [tokens[first[i] : first[i + 1]].tobytes() for i in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(keys[wanted]), pa.array(packed, pa.binary())], names=["node", "tokens"])

    found = docs.select("text").mapInArrow(sets, "node long, tokens binary")
    return found.groupBy("node").agg(F.first("tokens").alias("tokens"))


def _possible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their bitmaps don't rule out."""
    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_may_link(*row, percent) for row in zip(*(batch[c].to_pylist() for c in ("x", "y", "n", "m")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = bitmaps.select(F.col("node").alias("a"), F.col("bits").alias("x"), "n")
    y = bitmaps.select(F.col("node").alias("b"), F.col("bits").alias("y"), F.col("n").alias("m"))
    return pairs.select("a", "b").join(x, "a").join(y, "b").select("a", "b", "x", "y", "n", "m").mapInArrow(passing, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full token sets are similar enough."""
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    return pairs.select("a", "b").join(x, "a").join(y, "b").mapInArrow(verify, "a long, b long")


def _close(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _least_shared(n: Column, m: Column, percent: int) -> Column:
    """How many index entries linked sets of n and m tokens share at least.

    They share ``both`` tokens. All but those that lie behind the prefix are in it, on one side at least, and what is in
    the prefix that ends first in the common order is in the other as well.
    """
    both = F.ceil(percent * (n + m) / (100 + percent) - 1e-9)

    def in_prefix(size: Column) -> Column:
        behind = F.ceil(size * percent / 100 - 1e-9) - 2 - F.when(size > SHORT, F.floor(size / 20)).otherwise(0)
        return both - F.greatest(behind, F.lit(0))

    tokens = F.least(in_prefix(n), in_prefix(m))
    # Two frequent tokens of short texts make one entry.
    return F.when(100 * F.least(n, m) >= SHORT * percent, tokens).otherwise(F.greatest(tokens - 1, F.lit(1)))


def _grouped(docs: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """Per row: key, node (a hash of its set), n, and ``least``, the smallest (key, node) that it reaches by links; null without words."""
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens, _, first = token_sets(part["text"], size)
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(_keys(tokens, first)), pa.array(np.diff(first)), pa.array(_bitmaps(tokens, first), pa.binary())], names=["key", "node", "n", "bits"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = stored(rows.mapInArrow(described, f"key {kind}, node long, n long, bits binary"), "texts")
    bitmaps = stored(texts.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits")), "bitmaps")
    frequent = spark.sparkContext.broadcast(_frequent_tokens(rows, size, f"{folder}/frequent"))

    # Only entries that several token sets share matter from here on.
    index = _index(rows, size, percent, frequent).distinct()
    crowds = index.groupBy("entry").agg(F.count("*").alias("m")).where("m > 1")
    index = stored(index.join(crowds, "entry"), "shared")
    own = Window.partitionBy("node")
    index = index.select("*", F.count("*").over(own).alias("k"), F.row_number().over(own.orderBy("m", "entry")).alias("place"))
    index = index.withColumn("rest", F.col("k") - F.col("place") + 1)  # this entry and those after it
    pivots = index.groupBy("entry").agg(F.min(F.struct(-F.col("k") / F.col("n"), "node", "n")).alias("pivot"))
    index = stored(index.join(pivots, "entry").select("entry", "node", "n", "rest", F.col("pivot.node").alias("p"), F.col("pivot.n").alias("pn"), "m"), "index")

    near = (F.col("m") > CROWD) & _close(F.col("n"), F.col("pn"), percent) & (F.col("node") != F.col("p"))
    first = stored(index.where(near).select(F.col("node").alias("a"), F.col("p").alias("b")).distinct(), "first-pairs")
    possible = stored(_possible(first, bitmaps, percent), "first-possible")
    sets = _sets_of(rows, possible.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size)
    links = stored(_linked(possible, sets, percent), "first-links")
    groups = connected_components(spark, links, f"{folder}/first-groups")

    # What shares entries but no component yet is compared across.
    pivot_group = groups.select(F.col("node").alias("p"), F.col("component").alias("pg"))
    grouped = index.join(groups, "node", "left").join(pivot_group, "p", "left")
    grouped = stored(grouped.select("entry", "node", "n", "rest", F.coalesce("component", "node").alias("g"), F.coalesce("pg", "p").alias("pg")), "grouped")
    outside = grouped.where("g != pg").select("entry", F.col("node").alias("a"), F.col("n").alias("an"), F.col("rest").alias("ar"), F.col("g").alias("ag"))
    others = grouped.select("entry", F.col("node").alias("b"), F.col("n").alias("bn"), F.col("rest").alias("br"), F.col("g").alias("bg"), (F.col("g") != F.col("pg")).alias("out"))
    least = _least_shared(F.col("an"), F.col("bn"), percent)
    apart = (F.col("ag") != F.col("bg")) & (~F.col("out") | (F.col("a") < F.col("b")))
    # The first entry that both have leaves enough for all they must share.
    across = outside.join(others, "entry").where(apart & _close(F.col("an"), F.col("bn"), percent) & (F.least("ar", "br") >= least))
    shared = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    done = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = shared.join(done, ["a", "b"], "left_anti")
    possible = stored(_possible(second, bitmaps, percent), "second-possible")
    sets = _sets_of(rows, possible.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size)
    links = links.unionByName(_linked(possible, sets, percent))
    groups = connected_components(spark, stored(links, "links"), f"{folder}/groups")

    placed = texts.drop("bits").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = F.when(F.col("key").isNotNull(), F.struct("key", "node"))
    smallest = placed.where("n > 0").groupBy("component").agg(F.min(known).alias("least"))
    return placed.join(smallest, "component", "left").select("key", "node", "n", F.when(F.col("n") > 0, F.col("least")).alias("least"))


def similar_texts(docs: DataFrame, size: int = 4, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_shingles`` (its set's size) and ``component_id``, the smallest key that it reaches by links.

    Texts without words have an empty set and link with nothing, so each is its own component. Rows with a null
    key take part; their component is the smallest key that is not null, or null if there is none. ``percent`` is above 50.
    """
    found = _grouped(docs, size, percent, key, text)
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least.key")).otherwise(F.col("key")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all stored documents by shared four-word shingles."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of linked ones: that with the smallest key, all columns unchanged.

    Rows that repeat a key and its text count as one document; different texts under one key are judged each for itself. Texts
    without words all stay, but for such repeats, and so do rows without a key.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "kept")
    _grouped(docs, size, percent, key, text).where(F.col("key").isNotNull()).write.parquet(folder)
    found = spark.read.parquet(folder).select(F.col("key").alias(key), F.col("node").alias("__node"), "n", "least")
    same = [key, "__node"]

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            tokens, _, first = token_sets(part[text], size)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_keys(tokens, first))], names=[*part.schema.names, "__node"])

    rows = docs.mapInArrow(hashed, StructType([*docs.schema.fields, StructField("__node", LongType())]))
    gone = found.where((F.col("n") > 0) & ((F.col(key) != F.col("least.key")) | (F.col("__node") != F.col("least.node")))).select(*same).distinct()
    rest, columns = rows.join(gone, same, "left_anti"), [F.col(f"`{c}`") for c in docs.columns]
    repeated = found.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").select(*same)
    if repeated.isEmpty():
        return rest.select(*columns)
    again = rest.join(repeated, same, "left_semi").withColumn("__blank", F.when(F.col("__node") == 0, F.col(text)))
    return rest.join(repeated, same, "left_anti").select(*columns).unionByName(again.dropDuplicates([*same, "__blank"]).select(*columns))
