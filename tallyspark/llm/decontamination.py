"""Find benchmark items inside documents, however long the documents are.

A document's windows of as many words as an item has, or the whole document if it is shorter, get a SimHash of their
weighted word shingles. A multi-index over blocks of the items' fingerprints finds every item within ``RADIUS`` bits: six
blocks can't all differ in four bits or more. Each such window is then compared with the item exactly.

A shingle weighs less the more benchmark texts share it, so that common phrases don't hide what is an item's own. Where
that would lower a similarity, as for items that are alike, all shingles weigh the same; so both kinds of
fingerprints are looked up.

A window can only be similar to an item if it holds one of its shingles, so windows without any benchmark shingle
are passed over. Benchmarks are read in blocks of bounded size, each with a pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import find_words, mix, shingles, slices
from tallyspark.session import new_run_dir

SHINGLE = 5
#: At a similarity of 0.8 fingerprints differ in 10 bits of 64 on average, and in over 23 once in a million times.
RADIUS = 23
_WIDTHS = (11, 11, 11, 11, 10, 10)
_SHIFTS = tuple(int(s) for s in np.cumsum((0, *_WIDTHS[:-1])))
_NEAR = RADIUS // len(_WIDTHS)
#: Words of benchmark text that one pass looks for.
BLOCK_WORDS = 200_000


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def _signs(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return (bits * 2.0 - 1) * weights[:, None]


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def _item_shingles(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[int]]:
    """Each item's number of words, its distinct shingles and a hash of all its words."""
    words = find_words(_lowered(texts), plain=True)
    hashes, count = words.hashes(), np.diff(words.first)
    own = [np.zeros(0, np.uint64)] * len(texts)
    for size in range(1, SHINGLE + 1):  # items shorter than a shingle are one as a whole
        found, at = shingles(words, hashes, size)
        first = np.searchsorted(words.texts()[at], np.arange(len(texts) + 1))
        for i in np.flatnonzero((count == size) if size < SHINGLE else (count >= size)):
            own[i] = np.unique(found[first[i] : first[i + 1]])
    whole = [int.from_bytes(blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), "little", signed=True) for a, b in zip(words.first[:-1], words.first[1:])]
    return count, own, whole


class ItemIndex:
    """Items of a benchmark block, ready to be looked up by window; ``held`` tells in how many texts of the benchmark a shingle is, if in several."""

    def __init__(self, items: list[tuple[object, str]], held: dict[int, int]):
        count, own_shingles, _ = _item_shingles(pa.array([t for _, t in items], pa.string()))
        self.keys, self.lengths = [k for k, _ in items], count
        self.sets = [set(own.tolist()) for own in own_shingles]
        self.lengths_with = defaultdict(set)
        for n, own in zip(count.tolist(), self.sets):
            for h in own:
                self.lengths_with[h].add(n)
        self.weights = {h: 1 / held.get(h, 1) for own in self.sets for h in own}
        self.known = np.array(sorted(self.weights), np.uint64)
        self.known_weights = np.array([self.weights[h] for h in self.known.tolist()])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.totals = [sum(self.weights[h] for h in s) for s in self.sets]
        self.prints = np.zeros((2, len(items)), np.uint64)  # weighted and plain
        blocks = defaultdict(list)
        for i, own in enumerate(self.sets):
            if own:
                h = own_shingles[i]
                for plain, weights in enumerate((self.weight_of(h), np.ones(len(h)))):
                    self.prints[plain, i] = _fingerprints(_signs(h, weights).sum(0, keepdims=True))[0]
                    for b, (width, shift) in enumerate(zip(_WIDTHS, _SHIFTS)):
                        value = int(self.prints[plain, i]) >> shift & (1 << width) - 1
                        for flips in (f for n in range(_NEAR + 1) for f in combinations(range(width), n)):
                            blocks[int(count[i]) << 16 | plain << 15 | b << 12 | value ^ sum(1 << f for f in flips)].append(i)
        self.entries = np.array(sorted(blocks), np.int64)
        self.members = [blocks[e] for e in self.entries.tolist()]
        self.windows = sorted({int(n) for n, s in zip(count, self.sets) if s})

    def weight_of(self, hashes: np.ndarray) -> np.ndarray:
        """Shingles that several items share count less; all others count 1."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.known_weights[at], 1.0)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item has."""
        at = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        near = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        return at[self.known[near] == hashes[at]]

    def near(self, prints: np.ndarray, length: int, plain: int) -> set[tuple[int, int]]:
        """(window, item) for all items of ``length`` words within the radius of a window's fingerprint, which is weighted or plain."""
        found = set()
        for b, (width, shift) in enumerate(zip(_WIDTHS, _SHIFTS)):
            entry = (prints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64) | length << 16 | plain << 15 | b << 12
            at = np.minimum(np.searchsorted(self.entries, entry), len(self.entries) - 1)
            for w in np.flatnonzero(self.entries[at] == entry).tolist():
                found.update((w, i) for i in self.members[at[w]])
        if not found:
            return found
        pairs = np.array(list(found))
        return set(map(tuple, pairs[np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[plain, pairs[:, 1]]) <= RADIUS].tolist()))

    def similarity(self, window: set[int], item: int) -> float:
        """What a window shares with an item, of what either has: by weight or by number, whichever is more."""
        both = window & self.sets[item]
        shared = sum(self.weights[h] for h in both)
        united = self.totals[item] + sum(self.weights.get(h, 1.0) for h in window) - shared
        return max(shared / united, len(both) / (len(window) + len(self.sets[item]) - len(both)))

    def search(self, hashes: np.ndarray, size: int, at: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Of one text's shingles of ``size`` words, of which those ``at`` are known: by item its best similarity and where."""
        best: dict[int, tuple[float, int]] = {}
        for length in sorted(set().union(*map(self.lengths_with.__getitem__, set(hashes[at].tolist())))):
            if min(length, SHINGLE) != size:
                continue
            span = length - size + 1
            for run in np.split(at, np.flatnonzero(np.diff(at) > span) + 1):
                a, b = max(0, int(run[0]) - span + 1), min(len(hashes), int(run[-1]) + span)
                own = hashes[a:b]
                width = min(span, len(own))  # a text shorter than the item is one window
                found = set()
                for plain, weights in enumerate((self.weight_of(own), np.ones(len(own)))):
                    sums = np.concatenate([np.zeros((1, 64)), np.cumsum(_signs(own, weights), axis=0)])
                    found |= self.near(_fingerprints(sums[width:] - sums[:-width]), length, plain)
                for w, i in found:
                    similarity = self.similarity(set(own[w : w + width].tolist()), i)
                    if similarity >= least - 1e-9 and (similarity, -a - w) > (best.get(i, (0, 0))[0], -best.get(i, (0, 0))[1]):
                        best[i] = (similarity, a + w)
        return best

    def matches(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) for all items in ``texts``."""
        words = find_words(_lowered(texts), plain=True)
        hashes = words.hashes()
        for size in sorted({min(n, SHINGLE) for n in self.windows}):
            found, at = shingles(words, hashes, size)
            hits, text = self.hits(found), words.texts()[at]
            first = np.searchsorted(text, np.arange(len(texts) + 1))
            for own in np.split(hits, np.flatnonzero(np.diff(text[hits])) + 1) if len(hits) else ():
                i = int(text[own[0]])
                for item, (similarity, where) in self.search(found[first[i] : first[i + 1]], size, own - first[i], least).items():
                    yield i, item, similarity, where


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks that are small enough for every task to hold."""
    items = benchmark.select(F.col(key).alias("key"), F.col(text).alias("text"))
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + words // (5 * BLOCK_WORDS)
    items = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n)))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, own, whole = _item_shingles(part["text"])
            sizes = [len(x) for x in own]
            columns = [np.repeat(part["block"].to_numpy(), sizes), np.repeat(np.array(whole, np.int64), sizes), np.concatenate(own).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "words", "shingle"])

    # Weights are those of the whole benchmark, however it is split; a text that is listed again counts once.
    found = items.select("block", "text").mapInArrow(listed, "block long, words long, shingle long")
    held = found.select("words", "shingle").distinct().groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    folder = new_run_dir(benchmark.sparkSession, "benchmark")
    found.select("block", "shingle").distinct().join(held, "shingle").write.parquet(folder)
    held = benchmark.sparkSession.read.parquet(folder)
    for block in range(n):
        shared = held.where(F.col("block") == block).toArrow()
        index = ItemIndex([tuple(r) for r in items.where(F.col("block") == block).select("key", "text").sort("key", "text").collect()],
                          dict(zip(shared["shingle"].to_numpy().view(np.uint64).tolist(), shared["n"].to_pylist())))
        if index.windows:
            yield index


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item inside it: ``key``, ``item_key``, similarity, first word and words.

    Of several windows, the most similar one counts, then the first. Case and ASCII punctuation don't matter. Null
    or empty texts and items match nothing; repeated rows are reported each.
    """
    spark, kind, item_kind = docs.sparkSession, docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"key {kind}, item {item_kind}, similarity double, first_word long, n_words long"
    item_type = benchmark.select(item_key).limit(0).toArrow().schema.field(0).type
    found = spark.createDataFrame([], schema)
    for index in _blocks(benchmark, item_key, item_text):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in slices(batches, "text"):
                rows = list(index.matches(part["text"], least))
                keys = part["key"].take(pa.array([r[0] for r in rows], pa.int64()))
                items = pa.array([index.keys[r[1]] for r in rows], item_type)
                yield pa.RecordBatch.from_arrays(
                    [keys, items, pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int64()),
                     pa.array([int(index.lengths[r[1]]) for r in rows], pa.int64())], names=["key", "item", "similarity", "first_word", "n_words"])

        found = found.unionByName(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(search, schema))
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "similarity", "first_word", "n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for index in _blocks(benchmark, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text):
                keep = np.ones(part.num_rows, bool)
                keep[[r[0] for r in shared.value.matches(part[text], least)]] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside the stored documents."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
