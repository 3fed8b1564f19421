"""Phrases whose words occur together more often than chance explains.

Phrases are counted by partitioning (the SON method). Every task mines its own shard of the texts completely, at a
support lowered in proportion to the shard's size: a phrase that is frequent in all texts is so in at least one
shard. What any shard found is then counted over all texts, exactly.

Three rounds do the mining: words, pairs, and longer phrases. Each looks only at phrases whose parts survived the round before. A
shard reports how far a phrase exceeds what a silent shard might hide, so the sum tells which phrases can't be
frequent after all. Survivors are kept as one bit each in a table of fixed size. A wrong bit costs time only,
because the last count is of the phrases themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import Words, binary_view, mix, slices
from tallyspark.session import new_run_dir

#: Bytes of text that a task reads, on average. They are one shard, unless more than so many distinct phrases have to be held.
SHARD_BYTES, HELD_PHRASES = 128 << 20, 4_000_000
#: Bytes of text looked at together, and phrases gathered from such blocks before they are added to a shard's counts.
BLOCK_BYTES, GATHERED_PHRASES = 3 << 20, 2_000_000
#: A shard's support, as a part of what is proportional to its size. Below 1, shards report more phrases but hide less, so fewer survive wrongly.
LOWERED = 0.5
#: Distinct surviving phrases whose texts a task holds before it hands on their counts.
HELD_TEXTS = 400_000
#: Bits in the table of surviving phrases.
TABLE_BITS = 1 << 27
#: Phrase lengths that each round of mining adds.
ROUNDS = ((1,), (2,), (3, 4, 5))
LONGEST = 5

_CUT = np.zeros(256, bool)
_CUT[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAP = _CUT.copy()
_GAP[[9, 32]] = True
_STEPS = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_SECOND = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SECOND[65:91] = _SECOND[97:123]
_SECOND[_GAP] = 0


@lru_cache(maxsize=4096)
def _group_key(group: str) -> int:
    return int.from_bytes(hashlib.blake2b(group.encode(), digest_size=8).digest(), "little")


class Pieces:
    """The words of some texts, and how many words follow each within its piece."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = binary_view(part["text"])
        word = ~_GAP[data]
        edges = np.zeros(len(data) + 1, bool)  # a word starts or ends before this byte
        edges[1:-1] = word[1:] != word[:-1]
        if len(data):
            edges[0], edges[-1] = word[0], word[-1]
        starts = edges[:-1] & word
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        starts[inner] = word[inner]  # texts lie end to end
        ends = edges[1:] & word
        ends[inner - 1] = word[inner - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.data, self.text = data, np.searchsorted(offsets, self.starts, "right") - 1
        cuts = np.cumsum(_CUT[data], dtype=np.int32)[self.starts] + self.text
        last = np.flatnonzero(np.diff(cuts, append=-1))
        self.left = last[np.searchsorted(last, np.arange(len(cuts)))] - np.arange(len(cuts)) + 1
        groups = np.array([_group_key(g) for g in part["group"].to_pylist()], np.uint64)
        self.keys = Words(data, self.starts, self.ends, self.starts).hashes(lower=True) ^ groups[self.text]

    def phrases(self, sizes: tuple[int, ...], table: np.ndarray) -> np.ndarray:
        """Keys of all phrases of these sizes of which every shorter part that was looked for before survives in ``table``."""
        keys, good, out = self.keys, self.left > 0, []
        for size in range(1, sizes[-1] + 1):
            keys = _longer(keys, self.keys, size, _STEPS[0]) if size > 1 else keys
            good &= self.left >= size
            if size < sizes[0]:
                good[good] = _survives(table, keys[good])
            else:
                out.append(keys[good])
            good = good & np.append(good[1:], False)[: len(good)]
        return np.concatenate(out)

    def second_keys(self) -> np.ndarray:
        """Hashes of the words that are independent of ``keys``."""
        return mix(np.add.reduceat(_SECOND[self.data], self.starts)) if len(self.starts) else self.keys

    def phrase(self, at: int, size: int) -> bytes:
        """The text of ``size`` words from word ``at`` on, joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[at : at + size], self.ends[at : at + size])).lower()


def _longer(keys: np.ndarray, words: np.ndarray, size: int, step: np.uint64) -> np.ndarray:
    """Keys of phrases of ``size`` words from those of one word less, by first word."""
    last = words[size - 1 :]
    return np.append(mix(keys[: len(last)] * step + last), np.zeros(len(keys) - len(last), np.uint64))


def _survives(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % np.uint64(TABLE_BITS)
    return table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) != 0


def _added(keys: np.ndarray, counts: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising ``keys`` and their counts, with more phrases."""
    more, n = np.unique(more, return_counts=True)
    at = np.searchsorted(keys, more)
    known = at < len(keys)
    known[known] = keys[at[known]] == more[known]
    counts[at[known]] += n[known].astype(np.int32)
    return np.insert(keys, at[~known], more[~known]), np.insert(counts, at[~known], n[~known])


def _survivors(rows: DataFrame, support: int, total: int) -> np.ndarray:
    """The bit table of all phrases that may occur ``support`` times within a group."""
    spark, table = rows.sparkSession, np.zeros(TABLE_BITS // 64, np.uint64)
    for sizes in ROUNDS:
        known = spark.sparkContext.broadcast(table)

        def shards(batches: Iterable[pa.RecordBatch], sizes: tuple[int, ...] = sizes) -> Iterator[pa.RecordBatch]:
            def found() -> pa.RecordBatch:
                least = max(1, math.ceil(LOWERED * support * size / total))
                often, n = keys[counts >= least], counts[counts >= least].astype(np.int64) - (least - 1)
                # The row without a phrase tells how often any phrase may have occurred here unseen.
                return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(often.view(np.int64))]), pa.array(np.append(least - 1, n))], names=["phrase", "n"])

            new = np.zeros(0, np.uint64), np.zeros(0, np.int32), 0
            (keys, counts, size), gathered = new, []
            for part in slices(batches, "text", BLOCK_BYTES):
                pieces = Pieces(part)
                gathered.append(pieces.phrases(sizes, known.value))
                size += len(pieces.data)
                if sum(map(len, gathered)) > GATHERED_PHRASES:
                    keys, counts = _added(keys, counts, np.concatenate(gathered))
                    gathered = []
                    if len(keys) > HELD_PHRASES:
                        yield found()
                        keys, counts, size = new
            if size:
                keys, counts = _added(keys, counts, np.concatenate(gathered)) if gathered else (keys, counts)
                yield found()

        folder = new_run_dir(spark, "phrases")
        rows.mapInArrow(shards, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).write.parquet(folder)
        sums = spark.read.parquet(folder)
        hidden = sums.where("phrase is null").agg(F.sum("n")).first()[0] or 0
        bit = F.pmod(F.col("phrase"), F.lit(TABLE_BITS))
        # At most one row for each 64 bits of the table.
        bits = sums.where(F.col("phrase").isNotNull() & (F.col("n") >= support - hidden)).groupBy(F.shiftright(bit, 6).alias("at"))
        bits = bits.agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(phrase, {TABLE_BITS}L) & 63))")).alias("bits")).toArrow()
        table = table.copy()
        table[bits["at"].to_numpy()] |= bits["bits"].to_numpy().view(np.uint64)
    return table


def count_phrases(docs: DataFrame, support: int = 100, text: str = "text", group: str = "lang") -> DataFrame:
    """All phrases of 1 to 5 words that occur ``support`` times in a group: lang, size, phrase, n.

    A-Z count as a-z. Phrases lie between the characters ``.,;:!?`` and line ends; words between spaces and tabs. Overlapping occurrences all
    count. A row of size 0 has the number of all words of a group. A null group is ``und``, a null text is
    empty, repeated rows count each. Without words there are no rows.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # Fewer shards mean a higher support in each and fewer counts to add up, so small parts of the input are read together.
    together = rows.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, total // SHARD_BYTES))
    table = docs.sparkSession.sparkContext.broadcast(_survivors(together, support, total))

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def handed_on() -> pa.RecordBatch:
            kinds = pa.string(), pa.int32(), pa.binary(), pa.int64()
            lang, size, phrase, n = map(pa.array, zip(*held.values()), kinds)
            return pa.RecordBatch.from_arrays([lang, size, phrase.cast(pa.string()), n], names=["lang", "size", "phrase", "n"])

        for part in slices(batches, "text", BLOCK_BYTES):
            pieces, groups = Pieces(part), part["group"].to_pylist()
            names, of = np.unique(np.array(groups, object), return_inverse=True)
            for group, n in zip(names, np.bincount(of[pieces.text], minlength=len(names)).tolist()):
                held.setdefault((group,), [group, 0, b"", 0])[3] += n
            keys, words = pieces.keys, pieces.second_keys()
            others = words
            for size in range(1, LONGEST + 1):
                if size > 1:
                    keys, others = _longer(keys, pieces.keys, size, _STEPS[0]), _longer(others, words, size, _STEPS[1])
                at = np.flatnonzero(pieces.left >= size)
                at = at[_survives(table.value, keys[at])]
                at = at[np.lexsort((others[at], keys[at]))]  # 128 bits tell phrases apart
                new = np.flatnonzero(np.append(True, (np.diff(keys[at]) != 0) | (np.diff(others[at]) != 0))[: len(at)])
                first, n = at[new], np.diff(new, append=len(at)).tolist()
                for key, other, a, k in zip(keys[first].tolist(), others[first].tolist(), first.tolist(), n):
                    if row := held.get((key, other)):
                        row[3] += k
                    else:
                        held[key, other] = [groups[pieces.text[a]], size, pieces.phrase(a, size), k]
            if len(held) > HELD_TEXTS:
                yield handed_on()
                held.clear()
        if held:
            yield handed_on()

    counted = together.mapInArrow(counts, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= support) | (F.col("size") == 0) & (F.col("n") > 0))


def collocations(counts: DataFrame, most: int = 2000, covered: int = 100) -> DataFrame:
    """Each group's ``most`` best phrases of several words: lang, rank, phrase, a, l, r, n, score.

    ``counts`` comes from ``count_phrases`` and is read several times, so store it first. A phrase that occurs ``a`` times is cut where its parts, occurring
    ``l`` and ``r`` times, make it least surprising: its score is 1000 * a * n / (l * r) rounded down, with the group's ``n`` words. Of cuts that score alike the first
    counts. A phrase goes if a longer one around it has at least ``covered`` percent of its occurrences.
    """
    # One row for each group; Spark decides how to join it.
    words = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    found = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    joined = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    parts = counts.where("size > 0")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.size("w") - F.col("k")).alias("tail"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(words, "lang")
    score = F.expr("(cast(a as decimal(19)) * cast(1000 * cast(n as decimal(16)) as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = found.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("w") - 1))).where(F.size("w") > 2)
    inside = inside.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)))
    inside = inside.select("lang", joined(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in the stored documents."""
    folder = new_run_dir(spark, "phrase-counts")
    count_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(folder)
    return collocations(spark.read.parquet(folder))
