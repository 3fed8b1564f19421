"""Score texts with a probabilistic suffix tree.

The model predicts each next byte of a text from the longest context that the tree holds. Contexts have 0 to 6 bytes. Up to
two bytes all are kept; a longer one is kept if its next bytes are distributed so differently from those of the context one byte
shorter that chance can't explain it, and then its suffixes are kept as well. Nothing else prunes, whatever the size of the
input. Distributions are smoothed with the shorter context's by absolute discounting, so every text has a probability.

Texts are read as words in lower case with one space between them and an end sign, so a score is the
probability of the words. Beside it, texts get a plain word-frequency score.

Neither the tree nor the vocabulary has a bounded size, so no task holds them whole. Texts are dealt into buckets, and each bucket
lists its distinct words and byte sequences. These lists are cut into parts: all sequences whose contexts end in the same three bytes,
a branch of the tree, fall into the same part. A part is counted and fitted on its own, and each bucket gets back the values
of just what it listed. Only contexts of up to two bytes, at most 2^24 sequences, are known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import find_words, mix, slices
from tallyspark.session import new_run_dir

#: Bytes of the longest contexts, and of the longest that all tasks know.
DEPTH, SHARED_DEPTH = 6, 2
#: Least gain of a context over its suffix, in nats over all its occurrences.
DIVERGENCE = 8.0
_DISCOUNT = 0.75
_END = b"\n"
#: Bytes of text in a bucket, on average; buckets whose lists make up a part, and those that one task answers.
BUCKET_BYTES, BUCKETS_IN_PART, ANSWERED_TOGETHER = 16 << 20, 4, 4096
_WORDS, _SEQUENCES, _SHARED = range(3)


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte to predict, it and the ``DEPTH`` bytes before it as one number; and each text's first position."""
    plain = [b" ".join((t or b"").lower().split()) + _END for t in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(bytes(DEPTH) + t for t in plain), np.uint8)
    sizes = np.array([len(t) for t in plain], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    keys = np.zeros(max(0, len(data) - DEPTH), np.uint64)
    for k in range(DEPTH + 1):
        keys = keys << np.uint64(8) | data[k : k + len(keys)]
    wanted = np.ones(len(keys), bool)
    pads = (first[1:-1] + DEPTH * np.arange(1, len(plain)))[:, None] - DEPTH + np.arange(DEPTH)
    wanted[pads.ravel()] = False
    return keys[wanted], first


def _tail(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * n) - 1)


class _Table:
    """Sorted keys with a value each."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.values[at]


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their numbers."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


class _Counts:
    """Counts of keys, added up as they come; like sizes are merged with like."""

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.runs.append((keys, n))
        while len(self.runs) > 1 and len(self.runs[-2][0]) <= 2 * len(self.runs[-1][0]):
            self._merge(2)

    def add_all(self, keys: np.ndarray, trains: np.ndarray) -> None:
        """Count each key's occurrences that train the model; the others are listed with none."""
        self.add(*np.unique(keys[trains], return_counts=True))
        other = np.unique(keys[~trains])
        self.add(other, np.zeros(len(other), np.int64))

    def _merge(self, last: int) -> None:
        self.runs[-last:] = [_summed(*map(np.concatenate, zip(*self.runs[-last:])))]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self._merge(len(self.runs))
        return self.runs[0]


class SuffixTree:
    """Contexts of ``least`` to ``most`` bytes, from counted sequences whose last byte is predicted.

    All sequences after a context must be there. ``above`` has the shorter contexts. With ``prune``, the divergence test decides which stay.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, least: int, most: int, above: SuffixTree | None = None, prune: bool = True):
        self.least, self.above, self.levels = least, above, []
        counted = []
        for k in range(least, most + 1):
            seen, count = _summed(_tail(keys, k + 1), n)
            contexts, at = np.unique(seen >> np.uint64(8), return_inverse=True)
            size = np.bincount(at, weights=count, minlength=len(contexts)).astype(float)
            counted.append((seen, count, contexts, at, size))
        kept, longer = [], np.zeros(0, np.uint64)
        for k in range(most, least - 1, -1):
            seen, count, contexts, at, size = counted[k - least]
            if k > least:
                short, its_count, _, its_at, its_size = counted[k - least - 1]
                shorter = (its_count / its_size[its_at])[np.searchsorted(short, _tail(seen, k))]
            else:
                shorter = 10 ** self.score(seen)
            gain = np.bincount(at, weights=count * np.log(count / size[at] / shorter), minlength=len(contexts))
            kept.append((gain >= DIVERGENCE) | np.isin(contexts, longer) if prune else np.ones(len(contexts), bool))
            longer = np.unique(_tail(contexts[kept[-1]], k - 1)) if k else longer
        for (seen, count, contexts, at, size), stays in zip(counted, reversed(kept)):
            rest = _DISCOUNT * np.bincount(at, minlength=len(contexts)) / size
            mine = stays[at]
            seen, count, at = seen[mine], count[mine], at[mine]
            value = np.log10((count - _DISCOUNT) / size[at] + rest[at] * 10 ** self.score(seen))
            self.levels.append((_Table(seen, value), _Table(contexts[stays], np.log10(rest[stays]))))

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 of each last byte's probability after those before it."""
        out, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for k in range(self.least + len(self.levels) - 1, self.least - 1, -1):
            after, rest = self.levels[k - self.least]
            own = keys[open_]
            found, value = after.find(_tail(own, k + 1))
            out[open_[found]] += value[found]
            open_, own = open_[~found], own[~found]
            state, left = rest.find(_tail(own >> np.uint64(8), k))
            out[open_[state]] += left[state]
        out[open_] += self.above.score(keys[open_]) if self.above else -np.log10(256)
        return out


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes; sorted ones take few bytes each."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batch(schema: pa.Schema, *row) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


_LISTED = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("numbers", pa.binary())])
_FITTED = pa.schema([*_LISTED, ("total", pa.int64()), ("distinct", pa.int64())])
_VALUE = {_WORDS: np.int64, _SEQUENCES: np.float32}


def _lister(parts: int):
    """A function that lists, for one bucket after another, what its texts contain and how often training texts do."""
    def bucket_rows(bucket: int, words: _Counts, sequences: _Counts) -> Iterator[pa.RecordBatch]:
        keys, n = sequences.total()
        short, its_n = _summed(_tail(keys, SHARED_DEPTH + 1), n)
        yield _batch(_LISTED, _SHARED, 0, bucket, _packed(short), _packed(its_n))
        branch = mix(_tail(keys >> np.uint64(8), SHARED_DEPTH + 1))
        for kind, keys, n, spread in ((_SEQUENCES, keys, n, branch), (_WORDS, *words.total(), None)):
            part = ((keys if spread is None else spread) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    yield _batch(_LISTED, kind, int(part[own[0]]), bucket, _packed(keys[own]), _packed(n[own]))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, words, sequences = None, _Counts(), _Counts()
        for batch in slices(batches, "text"):
            bucket = batch["bucket"].to_numpy()
            for rows in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1):
                if bucket[rows[0]] != now:
                    if now is not None:
                        yield from bucket_rows(now, words, sequences)
                    now, words, sequences = int(bucket[rows[0]]), _Counts(), _Counts()
                part = batch.slice(rows[0], len(rows))
                trains, found = ~part["held_out"].to_numpy(zero_copy_only=False), find_words(part["text"])
                words.add_all(found.hashes(lower=True), trains[found.texts()])
                keys, first = _sequences(part["text"])
                sequences.add_all(keys, np.repeat(trains, np.diff(first)))
        if now is not None:
            yield from bucket_rows(now, words, sequences)

    return listed


def _fitter(shared):
    """A function that adds up each part's lists and gives every word its count and every sequence its probability."""
    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (kind, part), rows in groupby(_rows(batches), itemgetter(0, 1)):
            counts = _Counts()
            for *_, keys, n in rows:
                counts.add(_unpacked(keys, np.uint64), _unpacked(n, np.int64))
            keys, n = counts.total()
            seen = n > 0
            values = n if kind == _WORDS else SuffixTree(keys[seen], n[seen], SHARED_DEPTH + 1, DEPTH, shared.value).score(keys)
            yield _batch(_FITTED, kind, part, -1, _packed(keys), _packed(values.astype(_VALUE[kind])), int(n.sum()), int(seen.sum()))

    return fitted


def _answered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each list with its part's values; a part's own row comes first."""
    known = None
    for kind, part, bucket, keys, numbers in _rows(batches):
        if bucket < 0:
            known = _Table(_unpacked(keys, np.uint64), _unpacked(numbers, _VALUE[kind]))
        else:
            yield _batch(_LISTED, kind, part, bucket, keys, _packed(known.find(_unpacked(keys, np.uint64))[1]))


def _shared_contexts(listed: DataFrame) -> SuffixTree:
    """The tree's top: at most 2^24 sequences, in text far fewer."""
    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for keys, n in _rows(batches):
            counts.add(_unpacked(keys, np.uint64), _unpacked(n, np.int64))
        if counts.runs:
            keys, n = counts.total()
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    found = listed.where(F.col("kind") == _SHARED).select("keys", "numbers").mapInArrow(unpacked, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    return SuffixTree(found["key"].to_numpy().view(np.uint64), found["n"].to_numpy(), 0, SHARED_DEPTH, prune=False)


def is_held_out(key: Column) -> Column:
    """Every tenth document by the CRC-32 of its key; a null key is held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 10, F.lit(0)) == 0


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, whether it was held out from training, tokens, known ones, all training tokens and two scores.

    Tokens are a text's words in lower case and its end. ``base_score`` is the log10 probability by smoothed word frequencies,
    ``score`` that by the suffix tree. A null text is empty: its end is its only token. Repeated rows are
    scored each, and train the model each. An empty table has no scores. If all documents are held out, every byte is equally likely.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), is_held_out(F.col(key)).alias("held_out"))
    sizes = rows.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    buckets, ends = 1 + (sizes[0] or 0) // BUCKET_BYTES, sizes[1]
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("key", "text"), F.lit(buckets)).cast("int"))

    lists = "kind int, part int, bucket int, keys binary, numbers binary"
    folder = new_run_dir(spark, "listed-sequences")
    rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_lister(8 + buckets // BUCKETS_IN_PART), lists).write.parquet(folder)
    listed = spark.read.schema(lists).parquet(folder)
    shared, wanted = spark.sparkContext.broadcast(_shared_contexts(listed)), listed.where(F.col("kind") != _SHARED)

    folder = new_run_dir(spark, "suffix-tree")
    fitted = wanted.repartition("kind", "part").sortWithinPartitions("kind", "part").mapInArrow(_fitter(shared), f"{lists}, total long, distinct long")
    fitted.write.parquet(folder)
    fitted = spark.read.schema(f"{lists}, total long, distinct long").parquet(folder)
    seen, distinct = fitted.where(F.col("kind") == _WORDS).agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = (seen or 0) + ends, (distinct or 0) + (ends > 0)

    # Where there are very many buckets, several tasks answer for a part.
    shares = F.explode(F.sequence(F.lit(0), F.lit(buckets // ANSWERED_TOGETHER)))
    asked = wanted.withColumn("share", (F.col("bucket") / ANSWERED_TOGETHER).cast("int")).unionByName(fitted.drop("total", "distinct").withColumn("share", shares))
    answers = asked.repartition("kind", "part", "share").sortWithinPartitions("kind", "part", "share", "bucket").drop("share").mapInArrow(_answered, lists)

    def scores(docs_in: pa.Table, answers_in: pa.Table) -> pa.Table:
        known, tree = (_Table(*(np.concatenate([np.zeros(0, t), *(_unpacked(row[c], t) for row in answers_in.select(["kind", c]).to_pylist() if row["kind"] == k)])
                                for c, t in (("keys", np.uint64), ("numbers", _VALUE[k])))) for k in (_WORDS, _SEQUENCES))
        log = lambda c: np.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))
        out = []
        for part in slices(docs_in.to_batches(), "text"):
            own = find_words(part["text"])
            n = known.find(own.hashes(lower=True))[1]
            sums = np.concatenate([[0.0], np.cumsum(log(n))])
            hits = np.concatenate([[0], np.cumsum(n > 0)])
            a, b = own.first[:-1], own.first[1:]
            keys, first = _sequences(part["text"])
            distinct_keys, at = np.unique(keys, return_inverse=True)
            bits = np.add.reduceat(tree.find(distinct_keys)[1].astype(float)[at], first[:-1])
            size = len(a)
            out.append(pa.RecordBatch.from_arrays([
                part["key"], part["held_out"], pa.array(b - a + 1), pa.array(hits[b] - hits[a] + (ends > 0)), pa.array(np.full(size, total, np.int64)),
                pa.array(sums[b] - sums[a] + log(ends)), pa.array(bits)], names=["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out, schema)

    spark_schema = f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = pa.schema([("key", spark.createDataFrame([], f"key {kind}").toArrow().schema.field("key").type), ("held_out", pa.bool_()), *((c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())])
    return rows.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(scores, spark_schema).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every stored document."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
