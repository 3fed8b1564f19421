"""Token-id files: ids of all documents in one sequence, with packed document boundaries.

A store is a folder of Parquet files. Each row is a segment: the ids of consecutive documents as one array
of little-endian integers (two bytes each where the vocabulary allows, else four), the boundaries
between the documents as an Elias-Fano list, and the documents' keys. Segments hold a few MB, so neither
writing nor reading ever needs more than one of them and one text in memory.
"""

from __future__ import annotations

import json
import os
import zlib
from base64 import b64encode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.arrow_text import slices
from tallyspark.llm.byte_pairs import RankEncoder
from tallyspark.llm.elias_fano import Boundaries, pack
from tallyspark.llm.pretokens import read_definition
from tallyspark.session import new_run_dir

#: A segment is closed once it holds so many bytes of ids.
SEGMENT_BYTES = 4 << 20


# The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _ranks(definition: dict) -> bytes | None:
    """The definition as a rank file, if texts are split and merged just as by one; else nothing."""
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    plain = not any((definition.get("normalizer"), model.get("dropout"), model.get("byte_fallback"), model.get("ignore_merges"), model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")))
    if not plain or model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    added = {t["content"] for t in definition.get("added_tokens", ())}
    tokens = {t: i for t, i in model["vocab"].items() if t not in added}
    if merged != sorted(set(merged)) or len(tokens) != 256 + len(merged):
        return None
    return b"\n".join(b64encode(bytes(_BYTES[c] for c in t)) + b" %d" % i for t, i in tokens.items())


class TextEncoder:
    """Packed ids of whole texts, the same as the tokenizers library's without added special tokens.

    A byte-level definition with the usual split is encoded by its ranks, which takes a third of the time. Others, and texts that hold an
    added token's string, are left to the library.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library, ranks = Tokenizer.from_str(definition), _ranks(json.loads(definition))
        self.ranked = ranks and RankEncoder(ranks)
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as ``dtype``."""
        if self.ranked and not any(t in text for t in self.added):
            return np.array(self.ranked.encode(text), self.dtype).tobytes()
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per process and tokenizer definition."""
    return TextEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts in ascending order of ``key`` and write them below ``path``.

    Every document ends with the id ``end``; a null or empty text has that id alone. Null keys come first.
    Rows with the same key are all written, in the order of their texts' hashes.
    """
    definition = read_definition(tokenizer)
    kind = docs.schema[key].dataType.simpleString()

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = text_encoder(definition), TaskContext.get().partitionId()
        last, keys, ids, size, before = np.array(end, encode.dtype).tobytes(), [], [], 0, 0

        def segment() -> pa.RecordBatch:
            wide = encode.dtype.itemsize
            bounds = np.cumsum([0, *map(len, ids)]) // wide
            row = {"part": part, "before": before, "n_ids": size // wide, "width": wide, "keys": keys, "bounds": pack(bounds), "ids": b"".join(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()), ("keys", pa.list_(key_type)), ("bounds", pa.binary()), ("ids", pa.binary())]))

        for batch in slices(batches, "text"):
            key_type = batch["key"].type
            for k, t in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                keys.append(k)
                ids.append(encode.encode(t or "") + last)
                size += len(ids[-1])
                if size >= SEGMENT_BYTES:
                    yield segment()
                    before += size // encode.dtype.itemsize
                    keys, ids, size = [], [], 0
        if keys:
            yield segment()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    ordered.mapInArrow(segments, f"part int, before long, n_ids long, width int, keys array<{kind}>, bounds binary, ids binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Per stored document: key, ids before it in the whole store, its number of ids and their checksum.

    The checksum is the CRC-32 of the ids as unsigned 32-bit little-endian integers. ``with_ids`` adds the ids.
    """
    stored = spark.read.parquet(path)
    # One row for each task that wrote, so this table stays small at any size of the store.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, width, keys, bounds, ids = (batch[c][i] for c in ("start", "width", "keys", "bounds", "ids"))
                bounds, before, at = Boundaries(bounds.as_py()), start.as_py(), 0
                ids, found = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}"), []
                for n in range(1, len(bounds)):
                    end = bounds.select(n)
                    found.append((before + at, end - at, zlib.crc32(ids[at:end].astype("<u4").tobytes())))
                    at = end
                out = [keys.values, *(pa.array(column, pa.int64()) for column in zip(*found))]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(bounds.values(), pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(out, names=["key", "start", "n_tokens", "ids_crc32", "ids"][: len(out)])

    rows = stored.join(F.broadcast(starts), "part").select((F.col("start") + F.col("before")).alias("start"), "width", "keys", "bounds", "ids")
    found = rows.mapInArrow(documents, f"key {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
    return found.withColumnRenamed("key", key)


def encode_and_read(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to a fresh store in the shared folder and read every document's place back."""
    path = new_run_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every stored document in a token-id store."""
    return encode_and_read(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
