"""Token ids by a file of byte-level BPE ranks, and texts back from ids.

The tiktoken library does the merging. It fails on very long texts without gaps, so a long text is
cut first, where the split pattern cuts in any case: before white space that follows other characters. Long runs of white space, for
which the pattern needs a stack as deep as the run, are taken as the pieces that it would make of them.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import mapped

#: How the vocabulary's texts were split before merging; part of its definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are cut into parts of about so many characters.
PART_CHARS = 1 << 18
_LONG_GAP = 1 << 12
# What \s matches in the pattern; Python's own \s has four control characters more.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITE = re.compile(f"[{_WHITE}]{{{_LONG_GAP},}}")
_SAFE_CUT = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")


class RankEncoder:
    """Encodes and decodes whole texts of any length."""

    def __init__(self, ranks: bytes):
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` without special tokens."""
        if len(text) < _LONG_GAP:
            return self._split.encode_ordinary(text)
        out, at = [], 0
        for gap in _LONG_WHITE.finditer(text):
            # The last white space before a word is split off; a space goes with the word.
            end = gap.end() - (gap.end() < len(text))
            for part in self._parts(text, at, gap.start()):
                out += self._split.encode_ordinary(part)
            out += self._whole.encode_ordinary(text[gap.start() : end])
            at = end
        for part in self._parts(text, at, len(text)):
            out += self._split.encode_ordinary(part)
        return out

    @staticmethod
    def _parts(text: str, at: int, end: int) -> Iterator[str]:
        while end - at > PART_CHARS:
            cut = _SAFE_CUT.search(text, at + PART_CHARS, end)
            if cut is None or cut.start() == end:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:end]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for; they need not be whole characters."""
        return self._split.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def rank_encoder(ranks: bytes) -> RankEncoder:
    """One encoder per process and rank file."""
    return RankEncoder(ranks)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the job starts and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def _mapped(rows: DataFrame, column: str, result: str, make) -> DataFrame:
    """``rows`` with the binary column ``result``, made of each value of ``column``."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.append_column(result, pa.array(map(make, part[column].to_pylist()), pa.binary()))

    schema = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
    return rows.mapInArrow(mapped(column, run), f"{schema}, {result} binary")


def encode_texts(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, n_tokens, and the token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Repeated rows are encoded each. Texts may be of any length.
    """
    ranks = read_ranks(ranks_file)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ids = _mapped(rows, "text", "ids", lambda t: np.array(rank_encoder(ranks).encode(t), "<u4").tobytes())
    return ids.select(F.col("key").alias(key), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the raw bytes of the ids in column ``ids``. Null ids stand for no bytes."""
    ranks = read_ranks(ranks_file)
    return _mapped(encoded, "ids", "decoded", lambda ids: rank_encoder(ranks).decode(np.frombuffer(ids or b"", "<u4")))


def document_round_trip(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every stored document, and digests of its ids and of what they decode to."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks_file), ranks_file)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
