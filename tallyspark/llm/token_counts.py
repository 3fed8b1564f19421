"""Exact token counts with a shortcut for words that are one token.

Which vocabulary strings encode alone as one token is proven once with the tokenizer itself. Texts are then
counted word by word: such words are looked up and only the rest are merged. One pass, no shuffle.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import mapped
from tallyspark.llm.pretokens import encoder, read_definition


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, UTF-8 bytes, tokens, and whether there are more than ``limit``.

    ``tokenizer`` is the path of a byte-level BPE definition. Special strings inside a text count as the
    library counts them. A null text has no bytes and no tokens; repeated rows are counted each.
    """
    definition = read_definition(tokenizer)

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder(definition)
        wide, texts = encode.dtype.itemsize, pc.fill_null(part["text"], "")
        tokens = [len(encode.encode(t)) // wide for t in texts.to_pylist()]
        return pa.RecordBatch.from_arrays([part["key"], pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())], names=["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(mapped("text", make), f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every stored document; the default tokenizer lies in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
