"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns documents with the same columns, but for the last one, which
returns where each document lies in the token files. ``run`` stores what each stage keeps in the shared folder and
hands it to the next, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import decontamination, jaccard_join, mixing, quality_rules, token_store
from tallyspark.session import new_run_dir


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or compress unlike prose."""
    return quality_rules.keep_good_texts(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_similar(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_sources(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids and tell each document's place."""
    return token_store.encode_and_read(spark, docs)


STAGES = [
    ("quality rules", good_texts),
    ("n-gram similarity join", one_of_each),
    ("benchmark decontamination", unseen_benchmarks),
    ("source mixing", weighted_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
