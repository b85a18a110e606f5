"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Each stage takes ``(spark, docs, root)`` and works on what the one before it kept.  Its result is written
and read again, so a lost executor costs at most one stage.  All but the last keep the columns of
``documents``; ``root`` is the folder of the tables, of which the decontamination reads ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.contamination import without_leaks
from featurekiln.llm.language import with_known_language
from featurekiln.llm.lines import remove_repeated_lines
from featurekiln.llm.simhash import one_of_each_group
from featurekiln.llm.store import stored
from featurekiln.llm.wordpiece import encode_documents


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return with_known_language(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages out of texts that an earlier document, or an earlier place, already has."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn texts into token ids, with the text that these decode to."""
    return encode_documents(docs)


STAGES = [
    ("language", identify_language),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
