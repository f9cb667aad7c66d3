"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  Stages are written as
Parquet and read again, so a lost executor costs no more than its own tasks.

NULL, empty and wordless texts fail the quality rules.  Repeated rows count as one
document from the second stage on.  Of an empty table every stage makes an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm import mixing, near_duplicates, packing, quality, surrogates
from coastharm.llm.tables import written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, learned from the labelled ones."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets; n_chars follows the text."""
    replaced = surrogates.replace_entities(docs, surrogates.surrogate_key())
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return replaced.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut sources to their target shares, in mixed order."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids, and the documents that fill them."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
