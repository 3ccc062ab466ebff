"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet and
read back, so a failed stage can start again from its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, line_dedup, packing, simhash, toxicity
from quarry.llm.common import read_documents
from quarry.llm.jobs import tokenizer_json
from quarry.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half."""
    model = toxicity.train_on(docs, read_documents(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those that have nothing else go."""
    return line_dedup.without_repeats(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, read_documents(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    return packing.packed(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    docs = read_documents(spark, data_dir)
    folder = f"{checkpoint_root(spark)}/corpus-stages-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
