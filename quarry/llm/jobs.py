"""The corpus operators applied to the tables of a data folder.

Every job reads ``documents`` and, where named, ``labels`` or ``benchmark`` under
``data_dir`` and returns its result for all documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    collocations, decontaminate, language_id, licences, line_dedup, packing, page_text, personal_data, quality, secrets, simhash, toxicity,
)
from quarry.llm.common import crc32_of_id, read_documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score per document, learnt from four fifths of the labelled ids."""
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    fold = crc32_of_id("doc_id") % 5 == 0
    model = toxicity.train_on(docs, labels.where(~fold))
    score = docs.select("doc_id", fold.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line runs of 50 words or more that repeat an earlier document's, per document."""
    runs = line_dedup.repeated_lines(read_documents(spark, data_dir))
    return runs.select(F.col("id").alias("doc_id"), "first_line", "last_line")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with up to one edit in twenty characters."""
    return decontaminate.contaminated(
        read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark")
    )


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text; the folder is ``TOKENIZER_DIR`` unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces placed in sequences of 2048 tokens."""
    return packing.packed(read_documents(spark, data_dir), tokenizer_json())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and the words that reveal it, per document."""
    return personal_data.personal_data_digest(personal_data.personal_data(read_documents(spark, data_dir)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document, those that few sources share marked as live.

    A source owns its documents, and each document stands for a repository.
    """
    return secrets.secret_digest(secrets.secrets(read_documents(spark, data_dir)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document, learnt from three quarters of the ids."""
    docs = read_documents(spark, data_dir)
    held_out = crc32_of_id("doc_id") % 4 == 2
    model = language_id.train(docs.where(~held_out & F.col("lang").isNotNull()))
    found = language_id.languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels per document."""
    return licences.licence_mentions(read_documents(spark, data_dir)).drop("detections")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict per document."""
    docs = read_documents(spark, data_dir)
    return quality.quality(docs, quality.train(docs))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two or three words that belong together most surely."""
    return collocations.collocations(read_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, found by its host's template."""
    return page_text.page_texts(read_documents(spark, data_dir, "pages"))
