"""Every operator and stage takes odd rows, empty tables and columns with names it uses itself."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    decontaminate, language_id, licences, line_dedup, packing, personal_data, quality, secrets, simhash, toxicity,
)
from quarry.llm.jobs import tokenizer_json
from tests.llm.texts import SCHEMA, odd_rows

ITEMS = "item_id bigint, text string"


def labels(docs):
    return docs.select("doc_id", F.lit(1).alias("toxic"), F.lit(0).alias("quality"))


PER_ROW = {
    "simhash": simhash.near_duplicates,
    "licences": licences.licence_mentions,
    "personal_data": personal_data.personal_data,
    "secrets": secrets.secrets,
    "languages": lambda docs: language_id.languages(docs, language_id.train(docs)),
    "quality": lambda docs: quality.quality(docs, quality.train(docs)),
    "toxicity": lambda docs: docs.select(toxicity.toxicity(toxicity.train_on(docs, labels(docs)), F.col("text"))),
}
OTHERS = {
    "lines": line_dedup.repeated_lines,
    "packing": lambda docs: packing.packed(docs, tokenizer_json()),
    "leaks": lambda docs: decontaminate.contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(odd_rows(random.Random(1)), SCHEMA)
    # Names that operators use inside or return.
    clashes = ["id", "version", "fp", "component_id", "fingerprint", "spans", "runs", "row", "words", "line", "score", "length"]
    return docs.withColumns({name: F.lit("x") for name in clashes})


@pytest.mark.parametrize("name", [*PER_ROW, *OTHERS])
def test_odd_rows_and_empty_tables(odd, name):
    operator = (PER_ROW | OTHERS)[name]
    rows = operator(odd).collect()
    assert name not in PER_ROW or len(rows) == odd.count()
    assert operator(odd.limit(0)).collect() == []


def test_stages_keep_columns_and_take_odd_rows(spark, odd, tmp_path):
    folder = str(tmp_path)
    labels(odd).withColumn("toxic", F.lit(0)).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "no document has this sentence in it"), (None, None)], ITEMS).write.parquet(
        f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, folder)
        assert kept.columns == odd.columns, name
        assert stage(spark, odd.limit(0), folder).count() == 0
        ids = {row.doc_id for row in kept.select("doc_id").collect()}
        assert {1, 2, 5, 6, 7} - ids <= ({2} if name == "near_duplicates" else set()), name


def test_pipeline_runs_all_stages(spark, odd, tmp_path):
    folder = str(tmp_path)
    odd.write.parquet(f"{folder}/documents.parquet")
    labels(odd).withColumn("toxic", F.lit(0)).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "x" * 400)], ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, folder)
    assert 6 not in {row.doc_id for row in placed.collect()}
    assert placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
