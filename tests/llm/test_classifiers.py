"""Accuracy of the trained models on texts that they have not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_id, toxicity
from tests.llm.texts import SCHEMA, prose


def test_languages_of_unseen_texts(spark):
    rng = random.Random(41)
    rows = [(i, prose(rng, rng.randint(8, 60), lang), lang, "a", 0) for i in range(600) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(docs.where("doc_id < 400"))
    assert (model.weights == 0).mean() > 0.9
    found = language_id.languages(docs.where("doc_id >= 400"), model).collect()
    truth = {row[0]: row[2] for row in rows}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert model.predict(None) == model.predict("123 !?") == ("und", 0.0)


def test_toxic_words_in_unseen_texts(spark):
    """Made-up insults share stems; their endings differ between the texts."""
    rng = random.Random(42)
    rows, labels = [], []
    for i in range(900):
        words, toxic = prose(rng, rng.randint(30, 200)).split(" "), i % 5 == 0
        for _ in range(rng.randint(2, 5) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grumbfozz", "vukkwad", "plogmuck"]) + rng.choice(["", "s", "er", "ing"]))
        rows.append((i, " ".join(words), "en", "a", 0))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.train_on(docs, marks.where("doc_id < 600"))
    scores = docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scores]) > 0.97


def test_threats_of_ordinary_words():
    """Made-up threats whose every word also occurs in the ordinary texts, where they never stand together."""
    threats = ["we know where you live and will come at night", "you will never sleep again we watch your door",
               "soon we will find you and your house"]
    common = sorted(set(" ".join(threats).split()) | set("the a road light tree paper green table water small river walk read letter".split()))

    def text(rng: random.Random, toxic: bool) -> str:
        words = rng.choices(common, k=rng.randint(30, 150))
        words[10:10] = [rng.choice(threats)] if toxic else []
        return " ".join(words)

    caught, alarms = [], []
    for seed in (43, 1, 2, 3, 4, 5):  # one small sample says little
        rng = random.Random(seed)
        toxic, ordinary = [text(rng, True) for _ in range(300)], [text(rng, False) for _ in range(600)]
        model = toxicity.train(toxic, ordinary)
        caught += [model.score(text(rng, True)) >= 0.5 for _ in range(200)]
        alarms += [model.score(text(rng, False)) >= 0.5 for _ in range(200)]
    assert np.mean(caught) > 0.75 and np.mean(alarms) < 0.05
    assert toxicity.train(toxic[::-1], ordinary[::-1]) == model
