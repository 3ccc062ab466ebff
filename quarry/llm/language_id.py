"""Language of a text by sparse multinomial logistic regression on character n-grams.

Features are hashed runs of one to three letters with word boundaries, weighed by
TF-IDF. Document frequencies are counted over all documents that may be learnt from. The
weights are trained by follow-the-regularised-leader with an elastic net on a bounded
sample with equal shares per language, which leaves most of them zero. A temperature, fitted
on a part of the sample that training does not see, makes the score a probability.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_slices, record_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = 1 << 15
UNKNOWN = "und"
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def letter_table() -> np.ndarray:
    """For each code point of the basic plane, itself if it is a letter and else a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


def features(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashed n-grams of a text, repeats included; any run of other characters is one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < len(letters), letters[np.minimum(codes, len(letters) - 1)], codes)
    blank = codes == 32
    codes = codes[~blank | np.append(True, ~blank[:-1])]
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    single = codes * MIX[0]
    double = single[:-1] ^ (codes[1:] * MIX[1] + np.uint32(1))
    triple = double[:-1] ^ (codes[2:] * MIX[2] + np.uint32(2))
    hashed = np.concatenate([single, double * MIX[1], triple * MIX[0]])
    return (hashed ^ (hashed >> np.uint32(15))) * MIX[2] >> np.uint32(17)


def document_frequency(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and how many documents there are."""
    schema = pa.schema([("feature", pa.int32()), ("docs", pa.int64())])

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        letters, total = letter_table(), np.zeros(FEATURES + 1, np.int64)
        for part in in_slices(batches):
            for text in part.column(0).to_pylist():
                seen = np.zeros(FEATURES + 1, bool)
                seen[features(text or "", letters)] = seen[FEATURES] = True
                total += seen
        yield record_batch([np.arange(FEATURES + 1, dtype=np.int32), total], schema)

    rows = docs.select(text_col).mapInArrow(count, "feature int, docs bigint").groupBy("feature").agg(F.sum("docs"))
    total = np.zeros(FEATURES + 1, np.int64)
    for feature, n in rows.collect():  # FEATURES + 1 rows at most
        total[feature] = n
    return total[:FEATURES], int(total[FEATURES])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    letters: np.ndarray | None = field(default=None, repr=False)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Features of a text and their TF-IDF weights, of length one together."""
        if self.letters is None:
            self.letters = letter_table()
        counts = np.bincount(features(text or "", self.letters), minlength=FEATURES)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        at, values = self.vector(text)
        chances = _softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, *,
    step: float = 1.0, l1: float = 0.02, l2: float = 0.001, passes: int = 4, seed: int = 7,
) -> np.ndarray:
    """Weights (feature, class) of a softmax model by FTRL-proximal with an elastic net."""
    pull, squares = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(at) -> np.ndarray:
        free = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - l1, 0)
        return -free / ((1 + np.sqrt(squares[at])) / step + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            now = weights(at)
            error = _softmax(values @ now)
            error[classes[i]] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / step * now
            squares[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature with the smallest log loss, from 1/20 to 20."""
    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 200), key=loss)) if len(classes) else 1.0


def train(
    docs: DataFrame, *, text_col: str = "text", language_col: str = "lang", sample_per_language: int = 500,
) -> LanguageModel:
    """Train on documents with a language; about ``sample_per_language`` texts of each are sampled.

    Document frequencies come from all of ``docs``. Texts are sampled by their hash, so
    copies are in or out together. Rows without a language or without text are not learnt from.
    """
    known = docs.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = dict(known.groupBy(language_col).count().collect())
    languages = sorted(sizes)
    frequency, total = document_frequency(docs, text_col)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    picked = F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) / 1_000_003 < share[F.col(language_col)]
    sample = known.where(picked).select(text_col, language_col).collect()
    rows = [model.vector(text) for text, _ in sample]
    classes = np.array([languages.index(language) for _, language in sample], int)
    unseen = np.arange(len(rows)) % 5 == 4
    learnt = np.flatnonzero(~unseen)
    model.weights = fit_ftrl([rows[i] for i in learnt], classes[learnt], len(languages))
    logits = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in np.flatnonzero(unseen)]).reshape(-1, len(languages))
    model.temperature = fit_temperature(logits, classes[unseen])
    return model


def languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicted language per document: ``id_col``, ``lang_pred`` and ``score`` from 0 to 1.

    One row comes back per input row. A null text and one without letters are ``und``
    with score 0, and so is everything if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(**shared.value)
        for part in in_slices(batches):
            found = [own.predict(text) for text in part.column(1).to_pylist()]
            yield record_batch([part.column(0), *zip(*found)], schema)

    return rows.mapInArrow(predict, "id bigint, lang_pred string, score double").withColumnRenamed("id", id_col)
