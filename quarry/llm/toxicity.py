"""Toxicity of texts by comparing how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text, the other also on toxic text. A window that the
second one shortens clearly more is a toxic window. Windows are taken at two sizes: rows of several
words that overlap by half, which find threats and insults made of ordinary words, and single
words, which find marked words and their endings anywhere. A document's score follows from
how many of its windows are toxic.

Training runs on a bounded sample of labelled documents:

1. Near copies in the sample count once.
2. For rows of words, the toxic dictionary is trained on whole toxic texts. Half of the sample
   trains the dictionaries and the other half calibrates them, since a text always fits its own.
3. For single words, the samples are the words that are much more frequent in toxic texts. Dictionary
   training keeps what they have in common, such as a stem under many endings.
4. Both compressors share the ordinary dictionary, so ordinary text comes out equally long.
   Ordinary words that the toxic dictionary shortens by chance are added to the shared part.
5. The gains in bytes that make a window toxic, and the curve from windows to a
   score, are calibrated on the sample.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
PAD = b" " * 6
KNOWN_WORDS = 500_000
ROW_WORDS = 12
SAMPLE_WORDS = 400


def words_of(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").lower().encode("utf-8", "surrogatepass"))


def framed(words) -> bytes:
    return b"".join(PAD + word + PAD for word in words)


def compressor(dictionary: bytes, strategy: int = zstandard.STRATEGY_BTOPT) -> zstandard.ZstdCompressor:
    """A compressor whose output has no header beyond what the content needs."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=strategy, min_match=3,
        window_log=17, hash_log=14, chain_log=14, search_log=5, target_length=64,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=parameters)


class Gains(dict):
    """Per word, the bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        # The shared part is last in both, so its matches cost the same in both.
        self.toxic, self.ordinary = compressor(toxic + ordinary), compressor(ordinary)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        window = PAD + word + PAD
        self[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return self[word]


def rows_of(words: list[bytes]) -> list[bytes]:
    """Overlapping rows of ``ROW_WORDS`` words; the last one may be shorter."""
    step = ROW_WORDS // 2
    return [b" ".join(words[at:at + ROW_WORDS]) for at in range(0, max(len(words) - step, 1), step)] if words else []


class RowGains:
    """Bytes that the toxic dictionary saves on each row of words."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        # A quick search will do: what counts in a row is long matches.
        self.toxic, self.ordinary = (compressor(part, zstandard.STRATEGY_LAZY2) for part in (toxic + ordinary, ordinary))

    def __call__(self, words: list[bytes]) -> list[int]:
        return [len(self.ordinary.compress(row)) - len(self.toxic.compress(row)) for row in rows_of(words)]


@dataclass
class ToxicityModel:
    """Dictionary pairs for words and for rows of words, the gains that mark a window, and the score curve."""

    toxic: bytes = b""
    ordinary: bytes = b""
    toxic_rows: bytes = b""
    ordinary_rows: bytes = b""
    least_gain: int = 0
    least_row_gain: int = 0
    curve: tuple[float, ...] = ()
    gains: tuple[Gains, RowGains] | None = field(default=None, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"gains": None}

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that the text is toxic; 0 without a trained dictionary."""
        if not self.curve:
            return 0.0
        if self.gains is None:
            self.gains = Gains(self.toxic, self.ordinary), RowGains(self.toxic_rows, self.ordinary_rows)
        words = words_of(text)
        features = _features([self.gains[0][word] for word in words], self.least_gain, self.gains[1](words), self.least_row_gain)
        return float(_curve(features, np.array(self.curve)))


def _features(gains: list[int], least_gain: int, row_gains: list[int], least_row_gain: int) -> np.ndarray:
    toxic = sum(gain >= least_gain for gain in gains)
    rows = sum(gain >= least_row_gain for gain in row_gains)
    length = np.log1p(len(gains))
    return np.array([1.0, np.log1p(toxic), length * (toxic > 0), np.log1p(rows)])


def _curve(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fit_curve(features: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression with classes of equal weight, by Newton's method; weights and loss."""
    share = np.where(labels, 0.5 / max(labels.sum(), 1), 0.5 / max((~labels).sum(), 1)) * len(labels)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = _curve(features, weights)
        slope = features.T @ (share * (p - labels)) + penalty * weights
        bend = (features * (share * p * (1 - p) + 1e-9)[:, None]).T @ features + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    p = np.clip(_curve(features, weights), 1e-9, 1 - 1e-9)
    return weights, float(-(share * np.where(labels, np.log(p), np.log(1 - p))).mean())


def _one_per_copy(texts: list[list[bytes]]) -> list[list[bytes]]:
    """Texts that share their smallest word pair by hash are near copies for most; one of each stays."""
    sketch = lambda words: min((zlib.crc32(b" ".join(pair)) for pair in zip(words, words[1:])), default=zlib.crc32(b"".join(words)))
    return list({sketch(words): words for words in sorted(texts)}.values())


def train(
    toxic_texts: list[str | None],
    ordinary_texts: list[str | None],
    *,
    toxic_bytes: int = 4096,
    ordinary_bytes: int = 16384,
    row_bytes: int = 32768,
    ratio: float = 8.0,
    min_share: float = 0.01,
) -> ToxicityModel:
    """Dictionaries and thresholds from labelled texts.

    ``ratio`` is how much more frequent than in ordinary texts a word must be in toxic
    ones, and ``min_share`` in which share of them it must occur (in three at least), to be a sample of
    the dictionary of words. Without labelled texts of both kinds the model scores everything 0.
    """
    toxic, ordinary = (_one_per_copy([words_of(t) for t in texts]) for texts in (toxic_texts, ordinary_texts))
    common = Counter(word for words in ordinary for word in set(words))
    marked = Counter(word for words in toxic for word in set(words))
    telling = {
        word for word, n in marked.items()
        if n >= max(3, min_share * len(toxic)) and n / len(toxic) > ratio * (common[word] + 1) / (len(ordinary) + 1)
    }
    samples = [framed(w for w in words if w in telling) for words in toxic]
    toxic_part = _dictionary([sample for sample in samples if sample], min(toxic_bytes, 2 * len(framed(telling))))
    ordinary_part = _dictionary([framed(part) for words in ordinary for part in _parts(words)], ordinary_bytes)
    for _ in range(2):
        gains = Gains(toxic_part, ordinary_part)
        ordinary_part = framed(sorted((w for w in common if gains[w] >= 2), key=lambda w: (-common[w], w))) + ordinary_part
    gains = Gains(toxic_part, ordinary_part)

    whole = lambda texts: [b" ".join(part) for words in texts for part in _parts(words)]
    toxic_rows, ordinary_rows = _dictionary(whole(toxic[::2]), row_bytes), _dictionary(whole(ordinary[::2]), row_bytes)
    row_gains = RowGains(toxic_rows, ordinary_rows)
    unseen = toxic[1::2] + ordinary[1::2]
    labels = np.array([True] * len(toxic[1::2]) + [False] * len(ordinary[1::2]))
    if labels.all() or not labels.any():
        return ToxicityModel()
    found = [([gains[word] for word in words], row_gains(words)) for words in unseen]
    # A row of words is toxic only at a gain that no ordinary text reaches.
    calm = 1 + max(max(rows, default=0) for (_, rows), label in zip(found, labels) if not label)
    fits = {}
    for least in range(2, 10):
        for least_row in (calm, calm + 2, calm + 4):
            weights, loss = _fit_curve(np.array([_features(own, least, rows, least_row) for own, rows in found]), labels)
            fits[least, least_row] = (loss, weights)
    chosen = min(fits, key=lambda k: fits[k][0])
    return ToxicityModel(toxic_part, ordinary_part, toxic_rows, ordinary_rows, *chosen, tuple(map(float, fits[chosen][1])))


def _parts(words: list[bytes]) -> list[list[bytes]]:
    return [words[at:at + SAMPLE_WORDS] for at in range(0, len(words), SAMPLE_WORDS)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(max(size, 256), samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def sample_texts(
    docs: DataFrame, labels: DataFrame, value: int, rows: int, *,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> list[str | None]:
    """Texts of at most ``rows`` labelled ids with the given label, picked by the hash of their id."""
    ids = (
        labels.where((F.col(label_col) == value) & F.col(id_col).isNotNull())
        .select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(rows)
    )
    texts = docs.select(id_col, text_col).join(F.broadcast(ids), id_col).select(text_col).limit(2 * rows)
    return [row[0] for row in texts.collect()]


def train_on(
    docs: DataFrame, labels: DataFrame, *, toxic_rows: int = 1500, ordinary_rows: int = 3000, **columns: str
) -> ToxicityModel:
    """Train on a sample of the labelled documents, bounded by ``toxic_rows`` and ``ordinary_rows`` ids."""
    return train(
        sample_texts(docs, labels, 1, toxic_rows, **columns), sample_texts(docs, labels, 0, ordinary_rows, **columns)
    )


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text from 0 to 1; null and empty texts have no toxic window."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype=float)

    return score(text)
