"""Periodic runs: stretches of a text in which the same words come round again and again.

A run has a smallest period q: words q apart are the same. It lasts for at least two
periods and ``least`` words, and no word beside it goes on with the period.

Every word of a run occurs in it at least twice. So a word that occurs once in a segment
cannot be in a run and splits the segment; the parts are split again by their own counts
until nothing changes. Little is left of ordinary prose, and only that is searched for
words that equal those q places on, lag by lag. Long lags are tried at regular anchors
with stretches of half the lag, which a run cannot miss.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_sized_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORT_LAGS = 16
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def split_by_frequency(words: np.ndarray, segments: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may belong to a run, and the segment of each.

    A segment is a stretch of neighbouring positions, ``least`` words or longer, in which every word occurs twice.
    """
    at = np.arange(len(words))
    while len(at):
        key = segments * (words.max() + 1) + words[at]
        _, group, counts = np.unique(key, return_inverse=True, return_counts=True)
        often = counts[group] > 1
        at, before = at[often], segments[often]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(before) != 0)
        segments = np.cumsum(new) - 1
        long = np.bincount(segments)[segments] >= least if len(at) else np.zeros(0, bool)
        at, segments = at[long], segments[long]
        if often.all():
            break
    return at, segments


def _spaced(words: np.ndarray, at: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the segments with a value between segments that equals no other; their positions and segments."""
    number = np.unique(segments, return_inverse=True)[1]
    place = np.arange(len(at)) + number
    size = len(at) + (int(number[-1]) + 1 if len(at) else 0)
    row, origin, owner = -1 - np.arange(size), np.full(size, -1), -1 - np.arange(size)
    row[place], origin[place], owner[place] = words[at], at, number
    return row, origin, owner


def _equal_ahead(row: np.ndarray, start: int, lag: int) -> int:
    """How many words from ``start`` on equal the words ``lag`` places after them."""
    found, size = 0, 64
    while True:
        later = row[start + found + lag:start + found + lag + size]
        differ = np.flatnonzero(row[start + found:start + found + len(later)] != later)
        if len(differ):
            return found + int(differ[0])
        found += len(later)
        if len(later) < size:
            return found
        size *= 2


def _stretch_marks(row: np.ndarray, length: int) -> np.ndarray:
    """A number per position for the ``length`` words from there on; equal stretches have equal numbers."""
    marks, size = row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    marks ^= marks >> np.uint64(29)
    while size < length:
        marks = marks[:-size] * np.uint64(0xD6E8FEB86659FD93 + 2 * size) + marks[size:]
        size *= 2
    return marks


def find_runs(words: np.ndarray, texts: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period.

    ``words`` are the word ids of one or more texts in a row, ``texts`` the text number of each
    word; a run lies within one text.
    """
    at, segments = split_by_frequency(words, texts, least)
    runs: dict[tuple[int, int], int] = {}  # (start, length) -> smallest period, which is found first
    cover = np.full(len(words), -1)
    many: list[tuple[int, int, int]] = []  # runs of three periods or more, which ``cover`` numbers

    def add(start: int, length: int, period: int) -> None:
        if (start, length) not in runs:
            runs[start, length] = period
            if length >= 3 * period:
                cover[start:start + length] = len(many)
                many.append((start, start + length, period))

    row, origin, _ = _spaced(words, at, segments)
    for lag in range(1, min(SHORT_LAGS, len(row))):
        same = np.zeros(len(row) - lag + 2, bool)
        same[1:-1] = row[:-lag] == row[lag:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        for i in np.flatnonzero(lengths >= max(lag, least - lag)):
            add(int(origin[starts[i]]), int(lengths[i]) + lag, lag)

    low = SHORT_LAGS
    while True:
        long = np.bincount(segments)[segments] >= max(2 * low, least) if len(segments) else np.zeros(0, bool)
        at, segments = at[long], segments[long]
        if not len(at):
            break
        row, origin, owner = _spaced(words, at, segments)
        backwards = row[::-1]
        marks = _stretch_marks(row, low // 2)
        repeats = np.array(many or [(0, 0, 1)])
        anchors = np.arange(0, len(marks), low // 2)
        done = dict.fromkeys(range(low, 2 * low), -1)
        block = max(1, 2_000_000 // low)
        pairs = []
        for first in range(0, len(anchors), block):
            a = anchors[first:first + block, None]
            b = np.minimum(a + np.arange(low, 2 * low), len(marks) - 1)
            hit = np.nonzero((marks[b] == marks[a]) & (owner[b] == owner[a]))
            start, lag = a[hit[0], 0], hit[1] + low
            # Lags that are multiples of a known run's period, inside that run, give the same run again.
            known = cover[origin[start]]
            begin, end, period = repeats[known].T
            again = (known >= 0) & (lag % period == 0) & (origin[start] + lag < end) & (end - begin >= period + lag)
            pairs.append(np.stack([lag, start])[:, ~again])
        found = np.concatenate(pairs, axis=1)
        for lag, start in found.T[np.lexsort(found[::-1])].tolist():
            if start < done[lag] or start + lag >= len(row):
                continue
            stop = start + _equal_ahead(row, start, lag)
            begin = start - _equal_ahead(backwards, len(row) - start - lag, lag)
            done[lag] = stop
            if stop - begin >= max(lag, least - lag):
                add(int(origin[begin]), stop - begin + lag, lag)
        low *= 2
    return sorted((start, length, period) for (start, length), period in runs.items())


def periodic_runs(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = 12,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``runs`` and ``collapsed``.

    Words are what white space of ASCII separates. ``runs`` holds start, length and period
    in words, by start and period. ``collapsed`` has the words that no run contains after its first
    period, with single spaces between them. A null or empty text has no words and an empty
    ``collapsed``; repeated rows get a row each, an empty table gives none, and other columns,
    whatever their names, are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in in_sized_slices(batches, 1):
            texts = [(text or b"").split() for text in part.column(1).cast(pa.binary()).to_pylist()]
            ids: defaultdict = defaultdict()
            ids.default_factory = ids.__len__
            sizes = np.array([len(text) for text in texts])
            words = np.fromiter((ids[word] for text in texts for word in text), np.int64, int(sizes.sum()))
            first = np.cumsum(sizes) - sizes
            number = np.repeat(np.arange(len(texts)), sizes)
            runs: list[list[dict]] = [[] for _ in texts]
            dropped = np.zeros(len(words), bool)
            for start, length, period in find_runs(words, number, least):
                text = int(number[start])
                runs[text].append({"start": start - int(first[text]), "length": length, "period": period})
                dropped[start + period:start + length] = True
            for i in {i for i, found in enumerate(runs) if found}:
                keep = ~dropped[first[i]:first[i] + sizes[i]]
                texts[i] = [texts[i][j] for j in np.flatnonzero(keep)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(runs, kind),
                 pa.array([b" ".join(text) for text in texts], pa.binary()).cast(pa.string())],
                names=["id", "n_words", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(search, f"id {kind}, n_words bigint, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and hashes of all runs and of the collapsed text, per document.

    Of runs of equal length the first counts, then the one with the shorter period; without any its columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length = -F.col("longest.order")
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
