"""Runs against a search of every period, on made-up word rows over small alphabets."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import periodic_runs


def plain_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def word_rows(rng):
    for n in range(400):
        letters = rng.choice([1, 2, 3, 5, 30])
        row = [rng.randrange(letters) for _ in range(rng.choice([0, 3, 12, 40, 150, 400]))]
        for _ in range(rng.randrange(4)):  # repeat a stretch, long ones too
            if row:
                start = rng.randrange(len(row))
                part = row[start:start + rng.choice([1, 2, 7, 15, 16, 17, 33, 64, 100])]
                row[start:start] = part * rng.randrange(1, 5) + part[:rng.randrange(len(part) + 1)]
        yield row


def test_all_runs_are_found():
    rows = list(word_rows(random.Random(12)))
    for row in rows:
        found = periodic_runs.find_runs(np.array(row, np.int64), np.zeros(len(row), np.int64))
        assert found == plain_runs(row), row
    together = np.array([word for row in rows for word in row], np.int64)
    number = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    starts = np.cumsum([0, *map(len, rows)])
    expected = [(start + int(at), length, q) for row, at in zip(rows, starts) for start, length, q in plain_runs(row)]
    assert periodic_runs.find_runs(together, number) == sorted(expected)


def test_very_long_rows():
    n = 1_000_000
    same = np.zeros(n, np.int64)
    assert periodic_runs.find_runs(same, same) == [(0, n, 1)]
    halves = np.tile(np.random.default_rng(1).integers(0, 1000, n // 2), 2)
    assert (0, n, n // 2) in periodic_runs.find_runs(halves, same)


def test_documents(spark):
    texts = ["go on\n" * 20 + "and stop", None, "", "one two three", "é\x85x " * 12]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, runs string")
    found = periodic_runs.periodic_runs(docs)
    rows = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed, r.n_words) for r in found.collect()}
    assert rows == {0: ([(0, 40, 2)], "go on and stop", 42), 1: ([], "", 0), 2: ([], "", 0),
                    3: ([], "one two three", 3), 4: ([(0, 12, 1)], "é\x85x", 12)}
    digest = {r.doc_id: r for r in periodic_runs.run_digest(found).collect()}
    assert digest[0][1:6] == (1, 0, 40, 2, 20_000) and digest[1][1:6] == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
