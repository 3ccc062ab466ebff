"""Phrases against a plain count of every phrase, over made-up texts; tries that burst and spill."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm import collocations

LOWER = {code: code + 32 for code in range(65, 91)}


def plain_collocations(rows, least, top):
    counts = defaultdict(Counter)
    n = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items())
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


def rows(rng):
    letters = ["the", "The", "of", "a", "b", "c", "New", "York", "city", "é", "𝒳", "x\x85y", "\x1c"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "!", "\x0b"]
    made = [("".join(rng.choice(letters) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, "und"]))
            for _ in range(400)]
    return made + [(None, "en"), ("", "fr"), ("the new york city " * 3000, "en"), ("solo", "es")]


def test_counts_scores_and_ranks(spark):
    made = rows(random.Random(13))
    docs = spark.createDataFrame(made, "text string, lang string").withColumn("phrase", collocations.F.lit("x"))
    for least, top in ((10, 2000), (3, 25)):
        found = collocations.collocations(docs.repartition(5), least=least, top=top).collect()
        assert sorted(map(tuple, found)) == plain_collocations(made, least, top)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_products_past_64_bits(spark, monkeypatch):
    big = 4 * 10**12
    counts = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big + 3), ("en", "a b", big), ("en", None, 3 * big)],
                                   "lang string, phrase string, f bigint")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args, **options: counts)
    found = collocations.collocations(counts).first()
    assert found.score == 10**6 * big * big // ((big + 1) * (big + 3)) and found.n == 3 * big


def test_bursting_and_spilling(monkeypatch):
    monkeypatch.setattr(collocations, "FULL_CONTAINER", 20)
    trie, rng = collocations.PhraseTrie(), np.random.default_rng(3)
    expected, spilled = Counter(), Counter()
    for _ in range(60):
        ids = rng.zipf(1.5, 300).clip(0, 50) - 1
        keys = collocations.phrase_keys(ids, 300)
        expected.update(keys.tolist())
        trie.add(keys)
        assert max(map(len, trie.containers)) <= 20
        for run, counts in trie.spill(500):
            assert (np.diff(run) > 0).all()
            spilled.update(dict(zip(run.tolist(), counts.tolist())))
        assert len(trie) <= 500
    for run, counts in trie.spill(0):
        spilled.update(dict(zip(run.tolist(), counts.tolist())))
    assert spilled == expected
