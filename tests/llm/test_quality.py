"""Text statistics against their definitions, and the n-gram model against the laws of probability."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from quarry.llm import quality
from tests.llm.texts import SCHEMA, prose


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_statistics():
    rng = random.Random(31)
    parts = ["a", "b", "cé", "𝒳", " ", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", " ", "#", "<|>", "*$"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        assert quality.word_statistics(text) == plain_statistics(text), text


def test_probabilities_add_up(spark):
    """After any word, seen or not, the chances of all known words and of one unknown word sum to one."""
    rng = random.Random(32)
    table = spark.createDataFrame([(i, prose(rng, 60), "en", "a", 0) for i in range(12)], SCHEMA)
    words = sorted({word for row in table.collect() for word in row.text.split()}) + ["unknown!"]
    contexts = rng.sample(words, 20) + ["unseen!"]
    asked = [(i, " ".join(pair), "en", "a", 0) for i, pair in enumerate((v, w) for v in contexts for w in words)]
    asked += [(-1 - i, v, "en", "a", 0) for i, v in enumerate(contexts)]
    bits = {r.doc_id: r.surprise * r.n_words for r in quality.quality(spark.createDataFrame(asked, SCHEMA), quality.train(table)).collect()}
    for i in range(len(contexts)):
        chances = [2 ** (bits[-1 - i] - bits[i * len(words) + k]) for k in range(len(words))]
        assert abs(sum(chances) - 1) < 1e-6, contexts[i]


def plain_surprises(texts):
    """Modified Kneser-Ney over word pairs, with each text's counts taken out while it is scored."""
    def cuts(counts):
        n = Counter(counts)
        base = n[1] / max(n[1] + 2 * n[2], 1)
        cut = [k - (k + 1) * base * n[k + 1] / max(n[k], 1) for k in (1, 2, 3)]
        return lambda k: min(max(cut[min(k, 3) - 1], 0.1), min(k, 3) - 0.1) if k else 0

    pairs = [[*zip(["", *text.split()], text.split())] for text in texts]
    every = Counter(pair for own in pairs for pair in own)
    words = {w for _, w in every}
    cut, lower_cut = cuts(every.values()), cuts(Counter(w for _, w in every).values())
    for own in pairs:
        left = +(every - Counter(own))
        before = Counter(w for _, w in left)
        total, bits = sum(before.values()), 0
        spare = sum(map(lower_cut, before.values())) / (len(words) + 1)
        for v, w in own:
            chance = (before[w] - lower_cut(before[w]) + spare) / total
            after = [n for (first, _), n in left.items() if first == v]
            if after:
                chance = (left[v, w] - cut(left[v, w]) + sum(map(cut, after)) * chance) / sum(after)
            bits -= math.log2(chance)
        yield bits / max(len(own), 1)


def test_surprise_by_hand(spark, monkeypatch):
    """Over several blocks and parts, with repeated texts and a text without words."""
    monkeypatch.setattr(quality, "BLOCK_WORDS", 150)
    monkeypatch.setattr(quality, "PART_WORDS", 400)
    rng = random.Random(34)
    texts = [" ".join(rng.choices("the a of cat dog Über 漢字 字漢 runs sleeps x y z".split() + prose(rng, 8).split(), k=40)) for _ in range(40)]
    texts += [texts[0], texts[0], ""]
    table = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.surprise for r in quality.quality(table, quality.train(table)).collect()}
    for i, bits in enumerate(plain_surprises(texts)):
        assert abs(found[i] - bits) < 1e-6, i


def test_gibberish_and_monotony_are_rejected(spark):
    rng = random.Random(33)
    docs = [(i, prose(rng, 150, "de" if i % 2 else "en"), "de" if i % 2 else "en", "a", 0) for i in range(200)]
    odd = " ".join("".join(rng.choices("qxzjvkwy0123456789", k=7)) for _ in range(150))
    rows = docs + [(900, odd, "en", "a", 0), (901, "same words again " * 40, "en", "a", 0), (902, "too short", "en", "a", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.kept for r in quality.quality(table, quality.train(table)).collect()}
    assert kept == {i: i < 900 for i in kept}
