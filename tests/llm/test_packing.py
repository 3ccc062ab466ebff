"""Packed pieces against whole-text tokenization; sequences without gaps and well filled."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.jobs import tokenizer_json
from tests.llm.texts import SCHEMA, odd_rows, prose


def test_pieces_and_sequences(spark):
    rng = random.Random(6)
    rows = [(100 + i, prose(rng, rng.choice([3, 40, 300, 900]), rng.choice(["en", "de"])), "en", "a", 0) for i in range(300)]
    rows += [row for row in odd_rows(rng) if row[0] not in (None, 4)]
    found = packing.packed(spark.createDataFrame(rows, SCHEMA), tokenizer_json()).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json())
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for n, start in enumerate(range(0, len(ids), 2048)):
            own = np.array(ids[start:start + 2048], "<u4")
            expected.append((doc_id, n, start, len(own), zlib.crc32(own.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 2048 + 1


def test_every_capacity_holds():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 500, 2000)
    bins, offsets = packing.best_fit(lengths, (1000, 6, 300_000))
    assert np.bincount(bins, lengths).max() <= 1000
    assert np.bincount(bins).max() <= 6
    assert np.bincount(bins, lengths**2).max() <= 300_000
    assert len(set(zip(bins, offsets))) == len(lengths)


def test_words_equal_whole_text_tokenization():
    """Case, marks and special tokens in every arrangement."""
    rng = random.Random(8)
    parts = ["The", "word", "ΣΟΦΟΣ", "İx", "É", "it's", "'S", ".", ",", "!!", "***", "-", "<|endoftext|>", "<|ENDOFTEXT|>", "42", " ", "\n", "ß", "e\u0301", "|", "<", ">"]
    words, tokenizer = packing.WordIds(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    latin = [chr(c) for c in range(0x61, 0x250) if chr(c).isalpha()]
    parts += ["".join(rng.choices(latin, k=rng.randint(1, 6))) for _ in range(200)]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert words.ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
