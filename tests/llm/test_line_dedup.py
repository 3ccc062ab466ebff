"""Repeated passages against a search of all runs of lines."""

from __future__ import annotations

import random

from quarry.llm import line_dedup
from tests.llm.texts import SCHEMA, prose


def repeated(docs, min_words):
    """Lines with words that lie in a run of enough words which stands at an earlier place too."""
    lines = [(key, at, line.strip(), len(line.split())) for key, text in docs for at, line in enumerate(text.split("\n")) if line.split()]
    seen, gone = {}, set()
    for i, (key, at, _, _) in enumerate(lines):
        for j in range(i, len(lines)):
            if lines[j][0] != key:
                break
            if sum(n for *_, n in lines[i:j + 1]) >= min_words:
                run = tuple(line for _, _, line, _ in lines[i:j + 1])
                first = seen.setdefault(run, (key, at, lines[j][1]))
                if first[0] != key or at > first[2]:
                    gone |= {(key, lines[k][1]) for k in range(i, j + 1)}
    return gone


def test_repeats_match_brute_force(spark):
    rng = random.Random(11)
    pool = [prose(rng, rng.randint(3, 12)).replace("\n", " ") for _ in range(12)] + [prose(rng, 60).replace("\n", " "), "", " "]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(80)]
    table = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in docs], SCHEMA)
    runs = line_dedup.repeated_lines(table, min_words=20).collect()
    found = {(r.id, at) for r in runs for at in range(r.first_line, r.last_line + 1)}
    texts = {i: text.split("\n") for i, text in docs}
    assert {(i, at) for i, at in found if texts[i][at].split()} == repeated(docs, 20)
    cleaned = {r.doc_id: r for r in line_dedup.without_repeats(table, length_col="n_chars", min_words=20).collect()}
    for i, lines in texts.items():
        left = "\n".join(line for at, line in enumerate(lines) if (i, at) not in found)
        assert (cleaned[i].text, cleaned[i].n_chars) == (left, len(left)) if i in cleaned else not left.strip()
    kept = {line.strip() for r in cleaned.values() for line in r.text.split("\n")}
    assert {line.strip() for lines in texts.values() for line in lines if line.strip()} <= kept


def test_short_repeats_and_single_copies_stay(spark):
    rng = random.Random(12)
    heading, passage = "A heading that many have", prose(rng, 55).replace("\n", " ")
    docs = [(i, f"{heading}\n{prose(rng, 30)}" + (f"\n{passage}" if i > 2 else "")) for i in range(6)]
    table = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in docs], SCHEMA)
    found = line_dedup.repeated_lines(table).collect()
    assert sorted((r.id, r.first_line, r.last_line) for r in found) == [(4, 4, 4), (5, 4, 4)]
