"""Edited benchmark items against a plain edit-distance table."""

from __future__ import annotations

import random

from quarry.llm import decontaminate
from tests.llm.texts import SCHEMA, prose


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (p != t))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(60):
        pattern, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (90, 120))
        distance, end = decontaminate.best_match(pattern, text)
        assert distance == plain_distance(pattern, text) == plain_distance(pattern, text[:end])


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at:at + rng.randint(0, 1)] = rng.choice(["q", "", "qz"[:1]])
    return "".join(letters)


def test_edited_items_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randint(6, 40))) for i in range(25)] + [(90, "too short"), (91, None), (None, "without an id, long enough")]
    docs = []
    for i in range(120):
        item = rng.choice(items[:25])[1]
        inside = edited(rng, item, rng.randint(0, 14)) if i % 3 else ""
        docs.append((i, f"{prose(rng, rng.randint(0, 60))}, {inside.upper() if i % 2 else inside}! {prose(rng, 20)}", "en", "a", 0))
    monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (600,))  # several blocks
    table, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.contaminated(table, benchmark).collect()
    plain = decontaminate.normal_form
    expected = {}
    for doc_id, text, *_ in docs:
        for item_id, item in items[:25]:
            distance = plain_distance(plain(item), plain(text))
            if distance <= int(0.05 * len(plain(item))):
                expected[doc_id, item_id] = distance
    assert len(expected) > 40 and any(expected.values())
    assert {(r.doc_id, r.item_id): r.distance for r in found} == expected
    exact = [r for r in found if r.distance == 0]
    texts, wanted = {d[0]: plain(d[1]).split() for d in docs}, dict(items)
    assert all(texts[r.doc_id][r.first_word:r.last_word + 1] == plain(wanted[r.item_id]).split() for r in exact)
    clean = {r.doc_id for r in decontaminate.without_items(table, benchmark).collect()}
    assert clean == {d[0] for d in docs} - {doc_id for doc_id, _ in expected}


def test_items_with_equal_or_no_ids_are_all_looked_for(spark):
    rng = random.Random(5)
    items = [(1, prose(rng, 12)), (1, prose(rng, 12)), (None, prose(rng, 12)), (None, prose(rng, 12))]
    docs = [(i, f"{prose(rng, 30)} {text} {prose(rng, 30)}", "en", "a", 0) for i, (_, text) in enumerate(items)]
    table = spark.createDataFrame([*docs, (9, prose(rng, 60), "en", "a", 0)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.contaminated(table, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(0, 1, 0), (1, 1, 0), (2, None, 0), (3, None, 0)}
    assert [r.doc_id for r in decontaminate.without_items(table, benchmark.select("text")).collect()] == [9]
