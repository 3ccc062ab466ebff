"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components
from tests.llm.texts import SCHEMA, odd_rows, prose


def plain_fingerprint(text):
    """The definition, one shingle and one bit at a time."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def near_copies(rng, texts):
    """Texts with copies that differ in a word or two."""
    out = []
    for text in texts:
        words = text.split(" ")
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return texts + out


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = near_copies(rng, [prose(rng, rng.randint(1, 400)) for _ in range(60)])
    rows = [(100 + i, text, "en", "a", 0) for i, text in enumerate(texts)] + odd_rows(rng)
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    fps = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            fps.setdefault(plain_fingerprint(text), []).append(doc_id)
    links = [(min(fps[a]), min(fps[b])) for a, b in combinations(fps, 2) if (a ^ b).bit_count() <= 2]
    groups = plain_components([min(ids) for ids in fps.values()], links)
    assert links
    expected = sorted((i, f"{fp:016x}", groups[min(ids)]) for fp, ids in fps.items() for i in ids)
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == expected
    assert all(r.component_id == groups[min(fps[int(r.fingerprint, 16)])] for r in found if r.doc_id is None)


@pytest.mark.parametrize("bucket_rows", [512, 20])
def test_one_dense_group_is_found_whole(spark, bucket_rows):
    """Hundreds of fingerprints around one centre, in one bucket or in chunks of it."""
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    fps = {centre} | {centre ^ 1 << a ^ 1 << b for a in range(20) for b in range(20, 40)} | {rng.getrandbits(63) for _ in range(300)}
    fps = sorted(fps)
    distinct = spark.createDataFrame([(fp, i) for i, fp in enumerate(fps)], "fp bigint, id bigint")
    links = simhash.linked_fingerprints(distinct, bucket_rows=bucket_rows)
    assert links.count() < 20 * len(fps)
    found = {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(i, j) for i, j in combinations(range(len(fps)), 2) if (fps[i] ^ fps[j]).bit_count() <= 2]
    expected = plain_components(range(len(fps)), pairs)
    assert {i: found.get(i, i) for i in range(len(fps))} == expected


def test_bit_sliced_distances():
    rng = np.random.default_rng(0)
    fps = rng.integers(0, 1 << 63, 200, dtype=np.uint64) & np.uint64(0x1F) | np.uint64(1 << 60)
    buckets = np.sort(rng.integers(0, 30, 200))
    found = {(int(i), int(j)) for a, b in simhash.near_lanes(fps, buckets, 2) for i, j in zip(a, b)}
    assert found == {(i, j) for i, j in combinations(range(200), 2)
                     if buckets[i] == buckets[j] and int(fps[i] ^ fps[j]).bit_count() <= 2}


def test_components_of_a_long_chain(spark):
    links = spark.range(400).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected_components(links).collect()} == {0}
