"""Reading samples against all different reviews; channel credit against pairs of made-up sessions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans.games.nested import reading_sample
from quarry.plans.web import attribution

REVIEW = "language string, game_id bigint, review_id string, review_text string, is_positive boolean"


def test_sample_is_repeatable_and_complete(spark):
    rng = random.Random(5)
    rows = [("en", rng.randrange(5), str(i), f"text {i}", None) for i in range(3000)]
    rows += [(None, 1, None, f"t{i}", True) for i in range(120)] + [("fr", None, str(i), None, False) for i in range(7)]
    reviews = spark.createDataFrame(rows, REVIEW)
    drawn = [tuple(r) for r in reading_sample(reviews).orderBy("language", "sample_no").collect()]
    often = spark.createDataFrame(rng.sample(rows, len(rows)) + rows[:900] * 2, REVIEW)
    assert drawn == [tuple(r) for r in reading_sample(often).orderBy("language", "sample_no").collect()]
    by_language = defaultdict(list)
    for row in drawn:
        by_language[row[0]].append(row)
    assert {k: (len(v), v[0][2]) for k, v in by_language.items()} == {"en": (100, 3000), None: (100, 120), "fr": (7, 7)}
    for language, own in by_language.items():
        assert [row[1] for row in own] == list(range(1, len(own) + 1))
        assert len({row[3:] for row in own}) == len(own) and {(language, *row[3:]) for row in own} <= set(rows)
    other = {tuple(r)[3:] for r in reading_sample(reviews, seed=2).where("language = 'en'").collect()}
    assert len(other & {row[3:] for row in by_language["en"]}) < 20
    # Each review has the same chance: over many seeds, all of a small language are drawn about equally often.
    small = reviews.where("language IS NULL")
    times = defaultdict(int)
    for seed in range(12):
        for row in reading_sample(small, per_language=30, seed=seed).select("review_text").collect():
            times[row[0]] += 1
    assert len(times) > 100 and max(times.values()) < 11


def test_credit_of_a_crawler_and_of_ties(spark, monkeypatch):
    """Visitor 1 is a crawler; many sessions start at the same moment or exactly a look-back apart."""
    monkeypatch.setattr(attribution, "SESSIONS_PER_BLOCK", 50)
    rng, start = random.Random(8), dt.datetime(2025, 1, 1)
    rows = [(f"s{i:04}", 1 if i % 3 else rng.randrange(2, 30), start + dt.timedelta(hours=6 * rng.randrange(60)),
             rng.choice(["ads", "mail", None]), rng.random() < 0.2, rng.choice([None, Decimal("9.99"), Decimal("20.00")])) for i in range(900)]
    sessions = spark.createDataFrame(rows, "session_id string, visitor_id bigint, started_at timestamp, channel string, "
                                           "converted boolean, revenue decimal(18,2)")
    expected = defaultdict(lambda: [0, 0, 0.0, Decimal(0), Decimal(0), 0.0])
    for session, visitor, at, _, converted, revenue in rows:
        if converted:
            touches = sorted((r[2], r[0], r[3]) for r in [(*r[:3], r[3] or "") for r in rows] if r[1] == visitor
                             and (r[2], r[0]) <= (at, session) and r[2] >= at - dt.timedelta(hours=48))
            revenue = revenue or Decimal(0)
            first, last = expected[touches[0][2]], expected[touches[-1][2]]
            first[0], first[3], last[1], last[4] = first[0] + 1, first[3] + revenue, last[1] + 1, last[4] + revenue
            for *_, channel in touches:
                expected[channel][2] += 1 / len(touches)
                expected[channel][5] += float(revenue) / len(touches)
    found = {row[0] or "": row[1:] for row in attribution.channel_attribution(sessions, lookback_hours=48).collect()}
    assert found.keys() == expected.keys()
    for channel, row in found.items():
        assert all(abs(float(a) - float(b)) < 1e-6 for a, b in zip(row, expected[channel])), channel
    sums = [sum(float(row[i]) for row in found.values()) for i in range(6)]
    assert abs(sums[0] - sums[2]) < 1e-6 and sums[0] == sums[1] and abs(sums[3] - sums[5]) < 1e-6
    assert sessions.where(F.col("converted")).count() == sums[0]
