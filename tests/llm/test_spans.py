"""Entities, credentials and licence phrases against plain regular expressions.

All addresses, numbers and credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re
from re import _parser as regex_parser

from pyspark.sql import functions as F

from quarry.llm import licences, personal_data, secrets
from tests.llm.texts import SCHEMA


def table(spark, texts):
    return spark.createDataFrame([(i, text, "en", f"s{i % 7}", len(text)) for i, text in enumerate(texts)], SCHEMA)


def shuffled_parts(rng, parts, count, most=14):
    return ["".join(rng.choices(parts, k=rng.randint(0, most))) for _ in range(count)]


def luhn(number):
    digits = [int(d) for d in re.sub("[^0-9]", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_entities(text):
    digits = lambda match: len(re.sub("[^0-9]", "", match))
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= digits(m) <= 19 and luhn(m)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= digits(m) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, rule, fits in rules for m in re.finditer(rule, text) if fits(m[0])]


def test_entities(spark):
    rng = random.Random(21)
    parts = ["a.b", "@", "x-y", ".", "com", "_", "+", "-", " ", "(", ")", "\n", "é", "𝒳", "10", "0", "255", "256", "0007", "1.2.3.4",
             "4111 1111 1111 1111", "4111111111111111", "+49 30 1234567", "me@mail.example", "--", "5", ","]
    texts = shuffled_parts(rng, parts, 3000)
    found = personal_data.personal_data(table(spark, texts)).collect()
    base = {r.doc_id: [tuple(s) for s in r.spans if s.kind in personal_data.KINDS] for r in found}
    expected = {i: plain_entities(text) for i, text in enumerate(texts)}
    assert {kind for spans in expected.values() for kind, *_ in spans} == set(personal_data.KINDS)
    assert base == expected


def test_words_that_stand_only_beside_an_entity_go(spark):
    """The nickname occurs nowhere but beside one address; the common words occur everywhere."""
    texts = [f"write to zorblatt at z@mail.example about point {n}" for n in ("one", "two", "three", "four")]
    texts += [f"write to somebody at the office about point {i}" for i in range(60)]
    docs = table(spark, texts)
    spans = personal_data.personal_data(docs)
    clean = docs.join(spans, "doc_id").select("doc_id", personal_data.sanitised(F.col("text"), F.col("spans")).alias("clean"))
    rows = {r.doc_id: r.clean for r in clean.collect()}
    assert rows[0] == "write to  at [email] about point one"
    assert all(rows[i] == texts[i] for i in range(4, 64))


def plain_secrets(text):
    rules = [
        ("assign", r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    found = [(m.start(), order, m.end(), kind) for order, (kind, rule, group, least) in enumerate(rules)
             for m in re.finditer(rule, text, re.ASCII) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_credentials(spark):
    rng = random.Random(22)
    parts = ["password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "=", ":", " ", "'", '"', "==", "abc", "deadbeef01", "AKIA", "X9Y8Z7",
             "0123456789abcdef", "/+._-", "é", "𝒳", "\n", "KJHGFDSAPOIU"]
    texts = shuffled_parts(rng, parts, 3000)
    rows = table(spark, texts).select("doc_id", secrets.candidates(F.col("text")).alias("found")).collect()
    base = {r.doc_id: [(s.start, s.end, s.kind) for s in r.found if s.kind in secrets.BASE_KINDS] for r in rows}
    expected = {i: plain_secrets(text) for i, text in enumerate(texts)}
    assert {kind for spans in expected.values() for *_, kind in spans} == set(secrets.BASE_KINDS)
    assert base == expected


def test_copied_examples_are_not_live(spark):
    rows = [(i, "token = examplevalue123", "en", f"owner{i}", 0) for i in range(5)]
    rows += [(10 + i, "token = onlyminevalue456", "en", "owner1", 0) for i in range(5)]
    found = secrets.secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    seen = {r.doc_id: (r.secrets[0].owners, r.secrets[0].repositories, r.secrets[0].live) for r in found}
    assert seen == {i: (5, 5, False) for i in range(5)} | {10 + i: (1, 5, True) for i in range(5)}


def plain_phrases(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_licence_phrases(spark):
    rng = random.Random(23)
    parts = ["GNU", "general", "Public", "license", "Apache", "MIT", "cc", "CC", "by", "BY", " ", " ", " ", "_", "-", "/", "\n", "é", "7", "x", "CC BY",
             "mit license", "gnu general public license"]
    texts = shuffled_parts(rng, parts, 3000, 20)
    rows = licences.licence_mentions(table(spark, texts)).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert found == {i: plain_phrases(text) for i, text in enumerate(texts)}


def test_longer_names_suppress_what_they_contain(spark):
    texts = ["under the GNU Lesser General Public License v3", "SPDX-License-Identifier: MIT", "Mozilla Public License 2.0 and the zlib license"]
    rows = licences.licence_mentions(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["lgpl-3.0", "mit", "mpl-2.0,zlib"]


def shortest_match(pattern, last=False):
    """A text that a pattern matches, of the first or the last alternatives, with optional parts left out."""
    def text(parts):
        return "".join(map(part, parts))

    def part(node):
        kind, value = str(node[0]), node[1]
        if kind == "LITERAL":
            return chr(value)
        if kind == "RANGE":
            return chr(value[0])
        if kind == "NOT_LITERAL":
            return "x"
        if kind == "CATEGORY":
            return " "
        if kind == "IN":
            return "x" if str(value[0][0]) == "NEGATE" else part(value[-1 if last else 0])
        if kind == "BRANCH":
            return text(value[1][-1 if last else 0])
        if kind == "SUBPATTERN":
            return text(value[-1])
        if kind in ("MAX_REPEAT", "MIN_REPEAT"):
            return text(value[2]) * value[0]
        assert kind == "ASSERT_NOT", kind
        return ""

    return text(regex_parser.parse(pattern))


def test_every_licence_rule_finds_a_text_with_nothing_else(spark):
    cases = [(label, shortest_match(pattern, last)) for label, _, pattern, _ in licences.rules() for last in (False, True)]
    cases += [
        ("bsd-3-clause", "Released under BSD 3-Clause."), ("cc0-1.0", "Released under CC0 1.0 Universal"),
        ("mpl-2.0", "https://www.mozilla.org/MPL/2.0/"),
        ("bsd-3-clause", "Neither the name of the author may be used to endorse or promote products"),
    ]
    rows = licences.licence_mentions(table(spark, [text for _, text in cases])).collect()
    missed = [cases[r.doc_id] for r in rows if cases[r.doc_id][0] not in r.labels.split(",")]
    assert len(rows) == len(cases) and not missed


def test_licence_rules_keep_their_keywords_below_a_shared_one():
    groups = licences.by_keywords()
    found = [(rule["label"], rule["priority"], sorted([group["keyword"], *kind["others"]]))
             for group in groups for kind in group["kinds"] for rule in kind["rules"]]
    assert sorted(found) == sorted((label, priority, sorted(keywords.split())) for label, keywords, _, priority in licences.rules())
    # A text with none of the shared keywords is searched for no other.
    assert len(groups) < len({word for _, keywords, *_ in licences.rules() for word in keywords.split()}) / 2


def test_licence_phrases_in_any_case_and_with_any_gap(spark):
    texts = ["", "Cc -- bY", "cc\nthe by", "accept it by law", "MIT\tLICENSE, GNU general_public*license", "licence by mit"]
    rows = licences.licence_mentions(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.base_labels) for r in rows] == [
        (0, None, ""), (1, 0, "cc-by"), (0, None, ""), (0, None, ""), (2, 0, "gpl,mit"), (0, None, "")]


def test_wrapped_licence_texts_and_short_names(spark):
    cases = [
        ("gpl-3.0", "either version 3 of the License, or\n(at your option) any later version."),
        ("gpl-3.0", " * either version 3 of the License, or\r\n *\r\n * (at your option) any later version."),
        ("lgpl-3.0", "# under the GNU Lesser General Public\n# License"), ("lgpl-3.0", "GNU\u00a0Lesser  General\tPublic License"),
        ("cc-by,cc-by-nc", "Licensed under CC BY-NC 4.0."), ("cc-by,cc-by-sa", "CC-BY-SA-3.0"), ("cc-by,cc-by-nd", "cc by-nd"),
        ("cc-by,cc-by-nc-sa", "CC BY-NC-SA 4.0"), ("cc-by,cc-by-nc-nd", "(CC BY-NC\nND)"), ("cc-by", "CC BY"),
    ]
    rows = licences.licence_mentions(table(spark, [text for _, text in cases])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [labels for labels, _ in cases]
    every = [(label, shortest_match(pattern).replace(" ", "\n// ")) for label, _, pattern, _ in licences.rules()]
    rows = licences.licence_mentions(table(spark, [text for _, text in every])).collect()
    assert not [every[r.doc_id] for r in rows if every[r.doc_id][0] not in r.labels.split(",")]


def test_very_long_runs_of_one_kind(spark):
    """Made-up texts that lead patterns astray: each must still be read in one go."""
    texts = ["-----BEGIN " + "CAPITAL " * 100_000, "7" * 1_000_000, "1." * 20_000, "+1" + "(" * 500_000, "a" * 500_000 + "@",
             "password " * 50_000, "-----BEGIN RSA PRIVATE KEY-----", "me@a" + ".b" * 200_000]
    docs = table(spark, texts)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.secrets(docs).collect()}
    assert found[6] == [("private_key", 0, 31)] and found[0] == []
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert spans[7] == [("email", 0, 400_004)] and spans[1] == [] and len(spans[2]) == 5_000
