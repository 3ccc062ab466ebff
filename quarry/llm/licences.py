"""Licence mentions in texts, by ordered rules with a keyword prefilter.

The rules are hand-written patterns for names, tags, links and characteristic
sentences of licences. A rule's pattern is tried only on texts that contain all of the
rule's keywords, and every match of the pattern contains them too. Among the places
found, one that lies within another is suppressed: "GNU General Public License" inside
"GNU Lesser General Public License v3" says nothing of its own. Between two rules for the
same place, the one with the higher priority stays.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPANS, let, match_spans

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACE = r"[\s\p{Z}]"
# White space; after a line break also the marks that start a comment line.
BLANK = rf"(?:{SPACE}++(?:(?<=[\r\n]{SPACE}{{0,20}})[*#/;%!>|-]{{1,3}}+{SPACE}*+)*+)"
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keywords in lower case, pattern of the name, pattern of the official link that starts with its host.
LICENCES = [
    ("0bsd", "bsd zero", r"(?:bsd zero[- ]clause|zero[- ]clause bsd)(?: licen[cs]e)?", r"opensource\.org/licenses?/0bsd"),
    ("afl-3.0", "academic licen", r"academic free licen[cs]e", r"opensource\.org/licenses?/afl-3\.0"),
    ("agpl-3.0", "affero licen", r"(?:gnu )?affero general public licen[cs]e", r"gnu\.org/licenses/agpl"),
    ("apache-1.1", "apache licen", r"apache (?:software )?licen[cs]e,? v(?:ersion|\.)? ?1\.1", r"apache\.org/licenses/license-1\.1"),
    ("apache-2.0", "apache licen", r"apache(?: software)? licen[cs]e,?(?: v(?:ersion|\.)?)? ?2(?:\.0)?", r"apache\.org/licenses/license-2\.0"),
    ("artistic-2.0", "artistic licen", r"artistic licen[cs]e(?:,? (?:v(?:ersion)? ?)?2(?:\.0)?)?", r"opensource\.org/licenses?/artistic-2\.0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|free|2-clause|two-clause) bsd licen[cs]e|bsd 2-clause(?: licen[cs]e)?", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3-clause|three-clause) bsd licen[cs]e|bsd 3-clause(?: licen[cs]e)?", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4-clause|four-clause) bsd licen[cs]e|bsd 4-clause(?: licen[cs]e)?", r"spdx\.org/licenses/bsd-4-clause"),
    ("bsl-1.0", "boost software licen", r"boost software licen[cs]e", r"boost\.org/license_1_0"),
    ("busl-1.1", "business source licen", r"business source licen[cs]e", r"mariadb\.com/bsl11"),
    ("cc-by-3.0", "attribution 3.0", r"(?:creative commons )?attribution 3\.0(?: unported| international)?", r"creativecommons\.org/licenses/by/3\.0"),
    ("cc-by-4.0", "attribution 4.0", r"(?:creative commons )?attribution 4\.0(?: international)?", r"creativecommons\.org/licenses/by/4\.0"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution[- ]noncommercial(?! ?-? ?(?:share|no))", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-nd", "noncommercial", r"(?:creative commons )?attribution[- ]noncommercial[- ]noderiv(?:ative)?s", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("cc-by-nc-sa", "noncommercial", r"(?:creative commons )?attribution[- ]noncommercial[- ]share ?alike", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nd", "noderiv", r"(?:creative commons )?attribution[- ]noderiv(?:ative)?s", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-sa", "attribution alike", r"(?:creative commons )?attribution[- ]share ?alike", r"creativecommons\.org/licenses/by-sa/"),
    ("cc0-1.0", "cc0", r"cc0(?: 1\.0)?(?: universal)?", r"creativecommons\.org/publicdomain/zero"),
    ("cddl-1.0", "common development licen", r"common development and distribution licen[cs]e", r"opensource\.org/licenses?/cddl-1\.0"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)?(?: licen[cs]e(?: agreement)?)?", r"cecill\.info/licences"),
    ("ecl-2.0", "educational community licen", r"educational community licen[cs]e", r"opensource\.org/licenses?/ecl-2\.0"),
    ("epl-1.0", "eclipse licen", r"eclipse public licen[cs]e,?(?: -)?(?: v(?:ersion)?)? ?1(?:\.0)?", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse licen", r"eclipse public licen[cs]e,?(?: -)?(?: v(?:ersion)?)? ?2(?:\.0)?", r"eclipse\.org/legal/epl-(?:v20|2\.0)"),
    ("eupl-1.2", "european union licen", r"european union public licen[cs]e", r"joinup\.ec\.europa\.eu/[^ ]*eupl"),
    ("gfdl-1.3", "gnu documentation licen", r"gnu free documentation licen[cs]e", r"gnu\.org/(?:licenses/fdl|copyleft/fdl)"),
    ("gpl-1.0", "gnu general public licen", r"gnu general public licen[cs]e,? v(?:ersion)? ?1(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-1\.0"),
    ("gpl-2.0", "gnu general public licen", r"gnu general public licen[cs]e,? v(?:ersion)? ?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", "gnu general public licen", r"gnu general public licen[cs]e,? v(?:ersion)? ?3(?:\.0)?", r"gnu\.org/licenses/gpl(?:-3\.0)?"),
    ("isc", "isc licen", r"isc licen[cs]e", r"opensource\.org/licenses?/isc"),
    ("lgpl-2.1", "gnu general public licen", r"gnu (?:lesser|library) general public licen[cs]e,? v(?:ersion)? ?2(?:\.[01])?", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", "gnu general public licen", r"gnu lesser general public licen[cs]e(?:,? v(?:ersion)? ?3(?:\.0)?)?", r"gnu\.org/licenses/lgpl(?:-3\.0)?"),
    ("lppl-1.3c", "latex licen", r"latex project public licen[cs]e", r"latex-project\.org/lppl"),
    ("mit", "mit licen", r"(?:the )?mit licen[cs]e|mit/x11 licen[cs]e", r"opensource\.org/licenses?/mit"),
    ("mit-0", "mit attribution", r"mit no attribution(?: licen[cs]e)?", r"spdx\.org/licenses/mit-0"),
    ("mpl-1.1", "mozilla licen", r"mozilla public licen[cs]e,?(?: v(?:ersion|\.)?)? ?1\.1", r"mozilla\.org/mpl/1\.1"),
    ("mpl-2.0", "mozilla licen", r"mozilla public licen[cs]e(?:,?(?: v(?:ersion|\.)?)? ?2(?:\.0)?)?", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("ms-pl", "microsoft licen", r"microsoft public licen[cs]e", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", "microsoft licen", r"microsoft reciprocal licen[cs]e", r"opensource\.org/licenses?/ms-rl"),
    ("ncsa", "illinois licen", r"university of illinois/ncsa open source licen[cs]e", r"opensource\.org/licenses?/ncsa"),
    ("odbl-1.0", "database licen", r"open (?:data commons open )?database licen[cs]e", r"opendatacommons\.org/licenses/odbl"),
    ("ofl-1.1", "font licen", r"(?:sil )?open font licen[cs]e", r"scripts\.sil\.org/ofl"),
    ("openssl", "openssl licen", r"openssl licen[cs]e", r"openssl\.org/source/license"),
    ("osl-3.0", "open software licen", r"open software licen[cs]e", r"opensource\.org/licenses?/osl-3\.0"),
    ("php-3.01", "php licen", r"php licen[cs]e", r"php\.net/license"),
    ("postgresql", "postgresql licen", r"postgresql licen[cs]e", r"opensource\.org/licenses?/postgresql"),
    ("python-2.0", "python foundation licen", r"python software foundation licen[cs]e", r"docs\.python\.org/[^ ]*license"),
    ("ruby", "ruby licen", r"ruby'?s? licen[cs]e", r"ruby-lang\.org/[^ ]*license"),
    ("sspl-1.0", "server side licen", r"server side public licen[cs]e", r"mongodb\.com/licensing/server-side-public-license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense\.org"),
    ("upl-1.0", "universal permissive licen", r"universal permissive licen[cs]e", r"oss\.oracle\.com/licenses/upl"),
    ("wtfpl", "want to licen", r"do what the f[^ ]{3} you want to public licen[cs]e", r"wtfpl\.net"),
    ("zlib", "zlib licen", r"zlib(?:/libpng)? licen[cs]e", r"zlib\.net/zlib_license"),
    ("zpl-2.1", "zope licen", r"zope public licen[cs]e", r"opensource\.org/licenses?/zpl-2\.1"),
]
# Label, keywords and pattern of the short names of Creative Commons licences.
SHORT_NAMES = [
    (label, f"cc by {' '.join(parts)}", f"cc[- ]by[- ]{'[- ]'.join(parts)}{other}(?:[- ][1-4]\\.[0-9])?(?!\\w)")
    for label, parts, other in [
        ("cc-by-nc", ["nc"], "(?![- ](?:sa|nd))"), ("cc-by-nc-nd", ["nc", "nd"], ""), ("cc-by-nc-sa", ["nc", "sa"], ""),
        ("cc-by-nd", ["nd"], ""), ("cc-by-sa", ["sa"], ""),
    ]
]
# Label, keywords, and a sentence that only this licence's own text has.
SENTENCES = [
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[cs]e"),
    ("bsd-2-clause", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", "endorse", r"neither the names? of [^.]{1,200}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("gpl-2.0", "either version 2", r"either version 2 of the licen[cs]e, or \(at your option\) any later version"),
    ("gpl-3.0", "either version 3", r"either version 3 of the licen[cs]e, or \(at your option\) any later version"),
    ("isc", "modify, and/or distribute", r"permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("mit", "free of charge", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "as-is", r"this software is provided 'as-is', without any express or implied warranty"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
]


def rules() -> list[tuple[str, str, str, int]]:
    """All rules as (label, keywords, pattern, priority), the surest kind of evidence first.

    A licence has four rules: its tag in a file header, its link, a statement that
    a work is under it, and its bare name. A blank in a pattern stands for ``BLANK``.
    """
    found = [(label, keywords, sentence, 90) for label, keywords, sentence in SENTENCES]
    for label, _, _, link in LICENCES:
        host = link.split("/")[0].replace("\\", "") + (" licen" if "licen" in link and "|" not in link else "")
        found += [
            (label, "spdx-license-identifier", rf"spdx-license-identifier:\s*{label.replace('.', '[.]')}(?:-only|-or-later)?(?![\w.-])", 100),
            (label, host, rf"(?:https?://)?(?:www\.)?{link}", 95),
        ]
    for label, keywords, name in [*(licence[:3] for licence in LICENCES), *SHORT_NAMES]:
        found += [
            (label, keywords, rf"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{name})", 80),
            (label, keywords, rf"(?<!\w)(?:{name})(?!\w)", 60),
        ]
    return sorted(found, key=lambda rule: -rule[3])


def wrapped(pattern: str) -> str:
    """The pattern with each blank matching a line break too, as in wrapped text and comments."""
    return pattern.replace("[^ ]", r"\S").replace("[- ]", "(?:-| )").replace(" ", BLANK)


def least_keywords(keywords: list[str]) -> list[str]:
    """A few words, of which every text has one that has all the keywords of any rule."""
    left, chosen = [set(words.split()) for words in keywords], []
    while left:
        uses = Counter(word for words in left for word in words)
        chosen.append(max(sorted(uses), key=lambda word: (uses[word], len(word))))
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def by_keywords() -> list[dict]:
    """The rules by one keyword of ``least_keywords``, and below it by the other keywords that they need."""
    least = least_keywords([keywords for _, keywords, *_ in rules()])
    groups: dict[str, dict[str, list[dict]]] = {word: {} for word in least}
    for label, keywords, pattern, priority in rules():
        words = keywords.split()
        shared = next(word for word in least if word in words)
        others = " ".join(word for word in words if word != shared)
        rule = {"label": label, "pattern": f"(?i){wrapped(pattern)}", "priority": priority}
        groups[shared].setdefault(others, []).append(rule)
    return [
        {"keyword": word, "kinds": [{"others": others.split(), "rules": found} for others, found in kinds.items()]}
        for word, kinds in groups.items()
    ]


RULES_BY_KEYWORDS = ("array<struct<keyword:string,kinds:array<struct<others:array<string>,"
                     "rules:array<struct<label:string,pattern:string,priority:int>>>>>>")


def contains_all(lowered: Column, words: Column) -> Column:
    return F.forall(words, lambda word: F.contains(lowered, word))


def detections(text: Column) -> Column:
    """Licences in a text: array<struct<start, end, label, priority>>, contained places suppressed."""
    table = F.from_json(F.lit(json.dumps(by_keywords())), RULES_BY_KEYWORDS)

    def tried(lowered: Column) -> Column:
        """Rules whose keywords the text has; most texts lack the keyword that a group of rules shares."""
        groups = F.filter(table, lambda group: F.contains(lowered, group["keyword"]))
        kinds = F.filter(F.flatten(groups["kinds"]), lambda kind: contains_all(lowered, kind["others"]))
        return F.flatten(kinds["rules"])

    def places(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda rule: F.transform(match_spans(text, rule["pattern"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority")))))

    def outermost(found: Column) -> Column:
        size = lambda s: s["end"] - s["start"]
        covers = lambda a, b: (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & (
            (size(a) > size(b)) | (a["priority"] > b["priority"]))
        return F.array_sort(F.array_distinct(F.filter(found, lambda s: ~F.exists(found, lambda other: covers(other, s)))))

    return let(places(let(F.lower(text), tried)), outermost)


def licence_mentions(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and detected licences per document.

    Returns ``id_col``; ``n_words``; ``n_base``, the places where the words of one of
    ``BASE_PHRASES`` stand in a row; ``first_word`` and ``last_word``, the first and last such place as a word
    position from 0, or null; ``base_labels`` and ``labels``, sorted and joined by commas, the latter with
    the rules' labels too; ``score``, the surest rule's priority as a share of 1; and ``detections``. Words
    are runs of ASCII letters and digits and of all other characters beyond ASCII. One row comes back per
    input row; a null text is an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    word_count = lambda part: F.regexp_count(part, F.lit(f"{WORD}++")).cast("bigint")
    phrases = "|".join(phrase.replace(" ", GAP) for phrase in BASE_PHRASES)
    phrase = rf"(?i)(?<!{WORD})(?:{phrases})(?!{WORD})"
    phrase_words = F.lit([phrase.split() for phrase in BASE_PHRASES])
    may_have_phrase = let(F.lower(text), lambda lowered: F.exists(phrase_words, lambda words: contains_all(lowered, words)))
    base = F.when(may_have_phrase, match_spans(text, phrase)).otherwise(F.array().cast(SPANS))
    rows = docs.select(
        F.col(id_col), text.alias("text"), word_count(text).alias("n_words"), base.alias("base"), detections(text).alias("detections"),
    )
    position = lambda span: word_count(F.substring("text", F.lit(1), span["start"].cast("int")))
    label = F.create_map(*[F.lit(x) for pair in BASE_PHRASES.items() for x in pair])
    plain = lambda span: F.regexp_replace(F.lower(span["match"]), GAP, " ")
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(F.transform("base", lambda s: label[plain(s)]), none)
    found = F.coalesce(F.transform("detections", lambda s: s["label"]), none)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    has_base = F.size("base") > 0
    surest = F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda s: s["priority"])), F.lit(0)),
                        F.when(has_base, F.lit(60)).otherwise(0))
    return rows.select(
        id_col, "n_words", F.when(has_base, F.size("base")).otherwise(0).cast("bigint").alias("n_base"),
        F.when(has_base, position(F.get("base", F.lit(0)))).alias("first_word"),
        F.when(has_base, position(F.element_at("base", -1))).alias("last_word"),
        joined(base_labels).alias("base_labels"), joined(F.concat(base_labels, found)).alias("labels"),
        (surest / 100).cast("double").alias("score"), "detections",
    )
