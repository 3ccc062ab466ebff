"""Made-up documents for the corpus operator tests. No word, credential or address in them is real."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti to it st".split(),
    "de": "en er ch ei ie ge un sch lich keit ung ber ver auf zu ß ü ä ö tz".split(),
}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    lines = [" ".join(made[i:i + 12]) for i in range(0, words, 12)]
    return "\n".join(lines)


def odd_rows(rng: random.Random) -> list[tuple]:
    """Null and empty values, a repeated row, a repeated id, a very long text and unusual characters."""
    text = prose(rng, 80)
    return [
        (1, None, "en", "a", None), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 4), (4, text, "en", "a", len(text)),
        (4, text, "en", "a", len(text)), (4, "another text under the same id", "en", "b", 30), (None, text, "en", "a", 1),
        (None, None, None, None, None), (5, prose(rng, 30_000), "de", "b", 1), (6, "x" * 50_000, "en", "c", 50_000),
        (7, "\x1c tab\x1d İß 𝒳 é   <|endoftext|> 's", "fr", "c", 9), (8, text, "en", "b", len(text)),
    ]
