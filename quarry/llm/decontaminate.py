"""Documents that contain benchmark items, also with a few edits.

An item of n characters may differ from a document's passage in up to
``error_rate * n`` characters. If it is cut into one piece more than that, an
edited copy still holds one piece unchanged. All pieces are looked for at once with an
Aho-Corasick automaton; around each hit, Myers' bit-parallel algorithm gives the
edit distance of the whole item to the best matching stretch.

Texts are compared as lower-case words with single blanks between them, so
punctuation and line breaks do not hide a passage. The items are compared in blocks
of bounded size, each with all documents; documents are never shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_slices, record_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile(r"[^\W_]+")
BLOCK_CHARS = 2_000_000

Item = tuple[int | None, str]


def normal_form(text: str | None) -> str:
    return " ".join(WORDS.findall((text or "").lower()))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any stretch of ``text``, and where the first such stretch ends."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        vertical = equal | down
        up, down = falls | (full & ~(vertical | rises)), rises & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """Finds the items of one block in texts, each known by its position in the block; built once per task."""

    def __init__(self, items: list[Item], error_rate: float):
        self.items = [text for _, text in items]
        self.budget = [int(len(text) * error_rate) for text in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in enumerate(self.items):
            count = self.budget[key] + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((key, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per contained item's position: (distance, start, end) of its best place in a text in normal form."""
        found: dict[int, tuple[int, int, int]] = {}
        checked: dict[int, int] = {}
        for last, (length, places) in self.automaton.iter(text) if self.items else ():
            for key, offset in places:
                item, budget = self.items[key], self.budget[key]
                start = last + 1 - length - offset
                if found.get(key, (1,))[0] == 0:
                    continue
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found[key] = (0, start, start + len(item))
                elif start > checked.get(key, -len(item) - 1):
                    # One look covers all places that start up to an item's length before or after this one.
                    low, high = max(0, start - len(item) - budget), start + 2 * len(item) + budget
                    checked[key] = start + len(item)
                    distance, end = best_match(item, text[low:high])
                    if distance <= budget and distance < found.get(key, (budget + 1,))[0]:
                        stop = low + end
                        back, length_back = best_match(item[::-1], text[low:stop][::-1])
                        found[key] = (distance, stop - length_back, stop)
        return found


def item_blocks(
    items: DataFrame, id_col: str | None, text_col: str, min_chars: int, block_chars: int = BLOCK_CHARS
) -> Iterator[list[Item]]:
    """Items in normal form, in blocks of about ``block_chars`` characters; their ids are null without ``id_col``."""
    block, size = [], 0
    key_col = F.col(id_col) if id_col else F.lit(None)
    for key, text in items.select(key_col.cast("bigint"), text_col).toLocalIterator():
        text = normal_form(text)
        if len(text) >= min_chars:
            block.append((key, text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.05,
    min_chars: int = 20,
) -> DataFrame:
    """Every pair of a document and an item it contains, at the item's best place.

    Returns ``id_col``, ``item_id``, ``distance`` (edits), ``first_word`` and
    ``last_word`` (word positions from 0). Repeated rows are reported each. Null or empty
    texts contain nothing; items shorter than ``min_chars`` in normal form are too common
    to tell a leak and are not looked for. Item ids may repeat or be null: every item is
    looked for by itself, and its id is only reported.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    names = ["id", "item_id", "distance", "first_word", "last_word"]
    schema = pa.schema([(name, pa.int64()) for name in names])
    ddl = ", ".join(f"{name} bigint" for name in names)

    def search(block: list[Item]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Batches) -> Iterator[pa.RecordBatch]:
            own = shared.value
            finder = ItemFinder(own, error_rate)
            for part in in_slices(batches):
                hits = [
                    (key, own[item][0], distance, text.count(" ", 0, start + 1), text.count(" ", 0, end))
                    for key, text in zip(part.column(0).to_pylist(), map(normal_form, part.column(1).to_pylist()))
                    for item, (distance, start, end) in finder.find(text).items()
                ]
                if hits:
                    yield record_batch(zip(*hits), schema)

        return rows.mapInArrow(find, ddl)

    found = [search(block) for block in item_blocks(items, item_id_col, item_text_col, min_chars)]
    empty = docs.sparkSession.createDataFrame([], ddl)
    return reduce(DataFrame.unionAll, found, empty).withColumnRenamed("id", id_col)


def without_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_col: str = "text",
    item_text_col: str = "text",
    error_rate: float = 0.05,
    min_chars: int = 20,
) -> DataFrame:
    """The documents that contain none of the items, all columns kept."""
    for block in item_blocks(items, None, item_text_col, min_chars):
        docs = docs.where(~_contains_any(docs, block, error_rate)(F.col(text_col)))
    return docs


def _contains_any(docs: DataFrame, block: list[Item], error_rate: float):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("boolean")
    def contains(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(shared.value, error_rate)
        for texts in batches:
            yield pd.Series([bool(finder.find(normal_form(text))) for text in texts], dtype=bool)

    return contains
