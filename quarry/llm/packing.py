"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has several capacities: tokens, documents and attention cost (the sum of
squared piece lengths). Each piece, longest first, goes to the open sequence that
it fills best under every capacity, and opens a new one only if it fits nowhere.

Documents longer than a sequence are cut into whole-sequence pieces and a rest.
Only ids and lengths of pieces are packed, never token ids. Pieces are dealt into
groups of bounded size and each group is packed on its own: with thousands of pieces in a
group, the last, half-empty sequences of the groups do not weigh.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from math import ceil
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import Batches, in_slices, record_batch, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KNOWN_WORDS = 1_000_000
# Byte-level models write a byte that is no visible character as a letter from U+0100 on, in order.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b < 33 or 126 < b < 161 or b == 173)}
CLOSING_MARKS = ".,;:!?*#$%&-)]}"
# str.split() takes these for white space, tokenizers do not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


class WordIds(dict):
    """Token ids of words as little-endian bytes, each word tokenized once.

    For tokenizers that fold case and never join characters across white space or letters
    with marks, and whose model reads bytes as letters: a word is put together from its lower-case form and its closing marks, which
    many words share. Forgets all words when there are too many, which costs time and
    changes no result.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        core, lower = word.rstrip(CLOSING_MARKS), word.lower()
        if core != word and core[-1:].isalpha():
            found = self[core] + self[word[len(core):]]
        elif lower != word and "<" not in word and lower == "".join(map(str.lower, word)):
            found = self[lower]  # not for special tokens, and not where a letter's case depends on its place
        else:
            ids = array("I", self._encode(word))
            if sys.byteorder == "big":
                ids.byteswap()
            found = ids.tobytes()
        self[word] = found
        return found

    def _encode(self, word: str) -> list[int]:
        """Plain lower-case words go to the tokenizer's model at once; nothing before it would change them."""
        if word.isalpha() and max(word) < "\u0250" and is_normalized("NFC", word):
            return [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        if SEPARATORS.search(text):
            return self[text]
        return b"".join(map(self.__getitem__, text.split()))


def pieces(
    docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 2048, end_id: int = 0,
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: (id, piece, start, length, ids_crc32)."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])
    # A broadcast value stays with its worker process, so words that one task met serve the next ones.
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})
    end = end_id.to_bytes(4, "little")

    def cut(batches: Batches) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        words = kept["words"] = kept.get("words") or WordIds(kept["tokenizer"])
        for part in in_slices(batches):
            out = []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = words.ids(text) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    out.append((key, n, at // 4, len(own) // 4, zlib.crc32(own)))
            yield record_batch(zip(*out), schema)

    return rows.mapInArrow(cut, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, by vector best fit in order of falling length.

    Capacities are tokens, documents and attention cost. A piece goes to the bin
    with the smallest norm of what would be left of its capacities, each as a share
    of the whole. Bins that cannot take the shortest piece any more are closed.
    """
    limit = np.array(capacities, float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    least = needs.min(axis=0) if len(needs) else limit
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    residual, number = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64)
    open_bins = made = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = residual[:open_bins] - needs[i]
        share = left / limit
        norm = np.where((left >= 0).all(axis=1), np.einsum("ij,ij->i", share, share), np.inf)
        chosen = int(norm.argmin()) if open_bins else 0
        if not open_bins or norm[chosen] == np.inf:
            chosen, open_bins = open_bins, open_bins + 1
            residual[chosen], number[chosen] = limit, made
            made += 1
        bins[i], offsets[i] = number[chosen], limit[0] - residual[chosen, 0]
        residual[chosen] -= needs[i]
        if (residual[chosen] < least).any():
            open_bins -= 1
            residual[chosen], number[chosen] = residual[open_bins], number[open_bins]
    return bins, offsets


def packed(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    end_id: int = 0,
    group_pieces: int = 8_192,
) -> DataFrame:
    """One row per piece with its place: the columns of ``pieces``, ``sequence_id`` and ``offset``.

    ``tokenizer_json`` is a serialised tokenizer of the kind that ``WordIds`` describes.
    Every document ends with ``end_id``; a null or empty text is that id alone. Repeated
    rows are packed each. ``max_documents`` and ``max_attention`` limit a sequence further;
    left out, they are as high as a sequence's tokens allow. ``group_pieces`` is how
    many pieces are packed together in one task.
    """
    table = written(pieces(docs, tokenizer_json, id_col=id_col, text_col=text_col, capacity=capacity, end_id=end_id))
    full = table.where(F.col("length") == capacity)
    rest = table.where(F.col("length") < capacity)
    groups = max(1, ceil(rest.count() / group_pieces))
    limits = (capacity, max_documents or capacity, max_attention or capacity**2)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "start", "ids_crc32"], ascending=False, kind="stable")
        bins, offsets = best_fit(group["length"].to_numpy(), limits)
        return group.assign(sequence_id=bins * groups + group["part"], offset=offsets).drop(columns="part")

    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups))
    shared = rest.withColumn("part", part).groupBy("part").applyInPandas(pack, schema)
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return shared.unionAll(alone).withColumnRenamed("id", id_col)
