"""Quality rules for texts, with the perplexity of an n-gram model as the last word.

The model is an interpolated modified Kneser-Ney model of word pairs. It has no fixed size: it knows
every word and every pair of the texts it learns from. No task holds it whole. The texts are packed into blocks of
word numbers, and each block sends its different pairs to the tasks that add them up, each for a range of pair
hashes, and gets the sums back; then the same is done for its words. A text that the model learns from is scored
as if the model had not seen it. A text whose perplexity lies far outside the usual band of its language,
above or below, is rejected.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_slices, record_batch, written, written_in_buckets

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = " \t\n\r\x0b\x0c"
MARKS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
START = b""  # stands before the first word of each text
BLOCK_WORDS = 1 << 21
PART_WORDS = 1 << 22
WORD_BITS = 48
SUMS = "block bigint, part int, sums binary, tally array<bigint>"
LISTS = "block bigint, part int, keys binary, numbers binary"


@dataclass
class NgramModel:
    """The texts that a model learns from; they are counted together with the texts to score."""

    docs: DataFrame
    text_col: str


def train(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """The model of all texts of ``docs``."""
    return NgramModel(docs, text_col)


def packed(numbers: np.ndarray) -> bytes:
    """Compressed integers, all lowest bytes first."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(-1)


def numbering() -> defaultdict:
    """Numbers words in the order in which they are first looked up."""
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    return number


def word_numbers(text: str, number: defaultdict) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def word_blocks(docs: DataFrame, id_col: str, text_col: str, language_col: str) -> DataFrame:
    """Blocks of whole texts: the documents' columns and statistics as arrays, hashes of the words, word numbers."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(language_col), F.lit("")).alias("language"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = pa.schema([("id", pa.list_(pa.int64())), ("language", pa.list_(pa.string())),
                        *((name, pa.list_(pa.int64())) for name in STATISTICS),
                        ("size", pa.int64()), ("words", pa.binary()), ("numbers", pa.binary())])

    def block(found: list[tuple], texts: list[np.ndarray], number: defaultdict) -> pa.RecordBatch:
        numbers = np.concatenate(texts)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number)) >> np.uint64(64 - WORD_BITS)
        order = np.lexsort((hashes, -np.bincount(numbers)))  # frequent words get small numbers, which compress well
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        steps = np.diff(hashes[order].astype(np.int64), prepend=0)
        columns = [[list(column)] for column in zip(*found)]
        return record_batch([*columns, [len(numbers)], [packed(steps)], [packed(rank[numbers])]], schema)

    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        found, texts, number, size = [], [], numbering(), 0
        for part in in_slices(batches):
            for own_id, language, text in zip(*(column.to_pylist() for column in part.columns)):
                numbers = word_numbers(text, number)
                found.append((own_id, language, *_statistics(text, numbers)))
                texts += [np.array([number[START]]), numbers]
                size += len(numbers) + 1
                if size >= BLOCK_WORDS:
                    yield block(found, texts, number)
                    found, texts, number, size = [], [], numbering(), 0
        if found:
            yield block(found, texts, number)

    ddl = ("id array<bigint>, language array<string>, " + ", ".join(f"{name} array<bigint>" for name in STATISTICS)
           + ", size bigint, words binary, numbers binary")
    return rows.mapInArrow(pack, ddl)


@dataclass
class Block:
    """Words and word pairs of a block; a pair is ``before * len(hashes) + word``."""

    hashes: np.ndarray
    numbers: np.ndarray
    start: int

    @classmethod
    def of(cls, words: bytes, numbers: bytes) -> Block:
        hashes = np.cumsum(unpacked(words))
        start = xxhash.xxh3_64_intdigest(START) >> 64 - WORD_BITS
        return cls(hashes, unpacked(numbers), int(np.flatnonzero(hashes == start)[0]))

    def pairs(self) -> np.ndarray:
        return (self.numbers[:-1] * len(self.hashes) + self.numbers[1:])[self.numbers[1:] != self.start]

    def pair_keys(self, pairs: np.ndarray, bits: int) -> np.ndarray:
        before, word = (self.hashes[side].astype(np.uint64) for side in np.divmod(pairs, len(self.hashes)))
        mixed = (before * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def word_keys(self, bits: int) -> np.ndarray:
        return self.hashes >> WORD_BITS - bits if bits < WORD_BITS else self.hashes


def key_lists(block: int, keys: np.ndarray, numbers: list[np.ndarray], parts: int, bits: int) -> pa.Table:
    """A block's keys in rising order with their numbers, cut at the borders of the parts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    edges = np.searchsorted(keys, [-(-(part << bits) // parts) for part in range(parts + 1)])
    used = np.flatnonzero(np.diff(edges))
    slices = [slice(edges[part], edges[part + 1]) for part in used]
    return pa.table({
        "block": pa.array([block] * len(used), pa.int64()), "part": pa.array(used, pa.int32()),
        "keys": pa.array([packed(np.diff(keys[own], prepend=0)) for own in slices], pa.binary()),
        "numbers": pa.array([packed(np.concatenate([n[order[own]] for n in numbers])) for own in slices], pa.binary())})


def add_up(lists: DataFrame) -> DataFrame:
    """For every list of keys the sums of their numbers over all lists, and a mark at one place of each key.

    One row per part has a tally of the last number's sums: how many are 1, 2, 3, 4 and over 0, and their total.
    """
    def add(_: tuple, own: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(data)) for data in own["keys"].to_pylist()]
        edges = np.cumsum([0, *map(len, keys)])
        numbers = np.hstack([unpacked(data).reshape(-1, len(k)) for data, k in zip(own["numbers"].to_pylist(), keys)])
        different, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.array([np.bincount(at, column, len(different)) for column in numbers], np.int64)
        mark = np.zeros(len(at), np.int64)
        mark[first] = 1
        tally = [*(int((sums[-1] == k).sum()) for k in (1, 2, 3, 4)), int((sums[-1] > 0).sum()), int(sums[-1].sum())]
        found = [packed(np.concatenate([*sums[:, at[a:b]], mark[a:b]])) for a, b in zip(edges, edges[1:])]
        return pa.table({"block": own["block"], "part": own["part"], "sums": pa.array(found, pa.binary()),
                         "tally": pa.array([tally] + [None] * (len(found) - 1), pa.list_(pa.int64()))})

    return lists.groupBy("part").applyInArrow(add, SUMS)


def sums_of(keys: np.ndarray, found: pa.Table, columns: int) -> np.ndarray:
    """The sums that ``add_up`` found for a block's keys, in the order of the keys; the marks come last."""
    found = found.sort_by("part")
    sums = np.empty((columns + 1, len(keys)), np.int64)
    if len(keys):
        sums[:, np.argsort(keys, kind="stable")] = np.hstack(
            [unpacked(data).reshape(columns + 1, -1) for data in found["sums"].to_pylist()])
    return sums


def tally_of(sums: DataFrame) -> list[int]:
    return [n or 0 for n in sums.agg(*(F.sum(F.get("tally", F.lit(i))) for i in range(6))).first()]


def discounts(tally: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and from 3 on."""
    ones, twos, threes, fours = tally[:4]
    base = ones / max(ones + 2 * twos, 1)
    return np.clip([0, 1 - 2 * base * twos / max(ones, 1), 2 - 3 * base * threes / max(twos, 1),
                    3 - 4 * base * fours / max(threes, 1)], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def surprises(block: Block, learnt: bool, pairs: np.ndarray, pair_sums: np.ndarray, word_sums: np.ndarray,
              pair_tally: list[int], word_tally: list[int]) -> np.ndarray:
    """Mean bits per word of each text of a block, the log2 of its perplexity; 0 for an empty text.

    ``pairs`` are the block's different pairs. If the model has learnt from the block, the counts of each text are taken out
    of the model while that text is scored.
    """
    size, cut, lower_cut = len(block.hashes), discounts(pair_tally), discounts(word_tally)
    of_text = np.cumsum(block.numbers == block.start) - 1
    texts, of_text = int(of_text[-1]) + 1, of_text[1:][block.numbers[1:] != block.start]
    if not len(pairs):
        return np.zeros(texts)
    entries, n = np.unique(of_text * len(pairs) + np.searchsorted(pairs, block.pairs()), return_counts=True)
    text, pair = np.divmod(entries, len(pairs))
    before, word = np.divmod(pairs[pair], size)
    own = n * learnt
    total = pair_sums[pair]
    left = total - own

    # Pairs with the same first word stand together.
    first = np.flatnonzero(np.diff(text * size + before, prepend=-1))
    length = np.diff(first, append=len(text))
    followers, *counted = word_sums[:4]
    change = cut[np.minimum(left, 3)] - cut[np.minimum(total, 3)]
    context = np.repeat(followers[before[first]] - np.add.reduceat(own, first), length)
    spare = np.repeat((cut[1:] @ np.array(counted))[before[first]] + np.add.reduceat(change, first), length)

    # A word's own chance follows from the number of different words before it.
    words, at = np.unique(text * size + word, return_inverse=True)
    gone = np.bincount(at, (left == 0) & (total > 0)).astype(np.int64)
    in_text, words = np.divmod(words, size)
    known = word_sums[4][words]
    change = lower_cut[np.minimum(known - gone, 3)] - lower_cut[np.minimum(known, 3)]
    ones, twos, _, _, different, every = word_tally
    lower_spare = lower_cut[1:] @ [ones, twos, different - ones - twos] + np.bincount(in_text, change, texts)
    every = (every - np.bincount(in_text, gone, texts))[in_text]
    known = known - gone
    alike = 1 / (different + 1)  # one more for all unknown words
    lower = np.where(every > 0, (known - lower_cut[np.minimum(known, 3)] + lower_spare[in_text] * alike) / np.maximum(every, 1), alike)[at]
    chance = np.where(context > 0, (left - cut[np.minimum(left, 3)] + spare * lower) / np.maximum(context, 1), lower)
    return -np.bincount(text, n * np.log2(chance), texts) / np.maximum(np.bincount(text, n, texts), 1)


def all_blocks(docs: DataFrame, model: NgramModel, id_col: str, text_col: str, language_col: str) -> DataFrame:
    """Blocks of the texts to score (``asked``) and of those that the model learns from (``learnt``); often the same."""
    same = text_col == model.text_col and docs.sameSemantics(model.docs)
    blocks = word_blocks(docs, id_col, text_col, language_col).withColumns({"learnt": F.lit(same), "asked": F.lit(True)})
    if not same:
        others = model.docs.select(F.lit(0).alias("id"), F.lit("").alias("language"), F.col(model.text_col).alias("text"))
        blocks = blocks.unionAll(word_blocks(others, "id", "text", "language").withColumns({"learnt": F.lit(True), "asked": F.lit(False)}))
    return blocks.withColumn("block", F.monotonically_increasing_id())


def scored_documents(blocks: DataFrame) -> DataFrame:
    """(id, language, the five statistics, surprise) of every document in the blocks that are ``asked``."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    parts = 1 + size // PART_WORDS
    bits = min(max(40, 10 + int(size).bit_length()), 62)  # a key meets another one in less than one case of 1,000
    texts = blocks.select("block", "learnt", "words", "numbers")

    def list_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for part in in_slices([batch], 1) for row in part.to_pylist()):
            own = Block.of(row["words"], row["numbers"])
            pairs, n = np.unique(own.pairs(), return_counts=True)
            yield from key_lists(row["block"], own.pair_keys(pairs, bits), [n * row["learnt"]], parts, bits).to_batches()

    pair_sums = written(add_up(texts.mapInArrow(list_pairs, LISTS)))
    pair_tally = tally_of(pair_sums)

    def list_words(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        own = Block.of(row["words"], row["numbers"])
        pairs = np.unique(own.pairs())
        total, mark = sums_of(own.pair_keys(pairs, bits), found, 1)
        new = (mark > 0) & (total > 0)
        total = total[new]
        before, word = np.divmod(pairs[new], len(own.hashes))
        count = lambda of, weights=None: np.bincount(of, weights, len(own.hashes)).astype(np.int64)
        numbers = [count(before, total), count(before[total == 1]), count(before[total == 2]), count(before[total > 2]), count(word)]
        return key_lists(row["block"], own.word_keys(bits), numbers, parts, min(bits, WORD_BITS))

    word_sums = written(add_up(texts.groupBy("block").cogroup(pair_sums.groupBy("block")).applyInArrow(list_words, LISTS)))
    word_tally = tally_of(word_sums)
    names = ["id", "language", *STATISTICS]

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        documents = {name: pc.list_flatten(block[name]) for name in names}
        if not block.num_rows:  # only learnt from
            return pa.table(documents | {"surprise": pa.array([], pa.float64())})
        row = block.select(["learnt", "words", "numbers"]).to_pylist()[0]
        own = Block.of(row["words"], row["numbers"])
        pairs = np.unique(own.pairs())
        of_pairs = sums_of(own.pair_keys(pairs, bits), found.filter(~pc.field("words")), 1)
        of_words = sums_of(own.word_keys(bits), found.filter(pc.field("words")), 5)
        bits_per_word = surprises(own, row["learnt"], pairs, of_pairs[0], of_words, pair_tally, word_tally)
        return pa.table(documents | {"surprise": bits_per_word})

    found = pair_sums.withColumn("words", F.lit(False)).unionAll(word_sums.withColumn("words", F.lit(True)))
    ddl = "id bigint, language string, " + ", ".join(f"{name} bigint" for name in STATISTICS) + ", surprise double"
    return blocks.where("asked").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, ddl)


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words are runs of characters other than ASCII white space.
    """
    return _statistics(text, word_numbers(text, numbering()))


def _statistics(text: str, numbers: np.ndarray) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(numbers), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, MARKS)),
        len(lines) - len(set(lines)), _repeated_words(numbers),
    )


def _repeated_words(numbers: np.ndarray, window: int = 3) -> int:
    """Words that lie in a window of words that the text has twice or more."""
    if len(numbers) <= window:
        return 0
    runs, size = numbers[:1 - window], int(numbers.max()) + 1
    for i in range(1, window):  # numbers each different run, one more word at a time
        runs = np.unique(runs * size + numbers[i:len(numbers) - window + 1 + i], return_inverse=True)[1]
    repeated = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(numbers), bool)
    for i in range(window):
        covered[i:len(repeated) + i] |= repeated
    return int(covered.sum())


def quality(
    docs: DataFrame,
    model: NgramModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    min_words: int = 50,
    max_repeated: float = 0.5,
    fence: float = 6.0,
    least_width: float = 0.25,
) -> DataFrame:
    """Statistics and verdict per document.

    Returns ``id_col``, the five numbers of ``word_statistics``, ``surprise`` (log2 perplexity per
    word), ``base_failed`` (under ``min_words`` words, or more than ``max_repeated`` of them repeated)
    and ``kept``. The band of a language reaches beyond the quartiles of its documents that do not fail, on each
    side by ``fence`` times the distance from the median to that quartile, and by ``least_width`` bits at least:
    copied texts spread the lower half only, and must not widen the upper one. Documents without a
    language share a band. One row comes back per input row; a null text is an empty one.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    with written_in_buckets(all_blocks(docs, model, id_col, text_col, language_col), "block") as blocks:
        scored = written(scored_documents(blocks).withColumn("base_failed", failed))
    low, middle, high = (F.percentile_approx("surprise", q, 1000) for q in (0.25, 0.5, 0.75))
    reach = lambda spread: F.greatest(F.lit(least_width), fence * spread)
    bands = (
        scored.where("NOT base_failed").groupBy("language").agg(low.alias("low"), middle.alias("middle"), high.alias("high"))
        .select("language", (F.col("low") - reach(F.col("middle") - F.col("low"))).alias("low"),
                (F.col("high") + reach(F.col("high") - F.col("middle"))).alias("high"))
    )
    inside = F.col("surprise").between(F.col("low"), F.col("high"))
    return scored.join(written(bands), "language", "left").select(
        F.col("id").alias(id_col), *STATISTICS, "surprise", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
