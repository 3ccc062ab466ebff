"""Phrases whose words stand together more often than chance, per language.

Each task counts phrases in a shallow trie of word ids whose leaves are hash containers. A
container that grows too full bursts into two, at a word where it can. When the trie holds too much,
whole subtrees leave it as sorted runs, each cut into the parts of the phrase space. All runs
of a part are merged in one task, which keeps only phrases that occur often enough, so
what is scored afterwards is small beside the texts.

A part is chosen by a hash of the whole phrase, not by its first word, because a very
common first word would fill one task.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_sized_slices, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 3
ID_BITS = 21  # three word ids fill one 63-bit key
FULL_CONTAINER = 65_536
MOST_PHRASES = 1_000_000  # per task, before subtrees are spilled
TOKENS_AT_ONCE = 500_000
PART_CHARS = 4_000_000
# Marks that end a piece become full stops of their own; A-Z become lower case.
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(ENDS + bytes(range(65, 91)), b"." * len(ENDS) + bytes(range(97, 123)))


class PhraseTrie:
    """Counts of phrases, each a key of up to three word ids, first word in the highest bits.

    A node covers the keys from its own first key to the next node's and has one hash container.
    """

    def __init__(self):
        self.first = [0]
        self.containers = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        edges = [0, *np.searchsorted(keys, self.first[1:]).tolist(), len(keys)]
        for node in reversed(range(len(self.containers))):
            if edges[node] < edges[node + 1]:
                self.containers[node].update(keys[edges[node]:edges[node + 1]].tolist())
                self._burst(node)

    def _burst(self, node: int) -> None:
        container = self.containers[node]
        if len(container) <= FULL_CONTAINER:
            return
        keys = sorted(container)
        middle = keys[len(keys) // 2]
        # Part at a first word, else at a second word, else anywhere.
        borders = [middle >> bits << bits for bits in (2 * ID_BITS, ID_BITS, 0)]
        border = next(border for border in borders if border > keys[0])
        self.first.insert(node + 1, border)
        self.containers.insert(node + 1, Counter({key: container.pop(key) for key in keys if key >= border}))
        self._burst(node + 1)
        self._burst(node)

    def spill(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out whole subtrees, fullest first, until ``most`` phrases are left; keys in order and their counts."""
        left = len(self)
        for node in sorted(range(len(self.containers)), key=lambda n: -len(self.containers[n])):
            container = self.containers[node]
            if left <= most or not container:
                return
            keys = np.fromiter(container.keys(), np.int64, len(container))
            counts = np.fromiter(container.values(), np.int64, len(container))
            order = np.argsort(keys)
            left -= len(container)
            self.containers[node] = Counter()
            yield keys[order], counts[order]


def phrase_keys(ids: np.ndarray, starts: int) -> np.ndarray:
    """Keys of all phrases that begin at the first ``starts`` ids; id 0 ends a piece."""
    ids = np.concatenate([ids, np.zeros(LONGEST - 1, np.int64)])
    key, whole, keys = np.zeros(starts, np.int64), np.ones(starts, bool), []
    for place in range(LONGEST):
        word = ids[place:place + starts]
        whole = whole & (word > 0)
        key = key | word << (LONGEST - 1 - place) * ID_BITS
        keys.append(key[whole])
    return np.concatenate(keys)


class TaskCounts:
    """The tries of one task, one per language, over one vocabulary."""

    def __init__(self, parts: int):
        self.parts = parts
        self._forget()

    def _forget(self) -> None:
        self.ids: defaultdict = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[b"."]  # id 0
        self.tries: defaultdict = defaultdict(PhraseTrie)

    def count(self, language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        tokens = b"\n".join(texts).translate(FOLD).replace(b".", b" . ").split()
        for start in range(0, len(tokens), TOKENS_AT_ONCE):
            part = tokens[start:start + TOKENS_AT_ONCE + LONGEST - 1]
            if len(self.ids) + len(part) >= 1 << ID_BITS:
                yield from self.spill(0)
                self._forget()
            ids = np.fromiter(map(self.ids.__getitem__, part), np.int64, len(part))
            self.tries[language].add(phrase_keys(ids, min(TOKENS_AT_ONCE, len(part))))
            if sum(map(len, self.tries.values())) > MOST_PHRASES:
                yield from self.spill(MOST_PHRASES // 2)

    def spill(self, most: int) -> Iterator[pa.RecordBatch]:
        words = list(self.ids)
        words[0] = b""
        hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        spoken = np.array(words, object)
        for language, trie in self.tries.items():
            runs = list(trie.spill(most // len(self.tries)))
            if not runs:
                continue
            keys, counts = (np.concatenate(column) for column in zip(*runs))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            ids = [keys >> place * ID_BITS & (1 << ID_BITS) - 1 for place in reversed(range(LONGEST))]
            mixed = np.zeros(len(keys), np.uint64)
            for own in ids:
                mixed = (mixed ^ hashes[own]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            part = (mixed % np.uint64(self.parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(self.parts + 1))
            for number in np.flatnonzero(np.diff(edges)):
                own = order[edges[number]:edges[number + 1]]
                phrases = [b" ".join(filter(None, phrase)) for phrase in zip(*(spoken[place[own]] for place in ids))]
                yield pa.RecordBatch.from_pydict({
                    "lang": [language], "part": pa.array([number], pa.int32()),
                    "phrases": pa.array([b"\n".join(phrases)], pa.binary()),
                    "counts": pa.array([counts[own].astype("<i8").tobytes()], pa.binary())})


def phrase_counts(docs: DataFrame, *, text_col: str, lang_col: str, least: int) -> DataFrame:
    """(lang, phrase, f): how often each phrase of up to three words occurs, if ``least`` times or more.

    One more row per language and part has a null phrase and the number of words counted in that part.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = 1 + int(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = TaskCounts(parts)
        for piece in in_sized_slices(batches, 1):
            texts = defaultdict(list)
            for language, text in zip(piece.column(0).to_pylist(), piece.column(1).cast(pa.binary()).to_pylist()):
                texts[language].append(text)
            for language, own in texts.items():
                yield from counts.count(language, own)
        yield from counts.spill(0)

    def merge(key: tuple, runs: pa.Table) -> pa.Table:
        language = key[0].as_py()
        phrases = pc.list_flatten(pc.split_pattern(runs["phrases"], "\n")).combine_chunks()
        counts = np.concatenate([np.frombuffer(run, "<i8") for run in runs["counts"].to_pylist()])
        total = pa.table({"phrase": phrases, "f": counts}).group_by("phrase").aggregate([("f", "sum")])
        often = total.filter(pc.greater_equal(total["f_sum"], least))
        single = pc.invert(pc.match_substring(phrases, " "))
        words = int(counts[single.to_numpy(zero_copy_only=False)].sum())
        phrase = pa.concat_arrays([*often["phrase"].cast(pa.string()).chunks, pa.array([None], pa.string())])
        f = pa.concat_arrays([*often["f_sum"].chunks, pa.array([words], pa.int64())])
        return pa.table({"lang": pa.array([language] * len(phrase), pa.string()), "phrase": phrase, "f": f})

    runs = rows.mapInArrow(count, "lang string, part int, phrases binary, counts binary")
    return runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, f bigint")


def _words(phrase: Column | str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(phrase, start, length), " ")


def collocations(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 10,
    absorbed_at: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two or three words per language, by how surely their words belong together.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and into words at blanks and tabs.
    A phrase that occurs a times and is cut into parts that occur l and r times scores
    floor(1,000,000 a a / (l r)); its weakest cut counts, the first of equal ones. Phrases under ``least``
    occurrences are left out, and so are those inside a longer phrase that makes up ``absorbed_at`` percent
    of their occurrences. Equal scores are ranked by a, then by the phrase in byte order.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. A null language
    is ``und``, a null text is empty; repeated rows count each; an empty table gives no rows.
    """
    counted = written(phrase_counts(docs, text_col=text_col, lang_col=lang_col, least=least))
    known = counted.where(F.col("phrase").isNotNull())
    totals = counted.where(F.col("phrase").isNull()).groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = known.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words("words", F.lit(1), F.col("k")).alias("first"),
        _words("words", F.col("k") + 1, F.size("words")).alias("rest"))
    of = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact = lambda name: f"CAST({name} AS DECIMAL(15,0))"
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7,0)) * ({exact('a')} * {exact('a')})) div ({exact('l')} * {exact('r')})")
    weakest = (
        cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: _words("words", start, length)))))
    longer = phrases.where(size > 2).select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_at * F.col("a")))
    # A language's best phrases are among the best of its parts, so no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = lambda rows, *by: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*best))).where(F.col("rank") <= top)
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share"))
    ranked = first(first(ranked, "lang", "share"), "lang")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
