"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A document's 64-bit fingerprint holds, per bit, the majority vote of its
shingles' XXH64 hashes. Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and linked documents form a component.

How the comparison stays small and exact:

* Equal fingerprints are one row from the start, so copies cost nothing.
* The 64 bits are cut into blocks. Two fingerprints within the distance agree on
  all blocks but ``max_distance``, so they meet in a bucket that is keyed by the
  blocks they share.
* A bucket over ``bucket_rows`` rows is dealt into chunks, and each pair of
  chunks becomes a bucket of its own: no task gets a whole large group.
* Inside a bucket, bit planes are stored vertically. One shift of the planes lines
  every fingerprint up with its next, second next, ... neighbour; carry-save
  counters add up the differing bits of all lanes at once, and a block of lanes is
  abandoned when every lane has passed the distance.
* A bucket returns a spanning star per linked group and never all its pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_slices, record_batch, written
from quarry.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
BITS = 64
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 if it has no words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(columns[:, j], minlength=256) @ BITS_OF_BYTE for j in range(8)])
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row (id, fp) per document; ``fp`` is the fingerprint as a signed bigint."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("id", pa.int64()), ("fp", pa.int64())])

    def compute(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            fps = np.array([fingerprint(t, shingle_words) for t in part.column(1).to_pylist()], np.uint64)
            yield record_batch([part.column(0), fps.view(np.int64)], schema)

    return rows.mapInArrow(compute, "id bigint, fp bigint")


def _block_masks(max_distance: int) -> list[int]:
    """Signed masks of the block sets of which two fingerprints within the distance share one."""
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    of = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(of, blocks - max_distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_lanes(fps: np.ndarray, buckets: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same bucket whose fingerprints differ in few bits.

    ``buckets`` numbers the bucket of each position, equal numbers side by side.
    Each bit plane is one long integer with a lane per fingerprint. Yields the
    pairs of one shift at a time.
    """
    plane = lambda bits: int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    planes = [plane((fps >> np.uint64(b)) & np.uint64(1) != 0) for b in range(BITS)]
    follows = plane(np.append(buckets[1:] == buckets[:-1], False)) if len(fps) else 0
    counters = max_distance.bit_length() + 1
    live, shift = follows, 1
    while live:
        counts = [0] * counters
        over = 0
        for b, bits in enumerate(planes):
            carry = bits ^ (bits >> shift)
            for i in range(counters):
                counts[i], carry = counts[i] ^ carry, counts[i] & carry
            over |= counts[-1] | carry
            if b % 8 == 7 and live & ~over == 0:
                break
        near = live & ~over
        if near:
            lanes = np.frombuffer(near.to_bytes(len(fps) // 8 + 1, "little"), np.uint8)
            left = np.flatnonzero(np.unpackbits(lanes, bitorder="little"))
            distance = sum(((np.uint64(1) << np.uint64(i)) * _lane_bits(c, left, len(fps)) for i, c in enumerate(counts)))
            left = left[distance <= max_distance]
            yield left, left + shift
        live &= follows >> shift
        shift += 1


def _lane_bits(plane: int, lanes: np.ndarray, n: int) -> np.ndarray:
    packed = np.frombuffer((plane & ((1 << n) - 1)).to_bytes(n // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, bitorder="little")[lanes].astype(np.uint64)


def spanning_stars(fps: np.ndarray, buckets: np.ndarray, max_distance: int) -> np.ndarray:
    """For each position, the first position of its linked group within the bucket."""
    first = np.arange(len(fps))
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in near_lanes(fps, buckets, max_distance):
        new = first[a] != first[b]
        if new.any():
            kept.append((a[new], b[new]))
            _merge(first, a[new], b[new])
    if kept:
        a, b = (np.concatenate(x) for x in zip(*kept))
        while (first[a] != first[b]).any():
            _merge(first, a, b)
    return first


def _merge(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    low = np.minimum(first[a], first[b])
    for side in (first[a], first[b], a, b):
        np.minimum.at(first, side, low)
    while (first[first] != first).any():
        first[:] = first[first]


def _links(batches: Batches, max_distance: int, lanes: int = 8192) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        fps, ids = batch.column(0), batch.column(1)
        offsets = fps.offsets.to_numpy()
        start = 0
        while start < len(fps):  # whole buckets, about so many lanes at a time
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + lanes, "right")) - 1)
            at = slice(offsets[start], offsets[end])
            own = fps.values.to_numpy(zero_copy_only=False)[at].view(np.uint64)
            id_of = ids.values.to_numpy(zero_copy_only=False)[ids.offsets[start].as_py():ids.offsets[end].as_py()]
            buckets = np.repeat(np.arange(start, end), np.diff(offsets[start:end + 1]))
            first = spanning_stars(own, buckets, max_distance)
            member = np.flatnonzero(first != np.arange(len(first)))
            if len(member):
                yield record_batch([id_of[member], id_of[first[member]]], schema)
            start = end


def linked_fingerprints(distinct: DataFrame, max_distance: int = 2, bucket_rows: int = 512) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints, enough to connect each component.

    ``distinct`` has one row (fp, id) per fingerprint.
    """
    keys = F.array(*[
        F.struct(F.lit(t).alias("blocks"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits"))
        for t, mask in enumerate(_block_masks(max_distance))
    ])
    rows = distinct.select("fp", "id", F.explode(keys).alias("key")).select("fp", "id", "key.*")
    large = written(
        rows.groupBy("blocks", "bits").count().where(F.col("count") > bucket_rows)
        .select("blocks", "bits", F.ceil(F.col("count") / bucket_rows).cast("int").alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("fp"), F.coalesce("chunks", F.lit(1))).cast("int")
    dealt = (
        rows.join(large, ["blocks", "bits"], "left")
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
        .groupBy("blocks", "bits", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
        .agg(F.collect_list(F.struct("fp", "id")).alias("rows"))
        .where(F.size("rows") > 1)
        .select("rows.fp", "rows.id")
    )
    return dealt.mapInArrow(lambda batches: _links(batches, max_distance), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Each document's fingerprint and the component of near-duplicates it belongs to.

    Returns ``id_col``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id that can be reached over links, its own
    included. One row comes back per input row, repeated rows too; other columns
    are left out. Null and empty texts have fingerprint zero and are linked like any
    other. A row without an id gets the component of its fingerprint's other
    documents, or null if there is none, and links nobody. An empty table gives an
    empty result.
    """
    own = written(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = written(own.groupBy("fp").agg(F.min("id").alias("id")).where("id IS NOT NULL"))
    links = linked_fingerprints(distinct, max_distance)
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    component_of = written(
        distinct.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    )
    return own.join(component_of, "fp", "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **parameters) -> DataFrame:
    """The documents that are the smallest id of their near-duplicate component, all columns kept.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, **parameters)
    dropped = groups.where(F.col("component_id") < F.col(id_col)).select(F.col(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
