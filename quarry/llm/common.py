"""Pieces that several corpus operators share."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Workers get this module's functions with the task, so they need no package install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, read back.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and joins see a plain scan whose skewed partitions adaptive
    execution can split. The folder is new for each call and is removed when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


@contextmanager
def written_in_buckets(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like ``written``, with the rows in buckets by ``key``, so that grouping and joining by it move none of them.

    Spark keeps buckets for named tables only; the name is dropped at the end of the ``with`` block.
    """
    spark = df.sparkSession
    name = f"corpus_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", path).option("compression", "zstd").bucketBy(buckets, key).saveAsTable(name, format="parquet")
    _delete_on_exit(spark, path)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def in_slices(batches: Batches, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short slices of Arrow batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)], schema=schema
    )


def crc32_of_id(id_col: str) -> Column:
    """CRC-32 of an id's decimal text: a stable number for splitting rows into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)


def running_total(values: Column, block: int = 64) -> Column:
    """Sum of all earlier elements for each element of a bigint array.

    Works in two levels of blocks, so that an array of thousands of elements does
    not take the square of its length.
    """
    last = F.floor((F.size(values) - 1) / block).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda b: F.slice(values, b * block + 1, F.lit(block)))

    def inside(part: Column, before: Column) -> Column:
        return F.transform(part, lambda _, i: before + _total(F.slice(part, F.lit(1), i)))

    return let(parts, lambda own: let(
        F.transform(own, _total),
        lambda sums: F.flatten(F.transform(own, lambda part, b: let(
            _total(F.slice(sums, F.lit(1), b)), lambda before: inside(part, before)))),
    ))


SPANS = "array<struct<start:bigint,end:bigint,match:string>>"


def match_spans(text: Column, pattern: Column | str) -> Column:
    """Places of a pattern in a text: array<struct<start, end, match>>, code points, end exclusive.

    The pattern must not match an empty string. Starts come from the lengths of
    the stretches between the matches, so everything stays in SQL functions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    length = lambda x: F.length(x).cast("bigint")

    def places(parts: Column) -> Column:
        gaps, hits = parts["gaps"], parts["hits"]
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: length(gap) + length(hit))
        return let(running_total(sizes), lambda before: F.transform(hits, lambda hit, i: let(
            F.get(before, i) + length(F.get(gaps, i)),
            lambda start: F.struct(start.alias("start"), (start + length(hit)).alias("end"), hit.alias("match")))))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"))
    return F.when(F.regexp_like(text, pattern), let(parts, places)).otherwise(F.array().cast(SPANS))


def joined_spans(spans: Column) -> Column:
    """Array of struct<kind, start, end> as ``kind:start:end`` items joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def in_sized_slices(batches: Batches, column: int, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches whose texts take about ``size`` bytes together; a longer text stands alone or last."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
        for start, stop in pairwise([0, *edges.tolist(), batch.num_rows]):
            if start < stop:
                yield batch.slice(start, stop - start)
