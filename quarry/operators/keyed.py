"""Keyed row selection and per-key joins that stay safe under heavy key skew.

Picking "one row per key" is written as a grouped ``min`` over a struct whose
leading fields encode the requested ordering. Unlike ``row_number()`` over a
window, the aggregate runs partially on the map side: each input partition
reduces a hot key to one candidate before the shuffle, so a key holding a third
of all rows never lands whole in one task. Attaching a per-key result back onto
the rows (``attach_per_key``) uses a salted join for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One ordering term: a column name, or (name, "asc"|"desc").
Order = str | tuple[str, str]


def _descending(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.NumericType):
        return -c
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending order is not supported for {dtype}")


def ordering_struct(df: DataFrame, order: Sequence[Order], nulls_last: bool = True) -> list[Column]:
    """Struct fields that sort like ``ORDER BY order`` with the chosen NULL placement."""
    fields: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, term in enumerate(order):
        name, direction = (term, "asc") if isinstance(term, str) else term
        c = F.col(name)
        flag = c.isNull() if nulls_last else c.isNotNull()
        value = c if direction == "asc" else _descending(c, types[name])
        fields += [flag.alias(f"_n{i}"), value.alias(f"_v{i}")]
    return fields


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    nulls_last: bool = True,
) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ties broken by the remaining columns).

    Equivalent to ``row_number() OVER (PARTITION BY keys ORDER BY order) = 1`` but
    computed as a partial + final aggregate.
    """
    payload = [c for c in df.columns if c not in keys]
    rank_fields = ordering_struct(df, order, nulls_last)
    row = F.struct(*[F.col(c) for c in payload]).alias("_row")
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rank_fields, row)).alias("_m"))
    return picked.select(*keys, *[F.col(f"_m._row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def rows_at_group_min(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the minimum of their ``key`` group, ties included.

    NULL keys and NULL values are left out. The group minimum is a partial
    aggregate; joining it back on (key, value) spreads a hot key over many
    partitions because the join key includes the value.
    """
    base = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    mins = base.groupBy(key).agg(F.min(value).alias(value))
    return base.join(mins, on=[key, value], how="left_semi").select(*df.columns)


# Rows without a key match nothing, so any number of tasks may share them.
PARTS_WITHOUT_KEY = 1000


def hot_keys(counts: DataFrame, keys: Sequence[str], hot_share: float) -> DataFrame:
    """Keys holding more than ``hot_share`` of all rows, with the ``_parts`` to split them into, marked for broadcast.

    ``counts`` has a row count ``_n`` per key. A key gets a part per ``hot_share`` of all rows, so a part
    never holds more than that share. Fewer than 1 / hot_share keys can qualify, whatever the number of
    rows, which bounds the broadcast, and all their parts together are fewer than twice that.
    """
    total = F.broadcast(counts.agg((F.sum("_n") * F.lit(hot_share)).alias("_share")))  # one row
    hot = counts.join(total, F.col("_n") > F.col("_share"))
    return F.broadcast(hot.select(*keys, F.ceil(F.col("_n") / F.col("_share")).cast("int").alias("_parts")))


def salted_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], hot: DataFrame, how: str, salt_by: Column | None,
) -> DataFrame:
    """Join on (keys, salt), where rows of ``hot`` keys get a salt below the key's number of parts."""
    salt = F.xxhash64(F.spark_partition_id() if salt_by is None else salt_by)
    no_key = F.lit(False)
    for key in keys:
        no_key = no_key | F.col(key).isNull()
    parts = F.coalesce("_parts", F.when(no_key, PARTS_WITHOUT_KEY).otherwise(1))
    salted = rows.join(hot, list(keys), "left").withColumn("_salt", F.pmod(salt, parts).cast("int")).drop("_parts")
    copies = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    spread = per_key.join(hot, list(keys), "left").withColumn("_salt", F.explode(copies)).drop("_parts")
    return salted.join(spread, [*keys, "_salt"], how).drop("_salt")


def attach_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Column | None = None,
    counts: DataFrame | None = None,
    hot_share: float = 0.001,
) -> DataFrame:
    """Join ``per_key`` (at most one row per key) onto ``rows``, spreading hot keys over tasks.

    A plain join on ``keys`` sends every row of a key to one task. When ``per_key`` is an aggregate of the
    same key, its output is already partitioned by the key, so adaptive execution cannot split a skewed
    partition either. Here only keys above ``hot_share`` of all rows are split, the larger the more, and
    repeated in ``per_key``. Rows are dealt to the parts by ``salt_by`` (default: the input
    partition id, which also spreads exact copies of one row).

    ``counts`` has the rows per key as ``_n``, for callers that know them already.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if counts is None else counts
    return salted_join(rows, per_key, keys, hot_keys(counts, keys, hot_share), how, salt_by)
