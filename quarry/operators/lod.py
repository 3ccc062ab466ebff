"""Level-of-detail aggregates and table calculations as DataFrame operators.

* ``fixed``: aggregates at a stated grain attached to every row (NULL dimension
  values form their own groups). The grain's aggregate is computed once and
  joined back with NULL-safe keys and a salt, so one very large group is spread
  over several tasks.
* ``exclude``: the same at a view's grain minus some dimensions, from base rows.
* ``table_calcs``: percent of total, running total and change from the prior
  row of an ordered series, within optional partitions. Intended for report-sized
  series (one row per day, per area, ...): each partition is one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import ratio
from quarry.operators.keyed import hot_keys, salted_join


def _placeholder(dtype: T.DataType) -> Column:
    """A non-NULL value of ``dtype`` standing in for NULL (the NULL flag keeps them apart)."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(None).cast(dtype)


def fixed(
    df: DataFrame,
    dims: Sequence[str],
    aggs: Sequence[Column],
    salt_by: Column | None = None,
    hot_share: float = 0.001,
) -> DataFrame:
    """``df`` with ``aggs`` computed per ``dims`` attached to each row (NULL-safe keys).

    Groups with more than ``hot_share`` of all rows are spread over as many tasks as their
    size needs when attaching (see ``quarry.operators.keyed.attach_per_key``); the row
    count per group comes from the same aggregate, so hot groups cost no
    extra pass.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    # NULL-safe grouping keys: the value with NULL replaced by a typed placeholder, plus a flag.
    filled = df.select(
        *df.columns,
        *[F.coalesce(F.col(d), _placeholder(types[d])).alias(f"_k_{d}") for d in dims],
        *[F.col(d).isNull().alias(f"_null_{d}") for d in dims],
    )
    keys = [f"_k_{d}" for d in dims] + [f"_null_{d}" for d in dims]
    totals = filled.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("_n"))
    hot = hot_keys(totals, keys, hot_share)
    joined = salted_join(filled, totals.drop("_n"), keys, hot, "left", salt_by)
    return joined.drop(*keys)


def exclude(
    df: DataFrame,
    view_dims: Sequence[str],
    excluded: Sequence[str],
    aggs: Sequence[Column],
    salt_by: Column | None = None,
) -> DataFrame:
    """Aggregates at the view grain minus ``excluded`` dimensions, attached to each row."""
    kept = [d for d in view_dims if d not in set(excluded)]
    return fixed(df, kept, aggs, salt_by=salt_by)


def table_calcs(
    df: DataFrame,
    measure: str,
    order: Sequence[str],
    partition: Sequence[str] = (),
) -> DataFrame:
    """Add ``pct_of_total``, ``running_total`` and ``change_from_prior`` of ``measure``."""
    whole = Window.partitionBy(*partition)
    ordered = Window.partitionBy(*partition).orderBy(*order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = F.col(measure)
    return df.select(
        "*",
        ratio(m, F.sum(m).over(whole)).alias("pct_of_total"),
        F.sum(m).over(running).alias("running_total"),
        (m - F.lag(m).over(ordered)).alias("change_from_prior"),
    )
