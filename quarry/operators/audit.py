"""Data-quality audits: key rules, value domains and orphaned references.

Each audit is one aggregation per table (no self-joins); results are small
fixed-shape tables with zero counts included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_rule_counts(
    df: DataFrame, key: str, scope: Sequence[str] = (), conflicts: bool = False
) -> DataFrame:
    """Counts of key-rule violations for one table, as a one-row DataFrame.

    * ``null_key``: rows whose key is NULL.
    * ``repeated_key``: rows whose non-NULL key occurs more than once
      (within ``scope``, e.g. per load).
    * ``conflicting_key`` (when ``conflicts``): distinct non-NULL keys (per scope)
      whose rows are not all identical, NULLs equal to NULLs.

    Grouping by the key is a partial + final aggregate; comparing the smallest
    and largest whole-row struct of a key detects disagreement without a
    ``DISTINCT`` expansion.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("n")]
    if conflicts:
        aggs += [F.min(row).alias("lo"), F.max(row).alias("hi")]
    per_key = df.groupBy(key, *scope).agg(*aggs)
    has_key = F.col(key).isNotNull()
    out = [
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key"),
        F.coalesce(F.sum(F.when(has_key & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("repeated_key"),
    ]
    if conflicts:
        differ = has_key & ~F.col("lo").eqNullSafe(F.col("hi"))
        out.append(F.count_if(differ).cast("bigint").alias("conflicting_key"))
    return per_key.agg(*out)


def rules_to_rows(counts: DataFrame, table_name: str, rule_names: dict[str, str]) -> DataFrame:
    """Turn a one-row table of rule counts into (table_name, rule, violations) rows."""
    pairs: list[Column] = []
    for column, rule in rule_names.items():
        pairs += [F.lit(rule), F.col(column)]
    stacked = F.explode(F.map_from_arrays(F.array(*pairs[0::2]), F.array(*pairs[1::2])))
    return counts.select(stacked).select(
        F.lit(table_name).alias("table_name"),
        F.col("key").alias("rule"),
        F.col("value").cast("bigint").alias("violations"),
    )


def orphans(
    child: DataFrame,
    parent: DataFrame,
    child_table: str,
    child_key: str,
    reference: str,
    parent_key: str,
    distinct: bool = False,
) -> DataFrame:
    """Child rows whose non-NULL ``reference`` matches no ``parent_key`` (anti join)."""
    refs = child.where(F.col(child_key).isNotNull() & F.col(reference).isNotNull())
    if child_key == reference:
        raise ValueError("child key and reference must differ")
    parents = parent.select(F.col(parent_key).alias(reference)).where(F.col(reference).isNotNull())
    missing = refs.join(parents, reference, "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.col(child_key).cast("bigint").alias("child_key"),
        F.col(reference).cast("bigint").alias("missing_parent_id"),
    )
    return missing.distinct() if distinct else missing
