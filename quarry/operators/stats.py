"""Least-squares lines and correlation as grouped aggregates.

Built from Spark's central-moment aggregates (``var_pop``, ``covar_pop``),
which merge partial states across partitions and so run as partial + final
aggregates. Degenerate inputs give NULL instead of raising: ANSI mode would
throw on a zero divisor, so constancy is tested exactly with min = max.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, slope, intercept, r2, pearson_r, x_min, x_max over rows with both x and y.

    slope and intercept are NULL when n < 2 or all x are equal; r2 and
    pearson_r also when all y are equal.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    agg = df.groupBy(*by).agg(
        F.count_if(both).alias("n"),
        F.var_pop(xs).alias("_vx"),
        F.var_pop(ys).alias("_vy"),
        F.covar_pop(xs, ys).alias("_cxy"),
        F.avg(xs).alias("_mx"),
        F.avg(ys).alias("_my"),
        F.min(xs).alias("x_min"),
        F.max(xs).alias("x_max"),
        F.min(ys).alias("_y_min"),
        F.max(ys).alias("_y_max"),
    )
    x_varies = (F.col("n") >= 2) & (F.col("x_min") != F.col("x_max"))
    y_varies = F.col("_y_min") != F.col("_y_max")
    slope = F.when(x_varies, F.try_divide(F.col("_cxy"), F.col("_vx")))
    r = F.when(
        x_varies & y_varies, F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy")))
    )
    return agg.select(
        *by,
        "n",
        slope.alias("slope"),
        F.when(x_varies, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        (r * r).alias("r2"),
        r.alias("pearson_r"),
        "x_min",
        "x_max",
    )


