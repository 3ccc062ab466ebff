"""Benchmark data for the order report: users, orders and order items.

Rows come from ``spark.range`` and are fully parallel (no shuffle); every random
value is a hash of (seed, column, row id), so the output does not depend on
partitioning or on which executor makes a row. Time is taken from ``as_of``,
not the clock, so a rerun produces identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import uniform_hash

STATUSES = ["created", "shipped", "delivered", "cancelled"]


def _pick(seed: int, salt: str, idc: str, n: int):
    """Uniform integer in [0, n)."""
    return F.floor(uniform_hash(seed, salt, idc) * n).cast("int")


def gen_users(spark: SparkSession, n: int, as_of: str = "2025-06-30", seed: int = 7) -> DataFrame:
    """``n`` users ``user_<id>`` registered 0..1,824 days before ``as_of``."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "user_id")
    return ids.select(
        "user_id",
        F.concat(F.lit("user_"), F.col("user_id")).alias("username"),
        F.concat(F.lit("user"), F.col("user_id"), F.lit("@example.com")).alias("email"),
        F.date_sub(F.lit(as_of).cast("date"), _pick(seed, "reg", "user_id", 1825)).alias(
            "registration_date"
        ),
    )


def gen_orders(
    spark: SparkSession, n: int, n_users: int, as_of: str = "2025-06-30", seed: int = 7
) -> DataFrame:
    """``n`` orders of uniformly chosen users, 0..729 days and 0..86,399 s old."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    age = F.make_dt_interval(
        _pick(seed, "days", "order_id", 730), F.lit(0), F.lit(0), _pick(seed, "secs", "order_id", 86400)
    )
    return ids.select(
        "order_id",
        (_pick(seed, "user", "order_id", n_users) + 1).cast("bigint").alias("user_id"),
        (F.lit(as_of).cast("timestamp") - age).alias("order_date"),
        F.element_at(F.array(*[F.lit(s) for s in STATUSES]), _pick(seed, "status", "order_id", 4) + 1)
        .alias("status"),
    )


def gen_order_items(
    spark: SparkSession, n_orders: int, fanout: int = 3, cap: int | None = None, seed: int = 7
) -> DataFrame:
    """``fanout`` items per order, ``item_id = (order_id - 1) * fanout + slot``, kept up to ``cap``."""
    total = n_orders * fanout if cap is None else min(cap, n_orders * fanout)
    ids = spark.range(1, total + 1).withColumnRenamed("id", "item_id")
    price = F.round(F.lit(5.0) + uniform_hash(seed, "price", "item_id") * 200.0, 2)
    return ids.select(
        "item_id",
        (F.floor((F.col("item_id") - 1) / fanout) + 1).cast("bigint").alias("order_id"),
        F.concat(F.lit("Product "), _pick(seed, "product", "item_id", 1000) + 1).alias("product_name"),
        (_pick(seed, "qty", "item_id", 5) + 1).alias("quantity"),
        price.cast("decimal(10,2)").alias("price_per_item"),
    )
