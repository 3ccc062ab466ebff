"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance (lift).

    An order counts as the set of its products; lines without an order or a product
    are left out. Orders with the same set are one row before any pair is formed, so common
    baskets cost as much as rare ones. The pairs of a basket are bounded by the catalogue,
    however many lines an order has.
    """
    named = lines.where("order_id IS NOT NULL AND product_name IS NOT NULL")
    baskets = (
        named.groupBy("order_id").agg(F.array_sort(F.collect_set("product_name")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    )
    single = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(
        F.sum("orders").alias("orders"))
    first = baskets.select("products", "orders", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("orders", "product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.sum("orders").alias("orders_together"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    every = baskets.agg(F.sum("orders").cast("double")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * every / by_chance).alias("lift"))
