"""Reports on the products that sessions view, put in the cart and buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_lines(hits: DataFrame, hit_products: DataFrame) -> DataFrame:
    """Product lines with their hit's action and time; repeated lines and hits count once."""
    lines = hit_products.dropDuplicates(["session_id", "hit_number", "product_id"])
    named = hits.groupBy("session_id", "hit_number").agg(F.min("action").alias("action"), F.min("hit_ts").alias("hit_ts"))
    return lines.join(named, ["session_id", "hit_number"])


def product_performance(hits: DataFrame, hit_products: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sessions that view, cart and buy it, view-to-cart rate, units and revenue.

    Lines are first reduced to one row per product and session, so a product on a large share
    of all hits is counted in many tasks.
    """
    did = lambda action: F.bool_or(F.col("action") == action)
    bought = F.col("action") == "purchase"
    sessions = product_lines(hits, hit_products).groupBy("product_id", "session_id").agg(
        did("product_view").alias("viewed"), did("add_to_cart").alias("carted"), did("purchase").alias("bought"),
        F.sum(F.when(bought, F.col("quantity"))).alias("units"), F.sum(F.when(bought, F.col("revenue"))).alias("revenue"),
    )
    totals = sessions.groupBy("product_id").agg(
        F.count_if("viewed").alias("view_sessions"), F.count_if("carted").alias("cart_sessions"),
        F.count_if("bought").alias("purchase_sessions"), F.count_if(F.col("viewed") & F.col("carted")).alias("both"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return products.join(totals, "product_id", "full").select(
        "product_id", "name", "category", "price", count("view_sessions"), count("cart_sessions"), count("purchase_sessions"),
        F.when(F.col("view_sessions") > 0, F.col("both") / F.col("view_sessions")).alias("view_to_cart_rate"),
        count("units"), F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def category_monthly_revenue(hits: DataFrame, hit_products: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC month and category: purchases, units, revenue and the share of the month's revenue."""
    bought = product_lines(hits.where("action = 'purchase'"), hit_products)
    sold = bought.join(products.select("product_id", "category"), "product_id", "left").groupBy(
        F.trunc("hit_ts", "month").alias("month"), "category"
    ).agg(
        F.count_distinct("session_id", "hit_number").alias("purchases"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    month = F.sum("revenue").over(Window.partitionBy("month"))
    share = F.when(month != 0, F.col("revenue").cast("double") / month.cast("double"))
    return sold.withColumn("revenue_share", share)
