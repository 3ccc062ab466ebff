"""Order jobs: each takes ``(spark, data_dir)`` and reads the raw shop tables there."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.orders import baskets, generate, quality, report
from quarry.session import configure
from quarry.sources.sinks import save_table, save_table_counted
from quarry.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    configure(spark)
    return tuple(read_table(spark, data_dir, t) for t in ("shop_users", "shop_orders", "order_lines"))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent users' delivered/cancelled spend and first-order items; first 100 by name."""
    return report.user_order_summary(*_tables(spark, data_dir))


def user_order_summary_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older report form: first order is the earliest of all the user's orders."""
    return report.user_order_summary_all_orders(*_tables(spark, data_dir))


def user_order_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole recent-user report (no row cut), written as ``mart.user_order_summary``."""
    full = report.user_order_summary_full(*_tables(spark, data_dir))
    return save_table(full, "mart", "user_order_summary")


def earliest_orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's orders placed at its earliest order time, ties kept."""
    configure(spark)
    return quality.earliest_orders_per_user(read_table(spark, data_dir, "shop_orders"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of products that share an order, with their lift over chance."""
    configure(spark)
    return baskets.products_bought_together(read_table(spark, data_dir, "order_lines"))


def order_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of NULL-key, duplicate-key and status-domain violations (seven rows)."""
    return quality.order_constraint_audit(*_tables(spark, data_dir))


def order_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose user does not exist and lines whose order does not exist."""
    return quality.order_orphan_audit(*_tables(spark, data_dir))


def order_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into typed tables, quarantining rows that break key or status rules.

    Loaded orders are bucketed and sorted by ``user_id`` and lines by ``order_id``
    so the report's joins on those keys can skip a shuffle. Rejected rows go to
    ``raw.<table>_quarantine`` with the reason. Every write replaces the last one.
    """
    return _load(spark, data_dir)[0]


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The load's counts and the tables it wrote."""
    users, orders, lines = _tables(spark, data_dir)
    layouts = {
        "shop_users": ("user_id", users, False),
        "shop_orders": ("user_id", orders, True),
        "order_lines": ("order_id", lines, False),
    }
    counts, loaded = [], {}
    for name, (layout_key, df, check_status) in layouts.items():
        key = quality.TABLE_KEYS[name]
        # Both tables below are written from one classification.
        classified = quality.classify_rows(df, key, check_status).persist(StorageLevel.DISK_ONLY)
        loaded[name], n_loaded = save_table_counted(
            classified.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            "staging",
            name,
            bucket_by=[layout_key],
            sort_by=[layout_key],
        )
        _, n_rejected = save_table_counted(
            classified.where(F.col("reject_reason").isNotNull()), "raw", f"{name}_quarantine"
        )
        classified.unpersist()
        counts.append((name, n_loaded + n_rejected, n_loaded, n_rejected))
    schema = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
    return spark.createDataFrame(counts, schema), loaded


def user_order_summary_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole recent-user report over the curated layer.

    Runs the typed load (rows breaking key or status rules are quarantined),
    then reports from the loaded tables. Users and orders are bucketed by
    ``user_id`` and lines by ``order_id`` with the same bucket count, so the
    user filter join and the per-order line aggregation need no shuffle.
    """
    loaded = _load(spark, data_dir)[1]
    return report.user_order_summary_full(loaded["shop_users"], loaded["shop_orders"], loaded["order_lines"])


def generate_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate benchmark users, orders and items sized from the shop tables.

    As in the original benchmark (1M users, 2M orders, 3 items per order capped at
    5M), there are two orders per user and at most five items per user; the
    number of users equals the row count of ``shop_users``. Tables are written to
    the ``bench`` layer; the result reports their row counts.
    """
    configure(spark)
    n_users = read_table(spark, data_dir, "shop_users").count()
    users = save_table(generate.gen_users(spark, n_users), "bench", "users")
    orders = save_table(generate.gen_orders(spark, 2 * n_users, n_users), "bench", "orders")
    items = save_table(
        generate.gen_order_items(spark, 2 * n_users, fanout=3, cap=5 * n_users), "bench", "order_items"
    )
    summary = [
        users.agg(F.lit("users").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  F.min("user_id").alias("min_id"), F.max("user_id").alias("max_id")),
        orders.agg(F.lit("orders"), F.count(F.lit(1)), F.min("order_id"), F.max("order_id")),
        items.agg(F.lit("order_items"), F.count(F.lit(1)), F.min("item_id"), F.max("item_id")),
    ]
    return summary[0].unionAll(summary[1]).unionAll(summary[2])
