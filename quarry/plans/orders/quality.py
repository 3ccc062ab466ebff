"""Order-table quality: earliest orders, declared-rule audits, orphans, typed load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.audit import key_rule_counts, orphans, rules_to_rows
from quarry.operators.keyed import attach_per_key, rows_at_group_min

# The status values the order table declares.
ORDER_STATUSES = ["created", "shipped", "delivered", "cancelled"]

TABLE_KEYS = {"shop_users": "user_id", "shop_orders": "order_id", "order_lines": "item_id"}


def earliest_orders_per_user(orders: DataFrame) -> DataFrame:
    """Every order placed at its user's earliest order time (ties kept)."""
    return rows_at_group_min(orders, "user_id", "order_date").select(
        "user_id", "order_id", "order_date", "status"
    )


def bad_status(status_col: str = "status"):
    s = F.col(status_col)
    return s.isNotNull() & ~s.isin(*ORDER_STATUSES)


def order_constraint_audit(users: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Violations of key, not-null and status-domain rules; seven rows, zeros included."""
    rules = {"null_key": "null_key", "repeated_key": "duplicate_key"}
    parts = []
    for name, df in (("shop_users", users), ("shop_orders", orders), ("order_lines", lines)):
        counts = key_rule_counts(df, TABLE_KEYS[name])
        parts.append(rules_to_rows(counts, name, rules))
    status = orders.agg(F.count_if(bad_status()).cast("bigint").alias("status_domain"))
    parts.append(rules_to_rows(status, "shop_orders", {"status_domain": "status_domain"}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_orphan_audit(users: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose user does not exist and lines whose order does not exist."""
    return orphans(orders, users, "shop_orders", "order_id", "user_id", "user_id").unionByName(
        orphans(lines, orders, "order_lines", "item_id", "order_id", "order_id")
    )


def classify_rows(df: DataFrame, key: str, check_status: bool = False) -> DataFrame:
    """Add ``reject_reason``: null_key, duplicate_key, status_domain or NULL (loaded).

    Duplicated keys are found with a grouped count (partial aggregation) and
    attached back with a salted join, so a key repeated in a large share of
    all rows (even as exact copies) is spread over several tasks.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    dup_keys = counts.where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup"))
    flagged = attach_per_key(df, dup_keys, [key], how="left", counts=counts)
    reason = F.when(F.col(key).isNull(), "null_key").when(F.col("_dup"), "duplicate_key")
    if check_status:
        reason = reason.when(bad_status(), "status_domain")
    return flagged.withColumn("reject_reason", reason).select(*df.columns, "reject_reason")
