"""Recent-user spend report.

For users registered after a cut-off date: delivered and cancelled spend and the
number of items in the user's first order, first ``k`` users by name.

Plan shape (and why):

1. Users are filtered at the scan, before any join (the filter is pushed into
   the Parquet reader).
2. Order lines are pre-aggregated per order (partial aggregation on the map
   side), so the order join is 1:1 and the line table is shuffled once,
   already reduced.
3. Orders are semi-joined to the recent users; adaptive execution broadcasts
   the user side when its runtime size is small and splits skewed partitions
   otherwise.
4. "Items in the first order" needs all orders tied at the earliest time. It is
   computed in two aggregation levels - per (user, order time), then per user
   with ``min_by`` - instead of ``rank()`` over a per-user window: both levels
   aggregate partially before their shuffle, so reseller accounts that own a
   large share of all orders do not end up whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(31,2)"

# How the "first order" of a user is chosen.
FIRST_WITH_ITEMS = "with_items"  # earliest order that has lines; NULL time sorts first
FIRST_OF_ALL = "all_orders"  # earliest dated order, with or without lines


def recent_users(users: DataFrame, since: str) -> DataFrame:
    return users.where(F.col("registration_date") > F.lit(since).cast("date")).select(
        "user_id", "username", "email"
    )


def line_totals_per_order(lines: DataFrame) -> DataFrame:
    """Per order: spend (sum of quantity x price) and item count."""
    return lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price_per_item")).alias("amount"),
        F.sum("quantity").alias("qty"),
    )


def _spend(status: str) -> Column:
    return F.sum(F.when(F.col("status") == status, F.col("amount")))


def user_spend(
    users: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    since: str = "2024-01-01",
    first_order: str = FIRST_WITH_ITEMS,
) -> DataFrame:
    """One row per recent user (user_id, username, email and the three measures)."""
    recent = recent_users(users, since)
    per_order = line_totals_per_order(lines).withColumn("has_lines", F.lit(True))
    user_orders = orders.select("order_id", "user_id", "order_date", "status").join(
        recent.select("user_id"), "user_id", "left_semi"
    )
    how = "inner" if first_order == FIRST_WITH_ITEMS else "left"
    joined = user_orders.join(per_order, "order_id", how)

    # Level 1: per (user, order time); every group is one candidate "first order".
    by_time = joined.groupBy("user_id", "order_date").agg(
        _spend("delivered").alias("delivered"),
        _spend("cancelled").alias("cancelled"),
        F.sum("qty").alias("qty"),
    )
    micros = F.unix_micros("order_date")
    if first_order == FIRST_WITH_ITEMS:
        # NULL order time sorts before every date. A single BIGINT key keeps the
        # aggregate hash-based (a struct key would force a sort-based aggregate).
        first_key = F.coalesce(micros, F.lit(-(2**63)))
    elif first_order == FIRST_OF_ALL:
        first_key = micros  # min_by skips NULL keys: undated orders never count
    else:
        raise ValueError(f"unknown first_order rule: {first_order}")

    # Level 2: per user.
    per_user = by_time.groupBy("user_id").agg(
        F.sum("delivered").cast(MONEY).alias("total_delivered"),
        F.sum("cancelled").cast(MONEY).alias("total_cancelled"),
        F.min_by("qty", first_key).cast("bigint").alias("items_in_first_order"),
    )
    return recent.join(per_user, "user_id", "left")


def first_k_by_name(report: DataFrame, k: int) -> DataFrame:
    """First ``k`` rows by username (binary order, NULL first), ties by user_id."""
    return report.orderBy(F.col("username").asc_nulls_first(), F.col("user_id")).limit(k)


def user_order_summary(
    users: DataFrame, orders: DataFrame, lines: DataFrame, since: str = "2024-01-01", k: int = 100
) -> DataFrame:
    """The report with the first order chosen among orders that have lines."""
    report = user_spend(users, orders, lines, since, FIRST_WITH_ITEMS)
    return first_k_by_name(report, k).select(
        "username", "email", "total_delivered", "total_cancelled", "items_in_first_order"
    )


def user_order_summary_all_orders(
    users: DataFrame, orders: DataFrame, lines: DataFrame, since: str = "2024-01-01", k: int = 100
) -> DataFrame:
    """The older form: the first order is the earliest dated order, with or without lines."""
    report = user_spend(users, orders, lines, since, FIRST_OF_ALL)
    return first_k_by_name(report, k).select(
        "username", "email", "total_delivered", "total_cancelled", "items_in_first_order"
    )


def user_order_summary_full(
    users: DataFrame, orders: DataFrame, lines: DataFrame, since: str = "2024-01-01"
) -> DataFrame:
    """Every qualifying user (no row cut), keyed by user_id, for export."""
    return user_spend(users, orders, lines, since, FIRST_WITH_ITEMS).select(
        "user_id", "username", "email", "total_delivered", "total_cancelled",
        "items_in_first_order",
    )
