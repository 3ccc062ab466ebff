"""Credit for purchases to the channels that led the visitor there.

A visitor's sessions are numbered in time order. The touches of a purchase are then a range of
numbers: from the first session in the look-back period to the purchase itself. Credit is added where
a range begins and taken away behind its end, so a running total gives every touch its share, and a
crawler with many purchases and touches never has to pair them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import running_totals

SESSIONS_PER_BLOCK = 100_000


def channel_attribution(sessions: DataFrame, lookback_hours: int = 720) -> DataFrame:
    """Conversions and revenue per channel by first touch, last touch and equal shares of all touches.

    Touches of a converted session are its visitor's sessions, itself included, that come no later
    by (started_at, session_id) and started at most ``lookback_hours`` before it.
    """
    at = F.unix_micros("started_at")
    columns = ["visitor_id", "session_id", "channel", "converted"]
    starts = sessions.select(*columns, F.coalesce("revenue", F.lit(0)).alias("revenue"), at.alias("at"), F.lit(1).alias("is_session"))
    # A mark at the begin of each look-back period counts the sessions before it; it stands before sessions of that moment.
    marks = starts.where("converted").withColumns({
        "at": F.col("at") - F.lit(lookback_hours * 3_600_000_000), "is_session": F.lit(0)})
    line = starts.unionByName(marks).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    numbered = running_totals(
        line, ["visitor_id"], "hour", [F.col("at"), F.col("is_session"), F.col("session_id")], {"number": F.col("is_session")})
    own = numbered.where("is_session = 1")
    purchases = numbered.where("converted").groupBy("visitor_id", "session_id").agg(
        F.max(F.when(F.col("is_session") == 0, F.col("number"))).alias("before"),
        F.max(F.when(F.col("is_session") == 1, F.col("number"))).alias("last"), F.max("revenue").alias("revenue"))
    touches = F.col("last") - F.col("before")
    revenue = F.col("revenue").cast("double")

    def edge(number: str, sign: int):
        return F.struct(
            (F.col(number) + 1).alias("number"), F.lit(sign).alias("open"), (sign / touches).alias("share"),
            (sign * revenue / touches).alias("revenue_share"), F.lit(1 if sign > 0 else 0).alias("firsts"),
            F.when(F.lit(sign > 0), F.col("revenue")).otherwise(0).alias("first_revenue"))

    sums = ["open", "share", "revenue_share", "firsts", "first_revenue"]
    edges = purchases.select("visitor_id", F.inline(F.array(edge("before", 1), edge("last", -1)))).groupBy(
        "visitor_id", "number").agg(*[F.sum(name).alias(name) for name in sums])
    with_edges = own.drop("hour").join(edges, ["visitor_id", "number"], "left").withColumn(
        "block", F.floor(F.col("number") / SESSIONS_PER_BLOCK))
    credited = running_totals(with_edges, ["visitor_id"], "block", [F.col("number")], {
        "covering": F.coalesce("open", F.lit(0)), "linear": F.coalesce("share", F.lit(0.0)),
        "linear_money": F.coalesce("revenue_share", F.lit(0.0))})
    money = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")
    return credited.where("covering > 0").groupBy("channel").agg(
        F.coalesce(F.sum("firsts"), F.lit(0)).cast("bigint").alias("first_conversions"),
        F.count_if("converted").alias("last_conversions"), F.sum("linear").alias("linear_conversions"),
        money("first_revenue").alias("first_revenue"), money(F.when(F.col("converted"), F.col("revenue"))).alias("last_revenue"),
        F.sum("linear_money").alias("linear_revenue"))
