"""How visitors move and what they are worth: step flow, buyer scores and the dashboard cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.running import running_totals
from quarry.plans.web.sessions import unique_hits

HOUR = 3_600_000_000


def step_flow(hits: DataFrame) -> DataFrame:
    """What follows each action within a session, NULL where the session ends, with its share and mean delay.

    Windows run per session, which is short, and over the few rows of the result.
    """
    in_order = Window.partitionBy("session_id").orderBy("hit_number")
    at = F.unix_micros("hit_ts")
    moves = unique_hits(hits).select(
        "action", F.lead("action").over(in_order).alias("next_action"), (F.lead(at).over(in_order) - at).alias("micros"))
    counted = moves.groupBy("action", "next_action").agg(
        F.count(F.lit(1)).alias("moves"), (F.sum("micros") / F.count("micros") / 1e6).alias("avg_seconds"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("action"))
    return counted.select("action", "next_action", "moves", share.alias("share"), "avg_seconds")


def dashboard_cube(sessions: DataFrame) -> DataFrame:
    """Sessions, visitors, conversions and revenue at all eight levels of month, channel and country.

    Sessions are first added up per visitor, so only those totals are repeated for the eight
    levels, and a crawler is one row per month, channel and country.
    """
    dimensions = {"month": F.trunc("started_at", "month"), "channel": F.col("channel"), "country": F.col("country")}
    per_visitor = sessions.groupBy(*[value.alias(name) for name, value in dimensions.items()], "visitor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("converted"), F.sum("revenue").alias("amount"))
    flags = [(F.grouping(name) == 1).alias(f"all_{plural}") for name, plural in zip(dimensions, ("months", "channels", "countries"))]
    cube = per_visitor.cube(*dimensions).agg(
        *flags, F.sum("n").alias("sessions"), F.count_distinct("visitor_id").alias("visitors"),
        F.sum("converted").alias("converted_sessions"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    return cube.select("all_months", "all_channels", "all_countries", *dimensions, "sessions", "visitors", "converted_sessions", "revenue")


def buyers(sessions: DataFrame) -> DataFrame:
    """One row per visitor who bought: latest purchase, purchases and revenue."""
    return sessions.where("converted").groupBy("visitor_id").agg(
        F.max("started_at").alias("last_purchase_at"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def visitor_value_scores(buyers: DataFrame, classes: int = 5) -> DataFrame:
    """Buyers with a score from 1 to ``classes`` for recency, frequency and revenue.

    A score is 1 + floor(classes * b / n) for b of n buyers with a lower value, so equal values score
    alike. Values are counted and ranked in blocks; only the value where each score begins comes
    to the driver, at most ``classes`` per measure. ``buyers`` is read twice, so write it first.
    """
    micros = F.unix_micros("last_purchase_at")
    values = {"recency": (micros, F.floor(micros / HOUR)), "frequency": (F.col("purchases"), F.col("purchases")),
              "revenue": (F.col("revenue"), F.floor("revenue"))}
    measures = F.array(*[F.struct(
        F.lit(name).alias("measure"), value.cast("decimal(38,2)").alias("value"), block.cast("decimal(38,0)").alias("block"))
        for name, (value, block) in values.items()])
    counts = buyers.select(F.inline(measures)).groupBy("measure", "block", "value").agg(F.count(F.lit(1)).alias("own"))
    ranked = running_totals(counts, ["measure"], "block", [F.col("value")], {"up_to": F.col("own")})
    score = F.expr(f"1 + ({classes} * (up_to - own)) div {max(1, buyers.count())}")
    begins = ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("value")).collect()

    def scored(name: str, value: Column) -> Column:
        found = F.lit(1)
        for row in sorted(begins, key=lambda row: row.score):
            if row.measure == name:
                found = F.when(value.cast("decimal(38,2)") >= F.lit(row.value), row.score).otherwise(found)
        return found.cast("int").alias(f"{name}_score")

    return buyers.select("*", *[scored(name, value) for name, (value, _) in values.items()])
