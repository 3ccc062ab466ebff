"""Listing analyses over the latest scrape of each listing.

The latest row per listing is a keyed ``min`` over (scrape date descending),
computed as a partial aggregate. Every report then groups the latest rows by
neighbourhood; ranks and shares are computed over the per-neighbourhood
result, whose size is the number of neighbourhoods, not the number of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import is_licensed
from quarry.operators.keyed import first_per_key

LICENSED_SHARE_THRESHOLD = 0.6


def listings_latest(scrapes: DataFrame) -> DataFrame:
    """One row per listing: the row of its latest scrape (identical copies collapse)."""
    return first_per_key(scrapes, ["listing_id"], [("scrape_date", "desc")])


def supply_counts(latest: DataFrame) -> DataFrame:
    return latest.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listings"))


def supply_concentration(latest: DataFrame) -> DataFrame:
    """Listing count, share of all listings and rank (1 + neighbourhoods with more) per area."""
    counts = supply_counts(latest)
    by_size = Window.orderBy(F.desc("listings"))
    return counts.select(
        "neighbourhood",
        "listings",
        (F.col("listings") / F.sum("listings").over(Window.partitionBy())).alias("share"),
        F.rank().over(by_size).alias("supply_rank"),
    )


def demand_vs_price(latest: DataFrame) -> DataFrame:
    """Mean reviews per month (demand proxy) against mean nightly price, per neighbourhood."""
    return latest.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def license_compliance(latest: DataFrame, threshold: float = LICENSED_SHARE_THRESHOLD) -> DataFrame:
    """Unlicensed count and licensed share per neighbourhood, flagged below ``threshold``."""
    licensed = is_licensed("license")
    counts = latest.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(~licensed).alias("unlicensed"),
        F.count_if(licensed).alias("_licensed"),
    )
    share = F.col("_licensed") / F.col("listings")
    return counts.select(
        "neighbourhood", "listings", "unlicensed",
        share.alias("licensed_share"), (share < threshold).alias("below_threshold"),
    )


def license_score_gap(latest: DataFrame) -> DataFrame:
    """Mean review score of licensed against unlicensed listings."""
    return latest.groupBy(is_licensed("license").alias("licensed")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("review_score").alias("scored"),
        F.avg("review_score").alias("avg_review_score"),
    )


def license_changes(scrapes: DataFrame) -> DataFrame:
    """Licensing movement between the first and the latest scrape, per neighbourhood.

    Listings seen in both the earliest and the latest scrape are compared; the
    neighbourhood is the one of the latest scrape. Each listing reduces to one
    row first (earliest and latest state as grouped ``min``/``max`` over
    date-led structs), so the comparison needs no self-join of the scrapes.
    """
    dated = scrapes.select(
        "listing_id",
        F.struct("scrape_date", "neighbourhood", is_licensed("license").alias("licensed")).alias("s"),
    )
    bounds = scrapes.agg(F.min("scrape_date").alias("_first"), F.max("scrape_date").alias("_last"))
    per_listing = dated.groupBy("listing_id").agg(F.min("s").alias("a"), F.max("s").alias("b"))
    both = per_listing.join(
        F.broadcast(bounds),
        (F.col("a.scrape_date") == F.col("_first")) & (F.col("b.scrape_date") == F.col("_last"))
        & (F.col("_first") < F.col("_last")),
    )
    return both.groupBy(F.col("b.neighbourhood").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings_in_both"),
        F.count_if(~F.col("a.licensed") & F.col("b.licensed")).alias("gained_license"),
        F.count_if(F.col("a.licensed") & ~F.col("b.licensed")).alias("lost_license"),
        F.count_if(F.col("a.licensed") & F.col("b.licensed")).alias("kept_license"),
        F.count_if(~F.col("a.licensed") & ~F.col("b.licensed")).alias("never_licensed"),
    )


def price_quartiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate nightly price quartiles per neighbourhood (latest rows, priced listings).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    partially on the map side, so memory per neighbourhood is bounded by
    ``accuracy`` (rank error about 1/accuracy) however many listings it has.
    """
    price = F.col("price").cast("double")
    qs = F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy)
    return latest.groupBy("neighbourhood").agg(
        F.count("price").alias("priced_listings"), qs.alias("_q"), F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ).select(
        "neighbourhood", "priced_listings",
        F.col("_q")[0].alias("p25_price"), F.col("_q")[1].alias("median_price"),
        F.col("_q")[2].alias("p75_price"), "min_price", "max_price",
    )


def first_feature_per_name(features: DataFrame) -> DataFrame:
    """The first boundary feature (by feature_idx) of each name."""
    return first_per_key(features.select("name", "feature_idx", "geometry"), ["name"], ["feature_idx"])


def scale_position(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Add ``position`` = (value - min) / (max - min) within ``by`` groups (NULL if max = min).

    Used on report-sized outputs (one row per area), so the window holds at
    most one group's areas.
    """
    w = Window.partitionBy(*by)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    span = hi - lo
    pos = F.when(span != 0, (F.col(value) - lo).cast("double") / span.cast("double"))
    return df.withColumn("position", pos)


def supply_choropleth(latest: DataFrame, features: DataFrame) -> DataFrame:
    """Per neighbourhood with a boundary: listing count, 0-1 colour position and geometry."""
    shapes = first_feature_per_name(features).withColumnRenamed("name", "neighbourhood")
    named = features.select(F.col("name").alias("neighbourhood")).distinct()
    counts = supply_counts(latest).select("neighbourhood", "listings").join(named, "neighbourhood", "left_semi")
    placed = scale_position(counts, "listings", [])
    return placed.join(shapes, "neighbourhood").select("neighbourhood", "listings", "position", "geometry")


def license_like_for_like(latest: DataFrame) -> DataFrame:
    """Licensed against unlicensed listings within the same neighbourhoods, per measure.

    Only neighbourhoods with both kinds count. Each one's licensed mean weighs as much as
    it has unlicensed listings, so both averages describe the same mix of neighbourhoods.
    """
    licensed = is_licensed("license")
    measures = ["review_score", "reviews_per_month", "price"]
    values = latest.select(
        "neighbourhood", licensed.alias("licensed"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])),
    ).where("value IS NOT NULL")
    areas = values.groupBy("measure", "neighbourhood").agg(
        F.avg(F.when(F.col("licensed"), F.col("value"))).alias("licensed_mean"),
        F.sum(F.when(~F.col("licensed"), F.col("value"))).alias("unlicensed_sum"),
        F.count_if(~F.col("licensed")).alias("unlicensed"),
    ).where("licensed_mean IS NOT NULL AND unlicensed > 0")
    compared = areas.groupBy("measure").agg(
        F.count(F.lit(1)).alias("neighbourhoods"),
        F.sum("unlicensed").alias("unlicensed_listings"),
        (F.sum(F.col("licensed_mean") * F.col("unlicensed")) / F.sum("unlicensed")).alias("licensed_avg"),
        (F.sum("unlicensed_sum") / F.sum("unlicensed")).alias("unlicensed_avg"),
    )
    every = latest.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return every.join(compared, "measure", "left").fillna(0, ["neighbourhoods", "unlicensed_listings"])
