"""Listing jobs: each takes ``(spark, data_dir)`` and reads ``listing_scrapes`` there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geometry import parse_geometry
from quarry.plans.listings import market
from quarry.session import configure
from quarry.sources.sinks import save_table
from quarry.sources.tables import read_table

NEIGHBOURHOOD_BORDERS = "borders/neighbourhoods.geojson"


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return market.listings_latest(read_table(spark, data_dir, "listing_scrapes"))


def listings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scrapes combined into one current row per listing, written as a table."""
    return save_table(_latest(spark, data_dir), "staging", "listings_latest")


def supply_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count, share and rank per neighbourhood."""
    return market.supply_concentration(_latest(spark, data_dir))


def demand_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviews per month against mean nightly price per neighbourhood."""
    return market.demand_vs_price(_latest(spark, data_dir))


def license_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlicensed count and licensed share per neighbourhood, flagged below 60%."""
    return market.license_compliance(_latest(spark, data_dir))


def license_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score of licensed against unlicensed listings."""
    return market.license_score_gap(_latest(spark, data_dir))


def license_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, demand and price of licensed against unlicensed listings, neighbourhood differences removed."""
    return market.license_like_for_like(_latest(spark, data_dir))


def license_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood, listings in both scrapes that gained, lost, kept or never had a licence."""
    configure(spark)
    return market.license_changes(read_table(spark, data_dir, "listing_scrapes"))


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate nightly price quartiles per neighbourhood."""
    return market.price_quartiles(_latest(spark, data_dir))


def supply_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood with a boundary: listings, 0-1 colour position and geometry."""
    borders = read_table(spark, data_dir, "area_borders").where(F.col("path") == NEIGHBOURHOOD_BORDERS)
    features = borders.select(
        "name", "feature_idx", parse_geometry(F.col("coordinates"), F.col("geom_type")).alias("geometry")
    )
    return market.supply_choropleth(_latest(spark, data_dir), features)
