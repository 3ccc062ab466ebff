"""Web jobs: each takes ``(spark, data_dir)`` and reads ``web_hits`` there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.web import attribution, behaviour, daily_load, products
from quarry.plans.web import sessions as web
from quarry.session import configure
from quarry.sources.sinks import save_table
from quarry.sources.tables import read_table


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "web_hits")


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.sessionize(_hits(spark, data_dir))


def web_sessions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hits -> one row per session, written as ``staging.web_sessions``."""
    return save_table(web.web_sessions(_hits(spark, data_dir)), "staging", "web_sessions")


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change of sessions and revenue per channel and country, with the part that traffic explains."""
    return web.revenue_change_drivers(_sessions(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each shopping step and all earlier ones, with step rates."""
    return web.funnel(_sessions(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopping funnel per acquisition channel."""
    return web.funnel_by_channel(_sessions(spark, data_dir))


def traffic_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: sessions, distinct visitors, revenue and revenue per session."""
    return web.traffic_vs_revenue(_sessions(spark, data_dir))


def channel_country_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate and revenue per channel and country."""
    return web.channel_country_conversion(_sessions(spark, data_dir))


def channel_share_excluding_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per channel and country with the channel total and the country's share."""
    return web.channel_share_excluding_country(_sessions(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, conversions and revenue of first against later sessions."""
    return web.new_vs_returning(_sessions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-session cohorts and the share active in each later month."""
    return web.cohort_retention(_sessions(spark, data_dir))


def session_visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session with its visitor's session count and revenue."""
    return web.session_visitor_totals(_sessions(spark, data_dir))


def daily_revenue_calcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with percent of total, running total and change from the prior day."""
    return web.daily_revenue_calcs(_sessions(spark, data_dir))


def hit_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: unique hits, late deliveries and delivery-latency quantiles."""
    return web.hit_delivery_latency(_hits(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and country."""
    return web.approx_daily_visitors(_hits(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per channel by first touch, last touch and equal shares."""
    touches = _sessions(spark, data_dir).select("visitor_id", "session_id", "started_at", "channel", "converted", "revenue")
    return attribution.channel_attribution(save_table(touches, "staging", "channel_touches"))


def session_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions table from its first day on, a month of arrival dates in a step, and report each date.

    The last date is applied a second time, as after a failure, and changes nothing.
    """
    hits, name = _hits(spark, data_dir), f"web_sessions_daily_{uuid.uuid4().hex}"
    report = daily_load.load_by_date(hits, "staging", name, days_at_once=31)
    last = hits.agg(F.to_date(F.max("received_at"))).first()[0]
    if last is not None:
        daily_load.apply_hits(hits.where(F.to_date("received_at") == F.lit(last)), "staging", name)
    return report


def step_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors do right after each shopping step, and where they leave."""
    return behaviour.step_flow(_hits(spark, data_dir))


def web_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, conversions and revenue at every level of month, channel and country."""
    return behaviour.dashboard_cube(_sessions(spark, data_dir))


def visitor_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored by recency, frequency and revenue."""
    return behaviour.visitor_value_scores(save_table(behaviour.buyers(_sessions(spark, data_dir)), "mart", "buyers"))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: sessions that view, cart and buy it, units and revenue."""
    return products.product_performance(*_product_tables(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, units and revenue per month and product category."""
    return products.category_monthly_revenue(*_product_tables(spark, data_dir))


def _product_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_hits(spark, data_dir), *(read_table(spark, data_dir, name) for name in ("hit_products", "products"))]
