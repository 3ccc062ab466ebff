"""Raw input tables, read as Parquet with declared (not inferred) schemas.

Declaring the schema keeps every job independent of file footers, makes type
drift fail loudly, and lets Catalyst prune nested columns down to the leaves a
query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_REVIEW = (
    "STRUCT<recommendationid: STRING, review: STRING, timestamp_created: BIGINT, "
    "timestamp_updated: BIGINT, voted_up: BOOLEAN, language: STRING, "
    "author: STRUCT<steamid: STRING, num_games_owned: BIGINT, num_reviews: BIGINT>>"
)
_APP_DATA = (
    "STRUCT<name: STRING, type: STRING, is_free: BOOLEAN, short_description: STRING, "
    "price_overview: STRUCT<final: BIGINT>, release_date: STRUCT<date: STRING>, "
    "recommendations: STRUCT<total: BIGINT>, required_age: STRING, "
    "genres: ARRAY<STRUCT<description: STRING>>, "
    "categories: ARRAY<STRUCT<description: STRING>>>"
)

SCHEMAS: dict[str, str] = {
    # shop orders
    "shop_users": "user_id BIGINT, username STRING, email STRING, registration_date DATE",
    "shop_orders": "order_id BIGINT, user_id BIGINT, order_date TIMESTAMP, status STRING",
    "order_lines": (
        "item_id BIGINT, order_id BIGINT, product_name STRING, quantity INT, "
        "price_per_item DECIMAL(10,2)"
    ),
    # bank landing tables
    "bank_customers": (
        "customer_id BIGINT, full_name STRING, city STRING, segment STRING, loaded_at TIMESTAMP"
    ),
    "bank_accounts": (
        "account_number BIGINT, customer_id BIGINT, currency STRING, open_date DATE, status STRING"
    ),
    "bank_txns": (
        "transaction_id BIGINT, account_number BIGINT, txn_timestamp TIMESTAMP, type STRING, "
        "status STRING, amount DECIMAL(18,2), fee_amount DECIMAL(18,2)"
    ),
    # crawled game API responses
    "app_crawl": (
        "appid BIGINT, name_from_applist STRING, "
        f"app_details STRUCT<fetched_at: TIMESTAMP, success: BOOLEAN, data: {_APP_DATA}>, "
        "review_data STRUCT<query_summary: STRUCT<total_reviews: BIGINT, total_positive: BIGINT, "
        f"review_score_desc: STRING>, reviews: ARRAY<{_REVIEW}>>"
    ),
    # web analytics
    "web_hits": (
        "session_id STRING, visitor_id BIGINT, hit_number INT, hit_ts TIMESTAMP, "
        "received_at TIMESTAMP, action STRING, channel STRING, country STRING, "
        "revenue DECIMAL(18,2)"
    ),
    # short-term rentals
    "listing_scrapes": (
        "listing_id BIGINT, scrape_date DATE, neighbourhood STRING, price DECIMAL(10,2), "
        "reviews_per_month DOUBLE, license STRING, review_score DOUBLE"
    ),
    # web shop catalogue
    "products": "product_id BIGINT, name STRING, category STRING, price DECIMAL(10,2)",
    "hit_products": (
        "session_id STRING, hit_number INT, product_id BIGINT, quantity INT, revenue DECIMAL(18,2)"
    ),
    # music catalogue
    "track_catalog": (
        "track_id BIGINT, artist STRING, popularity INT, artist_popularity INT, "
        "release_date DATE, album_type STRING, duration_min DOUBLE, explicit BOOLEAN, "
        "genres ARRAY<STRING>"
    ),
    # census workbooks and borders
    "census_cells": "path STRING, sheet STRING, row_idx INT, col_idx INT, value STRING",
    "area_borders": (
        "path STRING, feature_idx INT, name STRING, geom_type STRING, coordinates STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
