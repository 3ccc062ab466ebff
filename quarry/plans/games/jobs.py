"""Game jobs: each takes ``(spark, data_dir)`` and reads ``app_crawl`` with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.games import nested
from quarry.session import configure
from quarry.sources.sinks import save_table
from quarry.sources.tables import read_table


def _crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "app_crawl")


def reviews_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review element, written to staging."""
    return save_table(nested.reviews_clean(_crawl(spark, data_dir)), "staging", "reviews_clean")


def games_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per successfully fetched, named game record, written to staging."""
    return save_table(nested.games_clean(_crawl(spark, data_dir)), "staging", "games_clean")


def top_games_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 games with the most flattened review rows."""
    return nested.top_games_by_reviews(_crawl(spark, data_dir))


def review_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per month of creation with positive share and distinct games reviewed."""
    return nested.review_activity_by_month(_crawl(spark, data_dir))


def games_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean game records per parsed release year."""
    return nested.games_by_release_year(_crawl(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent genre labels over successfully fetched records."""
    return nested.top_genres(_crawl(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent category labels over successfully fetched records."""
    return nested.top_categories(_crawl(spark, data_dir))


def review_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per language of the busiest game (id 10); the NULL row counts 0."""
    return nested.review_languages(_crawl(spark, data_dir), game_id=10)


def game_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean game: latest title, review count and positive share."""
    return nested.game_review_summary(_crawl(spark, data_dir))


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of positive and of negative reviews, per language."""
    return nested.review_words(_crawl(spark, data_dir))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, reviews and positive share per genre."""
    return nested.genre_ratings(_crawl(spark, data_dir))


def review_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred random reviews per language for people to read, the same on every run."""
    return nested.reading_sample(nested.reviews_clean(_crawl(spark, data_dir)))
