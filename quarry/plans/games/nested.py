"""Flatten and rank nested game-crawl records.

Catalyst prunes nested Parquet columns to the leaves a plan touches, so the
rankings below address single leaves (``review_data.reviews.voted_up``,
``...genres.description``) instead of whole structs: counting reviews per game
reads one boolean leaf, not the review texts.

Counts per game are plain grouped aggregates (partial aggregation on the map
side), so a "hot" game with a large share of all reviews does not concentrate
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import parse_release_date, ratio
from quarry.operators.keyed import first_per_key


def _clean_filter() -> Column:
    return (
        F.col("appid").isNotNull()
        & (F.col("app_details.success") == F.lit(True))
        & F.col("app_details.data.name").isNotNull()
    )


def _descriptions(array_col: str) -> Column:
    """Array of structs -> array of their descriptions; a NULL array gives []."""
    return F.coalesce(
        F.transform(F.col(array_col), lambda e: e["description"]),
        F.array().cast("array<string>"),
    )


def games_clean(crawl: DataFrame) -> DataFrame:
    """One row per successfully fetched, named game record (a re-crawl gives another row)."""
    d = "app_details.data"
    return crawl.where(_clean_filter()).select(
        F.col("appid").alias("game_id"),
        "name_from_applist",
        F.col("app_details.fetched_at").alias("fetched_at"),
        F.col("app_details.success").alias("api_success"),
        F.col(f"{d}.name").alias("game_title"),
        F.col(f"{d}.type").alias("app_type"),
        F.col(f"{d}.is_free").alias("is_free"),
        F.col(f"{d}.short_description").alias("short_description"),
        F.coalesce(F.col(f"{d}.price_overview.final") / F.lit(100.0), F.lit(0.0)).alias("price_value"),
        F.col(f"{d}.release_date.date").alias("release_date_text"),
        F.col(f"{d}.recommendations.total").alias("recommendations_count"),
        F.col(f"{d}.required_age").alias("required_age"),
        _descriptions(f"{d}.genres").alias("genres"),
        _descriptions(f"{d}.categories").alias("categories"),
    )


def reviews_clean(crawl: DataFrame) -> DataFrame:
    """One row per review element; batch totals repeat on each review of the batch.

    ``explode`` (not ``explode_outer``) drops records whose review array is NULL
    or empty; there is no other filter and no dedup.
    """
    exploded = crawl.select(
        "appid",
        F.col("review_data.query_summary").alias("qs"),
        F.explode("review_data.reviews").alias("r"),
    )
    return exploded.select(
        F.col("appid").alias("game_id"),
        F.col("qs.total_reviews").alias("batch_total_reviews"),
        F.col("qs.total_positive").alias("batch_total_positive"),
        F.col("qs.review_score_desc").alias("batch_score_desc"),
        F.col("r.recommendationid").alias("review_id"),
        F.col("r.review").alias("review_text"),
        F.timestamp_seconds("r.timestamp_created").alias("created_at"),
        F.timestamp_seconds("r.timestamp_updated").alias("updated_at"),
        F.col("r.voted_up").alias("is_positive"),
        F.col("r.language").alias("language"),
        F.col("r.author.steamid").alias("author_steam_id"),
        F.col("r.author.num_games_owned").alias("author_games_count"),
        F.col("r.author.num_reviews").alias("author_reviews_count"),
    )


def _review_counts(crawl: DataFrame) -> DataFrame:
    """Per appid: number of review elements and of positive ones (one boolean leaf read)."""
    votes = F.col("review_data.reviews.voted_up")
    return (
        crawl.select("appid", votes.alias("votes"))
        .where(F.size("votes") > 0)
        .groupBy("appid")
        .agg(
            F.sum(F.size("votes")).alias("reviews"),
            F.sum(F.size(F.filter("votes", lambda v: v))).alias("positive_reviews"),
        )
    )


def top_games_by_reviews(crawl: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` games with the most flattened review rows (not the batch totals)."""
    counts = _review_counts(crawl).select(
        F.col("appid").alias("game_id"), F.col("reviews").cast("bigint").alias("total_reviews")
    )
    return counts.orderBy(F.desc("total_reviews"), F.col("game_id").asc_nulls_first()).limit(k)


def review_activity_by_month(crawl: DataFrame) -> DataFrame:
    """Reviews per UTC month of creation: count, positive share and distinct games reviewed.

    The leaf arrays (creation time, vote) are zipped instead of exploding the
    whole review struct, so the scan reads only those two leaves and the id.
    """
    reviews = crawl.select(
        "appid",
        F.explode(F.arrays_zip(
            F.col("review_data.reviews.timestamp_created").alias("created"),
            F.col("review_data.reviews.voted_up").alias("voted_up"),
        )).alias("r"),
    )
    month = F.trunc(F.timestamp_seconds(F.col("r.created")), "month")
    return reviews.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("r.voted_up")).alias("positive_reviews"),
        (F.count_if(F.col("r.voted_up")) / F.count(F.lit(1))).alias("positive_share"),
        F.count_distinct("appid").alias("games"),
    )


def games_by_release_year(crawl: DataFrame) -> DataFrame:
    """Clean game records per release year, newest first; unparseable dates are left out."""
    year = F.year(parse_release_date(F.col("app_details.data.release_date.date")))
    return (
        crawl.where(_clean_filter())
        .select(year.alias("release_year"))
        .where(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("games_count"))
        .orderBy(F.desc("release_year"))
    )


def _top_labels(crawl: DataFrame, array_path: str, name: str, count_name: str, k: int) -> DataFrame:
    """Most frequent labels over every successfully fetched raw record."""
    labels = crawl.where(F.col("app_details.success") == F.lit(True)).select(
        F.explode(F.col(array_path)).alias(name)
    )
    counts = labels.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.col(name).asc_nulls_first()).limit(k)


def top_genres(crawl: DataFrame, k: int = 20) -> DataFrame:
    return _top_labels(crawl, "app_details.data.genres.description", "genre", "games_count", k)


def top_categories(crawl: DataFrame, k: int = 20) -> DataFrame:
    return _top_labels(
        crawl, "app_details.data.categories.description", "category_name", "category_count", k
    )


def review_languages(crawl: DataFrame, game_id: int = 10) -> DataFrame:
    """Reviews per language for one game, largest first; the NULL-language row counts 0 (non-NULL values)."""
    langs = crawl.where(F.col("appid") == game_id).select(
        F.explode("review_data.reviews.language").alias("language")
    )
    counts = langs.groupBy("language").agg(F.count("language").alias("reviews_language_count"))
    return counts.orderBy(F.desc("reviews_language_count"), "language")


def game_review_summary(crawl: DataFrame) -> DataFrame:
    """Per clean game: title of its latest fetch, review count and positive share.

    Review counts are aggregated per game before the join, so the join is 1:1.
    """
    fetches = crawl.where(_clean_filter()).select(
        F.col("appid").alias("game_id"),
        F.col("app_details.fetched_at").alias("fetched_at"),
        F.col("app_details.data.name").alias("game_title"),
    )
    titles = first_per_key(fetches, ["game_id"], [("fetched_at", "desc"), "game_title"])
    counts = _review_counts(crawl).withColumnRenamed("appid", "game_id")
    joined = titles.join(counts, "game_id", "left")
    reviews = F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint")
    positive = F.coalesce(F.col("positive_reviews"), F.lit(0)).cast("bigint")
    return joined.select(
        "game_id",
        "game_title",
        reviews.alias("reviews"),
        positive.alias("positive_reviews"),
        F.when(reviews > 0, positive / reviews).alias("positive_share"),
    )


def review_words(crawl: DataFrame) -> DataFrame:
    """Positive and negative reviews that use a word, per language and lower-case word.

    Words are separated by blanks, tabs and line ends; a review counts once for each of its words.
    """
    reviews = reviews_clean(crawl).where("review_text IS NOT NULL AND is_positive IS NOT NULL")
    words = F.array_distinct(F.split(F.lower("review_text"), r"[ \t\n\r]+"))
    positive, negative = F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    return (
        reviews.select("language", "is_positive", F.explode(words).alias("word"))
        .where("word <> ''")
        .groupBy("language", "word")
        .agg(positive.alias("positive_reviews"), negative.alias("negative_reviews"),
             (positive / F.count(F.lit(1))).alias("positive_share"))
    )


def genre_ratings(crawl: DataFrame) -> DataFrame:
    """Games, reviews and positive share per genre; a game counts once under each genre that any of its records lists.

    Reviews are totalled per game before they meet the genres, so a hot game is one row there.
    """
    genres = games_clean(crawl).select(F.col("game_id").alias("appid"), F.explode("genres").alias("genre")).where(
        F.col("genre").isNotNull()).distinct()
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    return genres.join(_review_counts(crawl), "appid", "left").groupBy("genre").agg(
        F.count(F.lit(1)).alias("games"), total("reviews"), total("positive_reviews")
    ).withColumn("positive_share", ratio("positive_reviews", "reviews"))


def reading_sample(reviews: DataFrame, per_language: int = 100, seed: int = 1) -> DataFrame:
    """A repeatable random sample of ``per_language`` different reviews in each language, or all of fewer.

    Each review draws a number by hash, and a language's lowest draws win. To find them, draws are
    counted by their number of binary digits, at most 64 counts per language, which tells how
    many digits the sample needs; only reviews within them, about twice the sample, are brought together.
    """
    columns = ["language", "game_id", "review_id", "review_text", "is_positive"]
    fields = [field for c in columns for field in (F.col(c).isNull(), F.col(c))]
    drawn = reviews.select(
        *columns, F.shiftrightunsigned(F.xxhash64(F.lit(seed), *fields), 1).alias("draw"), F.xxhash64(*fields, F.lit(seed)).alias("tie"))
    digits = F.length(F.bin("draw"))
    counts = drawn.select("language", "draw", "tie").distinct().groupBy("language", digits.alias("digits")).agg(F.count(F.lit(1)).alias("n"))
    rising = Window.partitionBy("language").orderBy("digits").rowsBetween(Window.unboundedPreceding, 0)
    needed = counts.withColumn("reached", F.sum("n").over(rising)).groupBy(F.col("language").alias("of_language")).agg(
        F.coalesce(F.min(F.when(F.col("reached") >= per_language, F.col("digits"))), F.max("digits")).alias("enough"),
        F.sum("n").alias("language_reviews"))
    lowest = drawn.join(needed, F.col("language").eqNullSafe(F.col("of_language")) & (digits <= F.col("enough"))).dropDuplicates(
        ["language", "draw", "tie"])
    number = F.row_number().over(Window.partitionBy("language").orderBy("draw", "tie"))
    return lowest.withColumn("sample_no", number).where(F.col("sample_no") <= per_language).select(
        "language", "sample_no", "language_reviews", "game_id", "review_id", "review_text", "is_positive")
