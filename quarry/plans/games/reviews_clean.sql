-- One row per review element, batch summary repeated on each.
SELECT appid AS game_id,
       review_data.query_summary.total_reviews AS batch_total_reviews,
       review_data.query_summary.total_positive AS batch_total_positive,
       review_data.query_summary.review_score_desc AS batch_score_desc,
       r.recommendationid AS review_id, r.review AS review_text,
       to_timestamp(r.timestamp_created) AT TIME ZONE 'UTC' AS created_at,
       to_timestamp(r.timestamp_updated) AT TIME ZONE 'UTC' AS updated_at,
       r.voted_up AS is_positive, r.language AS language,
       r.author.steamid AS author_steam_id,
       r.author.num_games_owned AS author_games_count,
       r.author.num_reviews AS author_reviews_count
FROM (SELECT appid, review_data, unnest(review_data.reviews) AS r FROM app_crawl)
