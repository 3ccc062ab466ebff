-- Positive and negative reviews per language and word.
WITH r AS (SELECT unnest(review_data.reviews) AS r FROM app_crawl),
w AS (
    SELECT r.language AS language, r.voted_up AS positive,
           unnest(list_distinct(regexp_extract_all(lower(r.review), '[^ \t\n\r]+'))) AS word
    FROM r WHERE r.review IS NOT NULL AND r.voted_up IS NOT NULL
)
SELECT language, word, COUNT(*) FILTER (positive) AS positive_reviews, COUNT(*) FILTER (NOT positive) AS negative_reviews,
       COUNT(*) FILTER (positive) / COUNT(*) AS positive_share
FROM w GROUP BY 1, 2
