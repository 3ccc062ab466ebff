-- One row per successfully fetched, named game record.
SELECT appid AS game_id, name_from_applist,
       app_details.fetched_at AT TIME ZONE 'UTC' AS fetched_at, app_details.success AS api_success,
       app_details.data.name AS game_title, app_details.data.type AS app_type,
       app_details.data.is_free AS is_free,
       app_details.data.short_description AS short_description,
       COALESCE(app_details.data.price_overview.final / 100.0, 0.0)::DOUBLE AS price_value,
       app_details.data.release_date.date AS release_date_text,
       app_details.data.recommendations.total AS recommendations_count,
       app_details.data.required_age AS required_age,
       COALESCE(list_transform(app_details.data.genres, lambda g: g.description), [])::VARCHAR[] AS genres,
       COALESCE(list_transform(app_details.data.categories, lambda c: c.description), [])::VARCHAR[] AS categories
FROM app_crawl
WHERE appid IS NOT NULL AND app_details.success AND app_details.data.name IS NOT NULL
