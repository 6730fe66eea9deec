-- The watched pages that can be fetched, with their settings.
SELECT watch_id, coalesce(start_id, 1) AS start_id, coalesce(end_id, 1000) AS end_id,
       coalesce(base_url, ${origin}) AS base, ${page_text} AS html
FROM watch_list JOIN (${downloads}) USING (url)
