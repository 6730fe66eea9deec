SELECT DISTINCT page_id, url AS page_url, captured_at, ${origin} AS base, html FROM page_captures
