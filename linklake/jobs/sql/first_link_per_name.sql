WITH source_pages AS (SELECT page_id, ${origin} AS base, html FROM pages WHERE url IS NOT NULL)
SELECT page_id, link_id, name, url FROM (${links}) WHERE link_id BETWEEN 1 AND 1000
QUALIFY row_number() OVER (PARTITION BY name ORDER BY page_id, link_id) = 1
