WITH RECURSIVE html_bodies AS MATERIALIZED (
  SELECT * FROM (${downloads}) WHERE starts_with(lower(content_type), 'text/html')
), source_pages AS MATERIALIZED (
  SELECT url AS page_url, ${origin} AS base, ${page_text} AS html FROM html_bodies
), links AS MATERIALIZED (
  SELECT page_url, url FROM (${links})
), levels (depth, frontier, seen) AS (
  SELECT 0, list(page_url), list(page_url)
  FROM source_pages WHERE page_url IN (SELECT url FROM watch_list)
  UNION ALL
  SELECT depth + 1, found, seen || found FROM (
    SELECT depth, seen, (
      SELECT list(DISTINCT url) FROM links
      WHERE list_contains(frontier, page_url) AND NOT list_contains(seen, url)
        AND url IN (SELECT page_url FROM source_pages)) AS found
    FROM levels)
  WHERE found IS NOT NULL
)
SELECT reached.url, depth, count(links.url) AS n_links
FROM (SELECT unnest(frontier) AS url, depth FROM levels) reached
LEFT JOIN links ON links.page_url = reached.url
GROUP BY ALL
