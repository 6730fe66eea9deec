WITH scrapes AS (${scrapes}), offers AS (
  SELECT page_url, place, name, arg_min(url, link_id) AS url
  FROM link_feed JOIN scrapes USING (page_url, scraped_at, scrape_id) GROUP BY ALL
), compared AS (
  SELECT * FROM (SELECT page_url, place + 1 AS place, name, url AS old_url FROM offers)
  FULL JOIN (SELECT page_url, place, name, url AS new_url FROM offers) USING (page_url, place, name)
)
SELECT page_url, scraped_at, scrape_id, name,
       CASE WHEN old_url IS NULL THEN 'added' WHEN new_url IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       old_url, new_url
FROM compared JOIN scrapes USING (page_url, place)
WHERE place > 1 AND old_url IS DISTINCT FROM new_url
