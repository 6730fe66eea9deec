WITH names AS (
  SELECT page_url, scraped_at, name,
         CASE WHEN bool_or(status = 'uploaded') THEN 'uploaded'
              WHEN bool_or(status = 'staged') THEN 'waiting'
              WHEN count(id) > 0 THEN 'stuck' ELSE 'unregistered' END AS class
  FROM (${latest_links}) LEFT JOIN file_ledger USING (name) GROUP BY ALL
)
SELECT page_url, scraped_at, count(*) AS offered,
       count(*) FILTER (class = 'uploaded') AS uploaded,
       count(*) FILTER (class = 'waiting') AS waiting,
       count(*) FILTER (class = 'stuck') AS stuck,
       count(*) FILTER (class = 'unregistered') AS unregistered,
       uploaded / offered AS coverage
FROM names GROUP BY page_url, scraped_at
