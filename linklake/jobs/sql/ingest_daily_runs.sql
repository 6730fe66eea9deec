WITH days AS (
  SELECT scraped_at::DATE AS run_date, count(DISTINCT (scrape_id, link_id)) AS discovered
  FROM link_feed GROUP BY ALL
), new_names AS (
  SELECT scraped_at::DATE AS run_date, name,
         ${safe_name} AND url IN (SELECT url FROM (${downloads})) AS came
  FROM link_feed
  WHERE link_id BETWEEN 1 AND 1000 AND name NOT IN (SELECT name FROM file_ledger)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY run_date, scrape_id, link_id) = 1
), first_staging AS (
  SELECT staging_path FROM staging_files WHERE content IS NOT NULL
  UNION
  SELECT 'staging/' || name FROM new_names
  WHERE came AND run_date = (SELECT min(run_date) FROM days)
), old_backlog AS (
  SELECT count(*) AS n FROM file_ledger
  WHERE status = 'staged' AND ${safe_name} AND staging_path IN (SELECT * FROM first_staging)
)
SELECT run_date, discovered, count(name) AS registered, count(name) FILTER (came) AS downloaded,
       downloaded + CASE WHEN run_date = (SELECT min(run_date) FROM days)
                         THEN (SELECT n FROM old_backlog) ELSE 0 END AS uploaded
FROM days LEFT JOIN new_names USING (run_date)
GROUP BY run_date, discovered
