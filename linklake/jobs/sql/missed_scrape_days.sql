WITH covered AS (
  SELECT DISTINCT page_url, scraped_at::DATE AS d FROM link_feed
), missed AS (
  SELECT page_url,
         unnest(generate_series(min(d), (SELECT max(d) FROM covered), INTERVAL 1 DAY))::DATE AS d
  FROM covered GROUP BY page_url
  EXCEPT SELECT * FROM covered
), runs AS (
  SELECT *, d - (row_number() OVER (PARTITION BY page_url ORDER BY d))::INT AS run FROM missed
)
SELECT page_url, min(d) AS gap_start, max(d) AS gap_end, count(*)::INT AS n_days,
       max(d) = (SELECT max(d) FROM covered) AS ongoing
FROM runs GROUP BY page_url, run
