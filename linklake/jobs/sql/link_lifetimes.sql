WITH offers AS (
  SELECT DISTINCT page_url, name, place, scraped_at, next_at
  FROM link_feed JOIN (${scrapes}) USING (page_url, scraped_at, scrape_id)
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY page_url, name ORDER BY place) AS missed
  FROM offers
)
SELECT page_url, name,
       (row_number() OVER (PARTITION BY page_url, name ORDER BY missed))::INT AS spell,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS n_scrapes,
       arg_max_null(next_at, place) AS gone_at
FROM runs GROUP BY page_url, name, missed
