WITH sightings AS (
  SELECT DISTINCT site, page_url, name, scraped_at::DATE AS day,
         unnest([1, 2, 7, 15, 30]) AS interval_days
  FROM link_feed
), periods AS (
  SELECT *, (day - min(day) OVER page) // interval_days AS period,
         day = max(day) OVER page AS is_last
  FROM sightings WINDOW page AS (PARTITION BY site, page_url)
), visits AS (
  SELECT *, day = min(day) OVER (PARTITION BY site, page_url, interval_days, period) AS is_visit
  FROM periods
), offers AS (
  SELECT site, page_url, name, interval_days, bool_or(is_last) AS still_offered,
         min(day) FILTER (is_visit) - min(day) AS delay
  FROM visits GROUP BY ALL
)
SELECT site, interval_days, count(*) AS n_offers,
       count(*) FILTER (delay IS NULL AND NOT still_offered) AS n_missed,
       count(*) FILTER (delay IS NULL AND still_offered) AS n_waiting,
       avg(delay) AS mean_delay_days
FROM offers GROUP BY ALL
