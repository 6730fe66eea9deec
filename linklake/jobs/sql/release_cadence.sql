WITH scraped AS (
  SELECT page_url, count(DISTINCT scraped_at::DATE) AS scraped_days,
         min(scraped_at::DATE) AS first_day
  FROM link_feed GROUP BY page_url
), debuts AS (
  SELECT page_url, name, min(scraped_at::DATE) AS debut FROM link_feed GROUP BY ALL
), releases AS (
  SELECT page_url, debut, count(*) AS n_names,
         debut - lag(debut) OVER (PARTITION BY page_url ORDER BY debut) AS gap
  FROM debuts JOIN scraped USING (page_url) WHERE debut > first_day GROUP BY page_url, debut
)
SELECT page_url, scraped_days, count(debut) AS release_days,
       coalesce(sum(n_names), 0)::BIGINT AS new_names, max(debut) AS last_release,
       median(gap)::DOUBLE AS median_gap_days
FROM scraped LEFT JOIN releases USING (page_url) GROUP BY ALL
