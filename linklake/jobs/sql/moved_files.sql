WITH current_links AS (
  SELECT * FROM link_feed QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY name)
)
SELECT id, name, l.url AS old_url, arg_min(c.url, (scrape_id, link_id)) AS new_url,
       scraped_at AS seen_at
FROM file_ledger l JOIN current_links c USING (name)
GROUP BY ALL HAVING NOT bool_or(c.url = l.url)
