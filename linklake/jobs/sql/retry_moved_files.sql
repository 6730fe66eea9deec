WITH current_links AS (
  SELECT * FROM link_feed QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY name)
), retries AS (
  SELECT name, arg_min(c.url, (scrape_id, link_id)) AS url
  FROM (${failed_names}) f JOIN current_links c USING (name)
  GROUP BY name HAVING NOT bool_or(c.url = f.url)
)
${retried_ledger}
