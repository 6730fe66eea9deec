SELECT name, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       arg_min(url, (scraped_at, scrape_id, link_id)) AS first_url,
       arg_max(url, (scraped_at, scrape_id, link_id)) AS last_url
FROM link_feed GROUP BY name
