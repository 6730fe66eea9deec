SELECT name, scrape_id, link_id, url FROM link_feed WHERE link_id BETWEEN 1 AND 1000
QUALIFY row_number() OVER (PARTITION BY name ORDER BY scrape_id, link_id) = 1
