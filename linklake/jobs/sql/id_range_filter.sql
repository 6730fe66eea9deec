SELECT scrape_id, link_id, name, url FROM link_feed WHERE link_id BETWEEN 1 AND 1000
