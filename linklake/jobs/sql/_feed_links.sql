-- The scraped links within the collected range, with their place in the order of registration.
SELECT DISTINCT name, url, (scrape_id, link_id) AS place
FROM link_feed WHERE link_id BETWEEN 1 AND 1000
