-- Each visit to a page, numbered in the page's order.
SELECT *, row_number() OVER in_order AS place, lead(scraped_at) OVER in_order AS next_at
FROM (SELECT DISTINCT page_url, scraped_at, scrape_id FROM link_feed)
WINDOW in_order AS (PARTITION BY page_url ORDER BY scraped_at, scrape_id)
