-- The links of each page's last scrape.
SELECT DISTINCT * FROM link_feed
QUALIFY rank() OVER (PARTITION BY page_url ORDER BY scraped_at DESC, scrape_id DESC) = 1
