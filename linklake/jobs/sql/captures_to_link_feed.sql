SELECT page_id AS scrape_id, link_id, name, url, site, page_url, captured_at AS scraped_at
FROM (${captured_links})
JOIN (SELECT DISTINCT page_id, ${host} AS site FROM page_captures) USING (page_id)
