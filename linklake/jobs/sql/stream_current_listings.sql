SELECT page_url, link_id, page_id, captured_at, name, url FROM (${captured_links})
WHERE page_id IN (
  SELECT arg_max(page_id, (captured_at, page_id)) FROM page_captures
  WHERE html IS NOT NULL GROUP BY url)
