SELECT (SELECT coalesce(max(id), 0) FROM file_ledger)
       + row_number() OVER (ORDER BY scrape_id, link_id) AS id, name, scrape_id, link_id
FROM (
  SELECT * FROM link_feed
  WHERE link_id BETWEEN 1 AND 1000 AND name NOT IN (SELECT name FROM file_ledger)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY scrape_id, link_id) = 1
)
