SELECT name, page_id, link_id, url, count(*) OVER (PARTITION BY name) AS n_links
FROM (${captured_links})
WHERE link_id BETWEEN 1 AND 1000 AND name NOT IN (SELECT name FROM file_ledger)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY page_id, link_id) = 1
