SELECT name, min(link_id) AS link_id, arg_min(page_url, (link_id, scrape_id)) AS page_url,
       arg_min(url, (link_id, scrape_id)) AS url, count(DISTINCT scrape_id) AS n_scrapes
FROM link_feed WHERE name NOT IN (SELECT name FROM file_ledger)
GROUP BY name HAVING NOT bool_or(link_id BETWEEN 1 AND 1000)
