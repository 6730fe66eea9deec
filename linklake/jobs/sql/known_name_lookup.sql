SELECT scrape_id, link_id, name, count(id) > 0 AS known, min(id) AS ledger_id
FROM link_feed LEFT JOIN file_ledger USING (name) GROUP BY ALL
