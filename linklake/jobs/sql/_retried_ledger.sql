-- The ledger after each `name` of `retries` was downloaded from its `url`.
SELECT id, name, url, download_date,
       CASE WHEN came THEN 'staged' WHEN NOT came THEN 'error' ELSE status END AS status,
       CASE WHEN came THEN 'staging/' || name ELSE staging_path END AS staging_path,
       CASE WHEN came IS NULL THEN lake_path END AS lake_path,
       came IS NOT NULL AS retried
FROM file_ledger
LEFT JOIN (SELECT name, url IN (SELECT url FROM (${downloads})) AS came FROM retries) USING (name)
