SELECT l.* REPLACE (
         CASE WHEN seq IS NULL THEN l.status ELSE u.status END AS status,
         CASE WHEN seq IS NULL THEN l.lake_path ELSE u.lake_path END AS lake_path),
       seq AS last_seq
FROM file_ledger l LEFT JOIN (
  SELECT * FROM status_updates QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1
) u USING (name)
