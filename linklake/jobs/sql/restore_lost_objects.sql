WITH lost AS (
  SELECT lake_path, id AS ledger_id, staging_path FROM file_ledger
  WHERE status = 'uploaded' AND lake_path IS NOT NULL
    AND lake_path NOT IN (SELECT lake_path FROM lake_objects)
  QUALIFY row_number() OVER (PARTITION BY lake_path ORDER BY id) = 1
)
SELECT lost.*, content IS NOT NULL AND ${fit_key} AS restored,
       if(restored, octet_length(content), NULL) AS n_bytes,
       if(restored, sha256(content), NULL) AS sha256
FROM lost LEFT JOIN staging_files USING (staging_path)
