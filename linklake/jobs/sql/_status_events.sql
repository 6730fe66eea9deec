-- Each registered name's first ledger row, with a null `seq`, and its updates.
(SELECT name, NULL::BIGINT AS seq, status, lake_path, download_date AS valid_from FROM file_ledger
 QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1)
UNION
SELECT name, seq, status, lake_path, issued_at FROM status_updates
WHERE name IN (SELECT name FROM file_ledger)
