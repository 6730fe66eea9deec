WITH first_rows AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS n_rows FROM file_ledger
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1
), best_rows AS (
  SELECT * FROM file_ledger
  QUALIFY row_number() OVER (
    PARTITION BY name
    ORDER BY list_position(['uploaded', 'staged', 'missing', 'error'], status) NULLS LAST, id) = 1
)
SELECT f.id, name, f.url, f.download_date, b.status, b.staging_path, b.lake_path, n_rows
FROM first_rows f JOIN best_rows b USING (name)
