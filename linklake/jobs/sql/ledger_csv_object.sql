SELECT id, nullif(name, '') AS name, nullif(url, '') AS url, download_date,
       nullif(status, '') AS status, nullif(staging_path, '') AS staging_path,
       nullif(lake_path, '') AS lake_path
FROM file_ledger
