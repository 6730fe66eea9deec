ledger AS (SELECT * FROM file_ledger), staging AS (SELECT * FROM staging_files), ${publish}
