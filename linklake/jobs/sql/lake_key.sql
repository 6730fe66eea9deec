SELECT id, name, CASE WHEN ${safe_name} THEN 'raw/' || name END AS lake_path
FROM file_ledger WHERE status = 'staged'
