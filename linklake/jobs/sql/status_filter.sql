SELECT * FROM file_ledger WHERE status = 'staged'
