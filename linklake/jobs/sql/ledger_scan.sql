SELECT * FROM file_ledger
