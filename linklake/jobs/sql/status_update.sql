SELECT * EXCLUDE (last_seq) FROM (${updated_ledger})
