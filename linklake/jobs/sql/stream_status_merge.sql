${updated_ledger}
