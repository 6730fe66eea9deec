WITH ${publish_backlog}
SELECT * FROM final_ledger
