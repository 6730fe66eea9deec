WITH retries AS (${failed_names})
${retried_ledger}
