WITH links AS (${page_links}), ${run}
SELECT * FROM final_ledger
