WITH links AS (${feed_links})
SELECT *, false AS is_new FROM file_ledger UNION ALL SELECT *, true FROM (${registered})
