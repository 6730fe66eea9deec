WITH links AS (${page_links}), file_ledger AS (SELECT 0::BIGINT AS id, '' AS name WHERE false)
SELECT * FROM (${registered})
