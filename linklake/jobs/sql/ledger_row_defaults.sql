WITH links AS (${feed_links}), file_ledger AS (SELECT 0::BIGINT AS id, '' AS name WHERE false)
SELECT * EXCLUDE (id) FROM (${registered})
