-- The same rows after their downloads, with the `body` that was staged.
SELECT r.* REPLACE (CASE WHEN body IS NULL THEN 'error' ELSE 'staged' END AS status), body
FROM (${registered}) r LEFT JOIN (${downloads}) d ON r.url = d.url AND r.status = 'staged'
