WITH links AS (${page_links}), ${run}
SELECT (SELECT count(*) FROM (${captured_links})) AS discovered,
       (SELECT count(body) FROM downloaded) AS downloaded,
       (SELECT count(*) FROM outcomes WHERE outcome = 'uploaded') AS uploaded
