WITH source_pages AS MATERIALIZED (${watched_pages}), links AS (
  SELECT name, url, (watch_id, link_id) AS place FROM (${links})
  WHERE link_id BETWEEN start_id AND end_id
), ${run}
SELECT * FROM final_ledger
