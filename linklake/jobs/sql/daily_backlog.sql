WITH days AS (
  SELECT unnest(generate_series(min(issued_at)::DATE, max(issued_at)::DATE, INTERVAL 1 DAY))::DATE
           AS as_of
  FROM status_updates
), updated AS (
  SELECT as_of, name, arg_max(status, seq) AS status
  FROM days JOIN status_updates ON issued_at::DATE <= as_of GROUP BY ALL
)
SELECT as_of, coalesce(u.status, l.status, '(none)') AS status, count(*) AS n_files,
       (as_of - min(download_date)::DATE)::INT AS oldest_days
FROM days JOIN file_ledger l ON download_date::DATE <= as_of LEFT JOIN updated u USING (as_of, name)
GROUP BY 1, 2
