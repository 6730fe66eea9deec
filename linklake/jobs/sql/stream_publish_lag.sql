WITH successes AS (SELECT DISTINCT * FROM transfer_log WHERE error IS NULL AND name IS NOT NULL)
SELECT d.attempt_id AS download_id, d.name, d.started_at AS downloaded_at,
       u.attempt_id AS upload_id,
       (epoch_us(u.started_at) - epoch_us(d.started_at)) // 1000000 AS lag_seconds
FROM successes d
LEFT JOIN successes u ON u.name = d.name AND u.step = 'upload'
                     AND u.started_at BETWEEN d.started_at AND d.started_at + INTERVAL 24 HOUR
WHERE d.step = 'download'
QUALIFY row_number() OVER (PARTITION BY d.attempt_id ORDER BY u.started_at, u.attempt_id) = 1
