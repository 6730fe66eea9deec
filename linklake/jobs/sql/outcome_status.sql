SELECT DISTINCT attempt_id, name,
       CASE WHEN error IS NULL AND step = 'download' THEN 'staged'
            WHEN error IS NULL THEN 'uploaded'
            WHEN error = 'not_found' AND step = 'upload' THEN 'missing'
            ELSE 'error' END AS status,
       CASE WHEN status = 'uploaded' THEN 'raw/' || name END AS lake_path
FROM transfer_log WHERE step IN ('download', 'upload')
