SELECT staging_path,
       CASE WHEN count(id) = 0 THEN 'keep_orphan'
            WHEN bool_or(status IS DISTINCT FROM 'uploaded') THEN 'keep_unpublished'
            WHEN bool_and(coalesce(o.content = s.content, false)) THEN 'remove'
            ELSE 'keep_unverified' END AS decision,
       CASE WHEN decision = 'remove' THEN max(octet_length(s.content)) ELSE 0 END AS freed_bytes
FROM staging_files s
LEFT JOIN file_ledger USING (staging_path) LEFT JOIN lake_objects o USING (lake_path)
GROUP BY staging_path
