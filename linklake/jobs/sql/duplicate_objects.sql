SELECT lake_path, sha256(content) AS sha256, octet_length(content) AS n_bytes,
       count(*) OVER (PARTITION BY content) AS n_copies,
       first_value(lake_path) OVER (PARTITION BY content ORDER BY modified_at, lake_path)
         AS original_path,
       CASE WHEN lake_path = original_path THEN 0 ELSE n_bytes END AS wasted_bytes
FROM lake_objects QUALIFY n_copies > 1
