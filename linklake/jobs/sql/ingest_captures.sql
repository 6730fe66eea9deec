WITH links AS (${page_links}), ${run}, lake AS (
  SELECT lake_path, coalesce(u.content, o.content) AS content, u.content IS NOT NULL AS written
  FROM lake_objects o
  FULL JOIN (SELECT 'raw/' || name AS lake_path, content FROM uploads) u USING (lake_path)
)
SELECT lake_path, octet_length(content) AS n_bytes, sha256(content) AS sha256, written FROM lake
