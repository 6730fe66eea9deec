-- Publishing `ledger` from `staging`: each staged row's outcome, the objects, the final ledger.
outcomes AS (
  SELECT id, name, ledger.staging_path, content,
         CASE WHEN ledger.staging_path IS NULL OR NOT ${safe_name} THEN 'error'
              WHEN staging.staging_path IS NULL THEN 'missing'
              WHEN content IS NULL THEN 'error'
              ELSE 'uploaded' END AS outcome
  FROM ledger LEFT JOIN staging ON ledger.staging_path = staging.staging_path
  WHERE status = 'staged'
), uploads AS (
  SELECT name, staging_path, content FROM outcomes WHERE outcome = 'uploaded'
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1
), final_ledger AS (
  SELECT ledger.* REPLACE (
    coalesce(outcome, status) AS status,
    CASE WHEN outcome IS NULL THEN lake_path
         WHEN outcome = 'uploaded' THEN 'raw/' || name END AS lake_path)
  FROM ledger
  LEFT JOIN (SELECT name, arg_max(outcome, id) AS outcome FROM outcomes GROUP BY name) USING (name)
)
