-- Each staged row with each rule that selects it.
SELECT rule_id, id, name, staging_path
FROM file_ledger JOIN publish_rules ON regexp_full_match(name, '(?s)' || array_to_string([
  CASE token WHEN '%' THEN '.*' WHEN '_' THEN '.' ELSE regexp_escape(token[-1]) END
  FOR token IN regexp_extract_all(coalesce(name_prefix, '') || '%', '(?s)\\?.')], ''))
WHERE status = 'staged'
