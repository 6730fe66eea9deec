-- The safe names that failed and are neither staged nor uploaded, with their first address.
SELECT name, arg_min(url, id) AS url FROM file_ledger WHERE ${safe_name} GROUP BY name
HAVING bool_or(status IN ('error', 'missing')) AND NOT bool_or(status IN ('staged', 'uploaded'))
