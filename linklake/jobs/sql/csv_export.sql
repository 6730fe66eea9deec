SELECT id, concat(id, ',',
                  CASE WHEN regexp_matches(name, '[,"\r\n]')
                       THEN '"' || replace(name, '"', '""') || '"' ELSE name END,
                  ',', value) AS record
FROM export_rows
