SELECT lake_path,
       MAP {'zip': 'zip', 'xlsx': 'zip', 'docx': 'zip', 'pdf': 'pdf', 'gz': 'gzip', 'htm': 'html',
            'html': 'html', 'csv': 'other', 'txt': 'other'
       }[lower(regexp_extract(lake_path, '\.([A-Za-z]+)\z', 1))] AS promised,
       CASE WHEN content = ''::BLOB THEN 'empty'
            WHEN hex(content[1:4]) IN ('504B0304', '504B0506', '504B0708') THEN 'zip'
            WHEN content[1:5] = '%PDF-'::BLOB THEN 'pdf'
            WHEN content[1:2] = '\x1F\x8B'::BLOB THEN 'gzip'
            WHEN regexp_matches(content::VARCHAR,
              '(?i)^(\\xEF\\xBB\\xBF)?( |\\x0[9A-D]|<\?xml[^>]*>|<!--([^-]|-[^-])*-->)*'
              || '<(!doctype( |\\x0[9A-D])+html|html|head|body)\b')
            THEN 'html'
            ELSE 'other' END AS found,
       octet_length(content) AS n_bytes
FROM lake_objects WHERE promised <> found
