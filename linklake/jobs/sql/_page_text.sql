-- `body` as text. It is taken to be valid in its encoding.
CASE WHEN body = ''::BLOB THEN ''
     WHEN contains(lower(content_type), 'charset=iso-8859-1')
     THEN array_to_string(
       [chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(body), '..')], '')
     ELSE decode(body) END
