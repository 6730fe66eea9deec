-- The host of `url`, as reports show it.
CASE WHEN contains(url, '://')
     THEN translate(regexp_extract(url, '://([^/:?#]*)', 1),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     ELSE '(none)' END
