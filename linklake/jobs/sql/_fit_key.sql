-- Whether a folder can hold a file at `lake_path`.
(NOT (regexp_matches(lake_path, '(^|/)\.{0,2}(/|\z)|\x00')
      OR list_max([strlen(part) FOR part IN string_split(lake_path, '/')]) > 255))
