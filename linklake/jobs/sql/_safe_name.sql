-- Whether `name` can be a file name.
(NOT (name IN ('', '.', '..') OR contains(name, '/') OR contains(name, '\')
      OR contains(name, chr(0)) OR strlen(name) > 255))
