-- `label` without Unicode white space at its ends.
regexp_replace(label, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
