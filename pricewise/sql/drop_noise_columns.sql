SELECT file_id,
  list_filter(header, lambda h: lower(regexp_replace(h, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) IN ('rsp ccbt', 'gap', 'promo mechanic')
                       OR starts_with(lower(regexp_replace(h, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), 'unnamed')
                       OR starts_with(h, '__UNNAMED__')) AS dropped,
  list_filter(header, lambda h: NOT (lower(regexp_replace(h, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) IN ('rsp ccbt', 'gap', 'promo mechanic')
                       OR starts_with(lower(regexp_replace(h, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), 'unnamed')
                       OR starts_with(h, '__UNNAMED__'))) AS kept
FROM workbook_files WHERE header IS NOT NULL
