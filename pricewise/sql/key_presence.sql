WITH {_manual_keys}
SELECT l.file_id, l.row_no,
  CASE WHEN l.pg IS NULL OR l.pg NOT IN (SELECT pg FROM keys_b) THEN 'NOT FOUND'
       WHEN EXISTS (SELECT 1 FROM token_periods t WHERE t.pg = l.pg AND t.period = l.period) THEN 'RATES'
       ELSE 'FOUND' END AS status
FROM vlines_featured l
