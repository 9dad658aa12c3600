SELECT file_id, row_no,
  'Q' || quarter(instore_start) || ' ' || lpad(CAST(year(instore_start) AS VARCHAR), 4, '0') AS spaced,
  'Q' || quarter(instore_start) || '_' || lpad(CAST(year(instore_start) AS VARCHAR), 4, '0') AS underscored
FROM (SELECT DISTINCT file_id, row_no, instore_start FROM promo_lines)
