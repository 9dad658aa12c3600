WITH d AS ({_single_detail}),
rows_of AS (
  WITH {_valid_lines}
  SELECT file_id, count(*) AS rows_in, count(*) FILTER (regexp_replace(sales_org, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '4100') AS rows_kept
  FROM vlines GROUP BY file_id
),
used AS ({_single_sheet})
SELECT r.file_id, r.rows_in, r.rows_kept, r.rows_in - r.rows_kept AS rows_removed, count(d.file_id) AS rows_out,
  any_value(used.sheet_name) AS sheet_used, any_value(used.quarter) AS quarter_used,
  count(*) FILTER (d.justification = 'Comply') AS comply,
  count(*) FILTER (d.justification = 'NOT Comply') AS not_comply,
  count(*) FILTER (d.justification = '⚠ Quarter mismatch') AS quarter_mismatch,
  count(*) FILTER (d.justification = 'NO rate card available') AS no_rate_card,
  count(*) FILTER (d.justification = 'Missing Final_Rsp') AS missing_price
FROM rows_of r CROSS JOIN used LEFT JOIN d USING (file_id)
GROUP BY r.file_id, r.rows_in, r.rows_kept
