WITH {_card_ctes}, {_valid_lines},
export AS (
  SELECT f.file_id, f.file_name FROM workbook_files f JOIN valid_files v USING (file_id)
  ORDER BY f.modified_at DESC, f.file_id DESC LIMIT 1
),
names AS (
  SELECT f.file_name || ' / ' || s.sheet_name AS card_source
  FROM card JOIN workbook_files f USING (file_id)
  JOIN (SELECT DISTINCT file_id, sheet_no, sheet_name FROM card_sheets) s USING (file_id, sheet_no)
)
SELECT 'by_period' AS profile, TIMESTAMP '2026-07-01 00:00:00' AS generated_at, 'HOME CARE' AS category_filter,
  coalesce((SELECT quarter_loose FROM card), '') AS quarter_filter, (SELECT file_name FROM export) AS export_source,
  (SELECT card_source FROM names) AS card_source, 0.5 AS tolerance,
  count(*) AS rows_in,
  count(*) FILTER (WHERE regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
                   AND ((SELECT quarter_loose FROM card) IS NULL OR quarter = (SELECT quarter_loose FROM card))) AS rows_out
FROM vlines_featured WHERE file_id = (SELECT file_id FROM export)
