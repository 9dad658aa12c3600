-- Sheet of the latest quarter in every rate-card workbook.
WITH q AS (
  SELECT DISTINCT s.file_id, s.sheet_no, s.sheet_name,
    CAST(regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 2) AS INTEGER) AS y,
    CAST(regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 1) AS INTEGER) AS qn
  FROM card_sheets s JOIN workbook_files f USING (file_id)
  WHERE contains(lower(f.file_name), 'fw rate card')
    AND regexp_matches(s.sheet_name, '{QUARTER_STRICT}')
)
SELECT file_id, sheet_no, sheet_name, 'Q' || qn || '_' || y AS quarter
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY y DESC, qn DESC, sheet_no) AS k FROM q)
WHERE k = 1
