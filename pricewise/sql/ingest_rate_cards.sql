WITH files AS (
  SELECT file_id FROM workbook_files
  WHERE contains(lower(file_name), 'fw rate card') AND NOT starts_with(file_name, '~$')
    AND regexp_matches(file_name, '(?i)\.(xlsx|xlsb|xls)$')
),
usable AS (
  SELECT DISTINCT file_id, sheet_no FROM card_cells
  WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29
),
sheets AS (
  SELECT DISTINCT s.file_id, s.sheet_no, s.sheet_name,
    CASE WHEN regexp_matches(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})')
         THEN 'Q' || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) || ' '
              || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) END AS quarter
  FROM card_sheets s JOIN files USING (file_id) JOIN usable USING (file_id, sheet_no)
)
SELECT c.file_id, c.sheet_no, s.sheet_name, s.quarter, c.row_no, c.col_no, c.cell_text, c.cell_num
FROM card_cells c JOIN sheets s USING (file_id, sheet_no)
