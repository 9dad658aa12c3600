-- Default card sheet: the usable sheet of a rate-card workbook whose quarter holds the
-- most HOME CARE lines; its cells.  CTE list shared by several statements.
valid AS (
  SELECT file_id, list_contains(header, 'RSP Promo') AS from_rsp
  FROM workbook_files
  WHERE header IS NOT NULL
    AND list_contains(header, 'PromoGroupProductDesc') AND list_contains(header, 'Instore_Start')
    AND list_contains(header, 'Instore_End') AND list_contains(header, 'TPM_InvestmentDescription')
    AND (list_contains(header, 'RSP Promo') OR list_contains(header, 'WPRM'))
),
card_files AS (
  SELECT file_id, file_name FROM workbook_files
  WHERE regexp_matches(file_name, '(?i)\.(xlsx|xlsb|xls)$') AND NOT starts_with(file_name, '~$')
    AND NOT starts_with(file_name, 'TPM_FW_Compliance_Output') AND NOT starts_with(file_name, 'FW_Compliance_')
    AND contains(lower(file_name), 'fw rate card')
),
headed AS (
  SELECT file_id, sheet_no FROM card_cells
  WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29
  GROUP BY ALL
),
per_quarter AS (
  SELECT 'Q' || quarter(instore_start) || ' ' || lpad(CAST(year(instore_start) AS VARCHAR), 4, '0') AS q, count(*) AS n
  FROM promo_lines
  WHERE regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
  GROUP BY ALL
),
cands AS (
  SELECT s.file_id, s.sheet_no,
    CASE WHEN regexp_matches(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})')
         THEN 'Q' || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) || ' '
              || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) END AS quarter_loose,
    regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) AS y,
    regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) AS qn
  FROM (SELECT DISTINCT file_id, sheet_no, sheet_name FROM card_sheets) s
  JOIN card_files USING (file_id) JOIN headed USING (file_id, sheet_no)
),
card AS (
  SELECT c.* FROM cands c LEFT JOIN per_quarter p ON p.q = c.quarter_loose
  ORDER BY p.n DESC NULLS LAST, c.quarter_loose IS NULL, c.y DESC, c.qn DESC, c.file_id DESC, c.sheet_no
  LIMIT 1
),
cells AS (
  SELECT c.* FROM card_cells c JOIN card USING (file_id, sheet_no)
)
