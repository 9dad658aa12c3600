-- Period rules against the sheet of the default card workbook naming each line's quarter.
WITH {_all_sheet_index}, {_card_ctes}, {_valid_lines},
sheetq AS (
  SELECT quarter, min(sheet_no) AS card_sheet FROM (
    SELECT DISTINCT sheet_no,
      CASE WHEN regexp_matches(sheet_name, 'Q\s*([0-9]).*?([0-9]{4})')
           THEN 'Q' || regexp_extract(sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) || ' '
                || regexp_extract(sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) END AS quarter
    FROM card_sheets WHERE file_id = (SELECT file_id FROM card))
  WHERE quarter IS NOT NULL GROUP BY quarter
),
aq AS (
  SELECT l.*, s.card_sheet, i.rates,
    nullif(array_to_string(list_transform(i.rates, lambda t: coalesce(t.text, regexp_replace(CAST(t.num AS VARCHAR), '\.0$', ''))), '/'), '') AS rate_number,
    coalesce(len(list_filter(i.rates, lambda t: t.num IS NOT NULL AND abs(t.num - l.listed) <= 0.5)) > 0, false) AS matched
  FROM vlines_featured l
  LEFT JOIN sheetq s ON s.quarter = l.quarter
  LEFT JOIN idx_all i ON i.file_id = (SELECT file_id FROM card) AND i.sheet_no = s.card_sheet
                     AND i.pg = l.pg AND i.period = l.period
  WHERE regexp_replace(l.category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
)
SELECT file_id, row_no, customer, card_sheet, quarter AS quarter_year, period, listed AS final_rsp, rate_number,
  CASE WHEN card_sheet IS NULL OR rate_number IS NULL THEN 'NO rate card available'
       WHEN listed IS NULL THEN 'Missing Final_Rsp'
       WHEN matched THEN 'Comply' ELSE 'Not Comply' END AS justification
FROM aq
