SELECT DISTINCT file_id, sheet_no, sheet_name,
  CASE WHEN regexp_matches(sheet_name, '{QUARTER_STRICT}')
       THEN 'Q' || regexp_extract(sheet_name, '{QUARTER_STRICT}', 1) || '_'
            || regexp_extract(sheet_name, '{QUARTER_STRICT}', 2) END AS quarter
FROM card_sheets
