WITH {_card_shape}, {_valid_lines},
sheets AS (
  SELECT DISTINCT s.file_id, s.sheet_no,
    'Q' || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) || ' '
        || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) AS quarter
  FROM card_sheets s JOIN workbook_files f USING (file_id) JOIN hdr_all h USING (file_id, sheet_no)
  WHERE contains(lower(f.file_name), 'fw rate card') AND regexp_matches(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})')
),
keys AS (SELECT DISTINCT file_id, sheet_no, product_group AS pg FROM rows_all),
promoted AS (SELECT DISTINCT quarter, pg FROM vlines_featured WHERE quarter IS NOT NULL AND pg IS NOT NULL)
SELECT s.file_id, s.sheet_no, s.quarter, count(*) AS groups_promoted,
  count(k.pg) AS groups_carried, count(k.pg) / count(*) AS share
FROM promoted p JOIN sheets s USING (quarter)
LEFT JOIN keys k ON k.file_id = s.file_id AND k.sheet_no = s.sheet_no AND k.pg = p.pg
GROUP BY ALL
