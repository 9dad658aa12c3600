WITH latest AS ({_latest}),
sheets AS (
  SELECT DISTINCT s.file_id, s.sheet_no, s.sheet_name, lower(regexp_replace(s.sheet_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS name
  FROM card_sheets s JOIN workbook_files f USING (file_id)
  WHERE contains(lower(f.file_name), 'fw rate card')
),
meant AS (
  SELECT s.file_id, '2' AS choice, s.sheet_no = 2 AS hit, s.sheet_no, s.sheet_name FROM sheets s
  UNION ALL
  SELECT s.file_id, 'q3', s.name = 'q3' OR (contains(s.name, 'q3') AND NOT EXISTS (
      SELECT 1 FROM sheets o WHERE o.file_id = s.file_id AND o.name = 'q3')), s.sheet_no, s.sheet_name FROM sheets s
  UNION ALL
  SELECT s.file_id, 'latest', coalesce(s.sheet_no = l.sheet_no, false), s.sheet_no, s.sheet_name
  FROM sheets s LEFT JOIN latest l USING (file_id)
)
SELECT file_id, choice, count(*) FILTER (hit) AS matches,
  CASE WHEN count(*) FILTER (hit) = 1 THEN min(sheet_no) FILTER (hit) END AS sheet_no,
  CASE WHEN count(*) FILTER (hit) = 1 THEN min(sheet_name) FILTER (hit) END AS sheet_name
FROM meant GROUP BY file_id, choice
