WITH d AS (
  SELECT file_id, row_no,
    date_diff('day', CAST(instore_start AS DATE), CAST(instore_end AS DATE)) AS dd,
    floor(date_diff('microsecond', instore_start, instore_end) / 86400000000.0) AS ed
  FROM (SELECT DISTINCT file_id, row_no, instore_start, instore_end FROM promo_lines)
)
SELECT file_id, row_no,
  CASE WHEN dd <= 10 THEN 'Weekly' WHEN dd <= 17 THEN 'Bi-weekly' WHEN dd <= 25 THEN 'Tri-weekly'
       WHEN dd IS NOT NULL THEN 'Monthly' END AS period,
  CASE WHEN ed <= 10 THEN 'Weekly' WHEN ed <= 17 THEN 'Bi-weekly' WHEN ed <= 25 THEN 'Tri-weekly'
       WHEN ed IS NOT NULL THEN 'Monthly' ELSE '' END AS period_elapsed
FROM d
