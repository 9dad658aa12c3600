WITH d AS (SELECT * FROM ({_period_detail}) x),
q AS (SELECT coalesce(max(quarter_year), 'AllQ') AS quarter FROM d),
counts AS (
  SELECT 'detail' AS table_name, count(*) AS row_count FROM d
  UNION ALL SELECT 'summary', count(*) FROM (SELECT DISTINCT customer, brand, period FROM d)
  UNION ALL SELECT 'metadata', 1
)
SELECT 'by_period' AS profile, q.quarter, day.run_date, c.table_name, c.row_count
FROM counts c, q, (VALUES (DATE '2026-07-01'), (DATE '2026-07-02')) AS day(run_date)
