WITH p AS (SELECT DISTINCT * FROM published_verdicts),
runs AS (
  SELECT *, lag(run_date) OVER (PARTITION BY profile, quarter ORDER BY run_date) AS previous_run
  FROM (SELECT DISTINCT profile, quarter, run_date FROM p)
)
SELECT a.profile, a.quarter, a.run_date, a.file_id, a.row_no, r.previous_run,
  b.justification AS verdict_before, a.justification AS verdict_after, b.final_rsp AS price_before,
  a.final_rsp AS price_after, b.rate_number AS rates_before, a.rate_number AS rates_after
FROM p a
JOIN runs r ON r.profile = a.profile AND r.quarter = a.quarter AND r.run_date = a.run_date
JOIN p b ON b.profile = a.profile AND b.quarter = a.quarter AND b.run_date = r.previous_run
        AND b.file_id = a.file_id AND b.row_no = a.row_no
WHERE a.justification <> b.justification
