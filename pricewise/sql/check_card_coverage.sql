SELECT 'card_coverage' AS "check", s AS observed, s < 0.95 AS passed
FROM (SELECT count(*) FILTER (WHERE justification = 'NO rate card available') / greatest(count(*), 1) AS s
      FROM ({_single_detail}) d)
