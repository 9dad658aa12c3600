SELECT 'readback' AS "check", CAST(count(*) AS DOUBLE) AS observed, count(*) > 0 AS passed
FROM ({_period_detail}) d
