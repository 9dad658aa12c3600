WITH per AS (
  SELECT customer, quarter_year, count(*) FILTER (WHERE justification = 'Comply') AS comply, count(*) AS total,
         count(*) FILTER (WHERE justification = 'Comply') / count(*) AS rate
  FROM ({_all_quarters_detail}) d GROUP BY ALL
)
SELECT a.customer, a.quarter_year, a.comply, a.total, a.rate, a.rate - b.rate AS change
FROM per a LEFT JOIN per b
  ON a.customer IS NOT DISTINCT FROM b.customer
 AND b.quarter_year = CASE WHEN substr(a.quarter_year, 2, 1) = '1'
                           THEN 'Q4 ' || (CAST(substr(a.quarter_year, 4, 4) AS INTEGER) - 1)
                           ELSE 'Q' || (CAST(substr(a.quarter_year, 2, 1) AS INTEGER) - 1) || ' ' || substr(a.quarter_year, 4, 4) END
