SELECT 'scope' AS "check",
  CAST(count(DISTINCT sales_org) FILTER (WHERE sales_org <> '4100') + max(CASE WHEN sales_org IS NULL THEN 1 ELSE 0 END) AS DOUBLE) AS observed,
  count(DISTINCT sales_org) FILTER (WHERE sales_org <> '4100') + max(CASE WHEN sales_org IS NULL THEN 1 ELSE 0 END) = 0 AS passed
FROM ({_single_detail}) d
