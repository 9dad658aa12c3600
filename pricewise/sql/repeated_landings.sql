SELECT file_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS source_rows,
  count(*) FILTER (WHERE n > 1) AS repeated, CAST(sum(n) - count(*) AS BIGINT) AS extra
FROM (SELECT file_id, row_no, count(*) AS n FROM promo_lines GROUP BY ALL)
GROUP BY file_id
