WITH t AS (
  SELECT file_id, row_no, upper(description) AS u,
    CASE WHEN contains(upper(description), 'BOGO') THEN 'BOGO' WHEN contains(upper(description), '2F1') THEN '2F1'
         WHEN contains(upper(description), 'LAKSUE') THEN 'LAKSUE' WHEN contains(upper(description), '_PO') THEN 'PO' END AS promo_type
  FROM (SELECT DISTINCT file_id, row_no, description FROM promo_lines)
)
SELECT file_id, row_no, promo_type,
  CASE WHEN promo_type = 'LAKSUE'
       THEN TRY_CAST(nullif(regexp_extract(u, 'LAKSUE\s*_?\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE)
       WHEN promo_type IN ('PO', '2F1')
       THEN coalesce(TRY_CAST(nullif(regexp_extract(u, '2F1\s*_?\s*PO\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE),
                     TRY_CAST(nullif(regexp_extract(u, '_PO\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE),
                     TRY_CAST(nullif(regexp_extract(u, '(?:^|[^\p{L}\p{N}_])PO\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE))
       END AS price
FROM t
