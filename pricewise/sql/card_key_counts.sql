WITH {_card_shape},
per_key AS (SELECT file_id, sheet_no, product_group, count(*) AS n FROM rows_all GROUP BY ALL),
per_sheet AS (
  SELECT file_id, sheet_no, CAST(sum(n) AS BIGINT) AS keyed_rows, count(*) AS distinct_keys,
         count(*) FILTER (WHERE n > 1) AS repeated_keys
  FROM per_key GROUP BY ALL
)
SELECT h.file_id, h.sheet_no, coalesce(keyed_rows, 0) AS keyed_rows, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(repeated_keys, 0) AS repeated_keys
FROM hdr_all h LEFT JOIN per_sheet USING (file_id, sheet_no)
