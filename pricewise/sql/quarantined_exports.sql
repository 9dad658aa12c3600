WITH h AS (
  SELECT file_id, file_name,
    list_filter(['PromoGroupProductDesc', 'Instore_Start', 'Instore_End', 'TPM_InvestmentDescription', 'RSP Promo'],
      lambda r: NOT list_contains(CASE WHEN list_contains(header, 'RSP Promo') THEN header
             ELSE list_transform(header, lambda x: CASE WHEN x = 'WPRM' THEN 'RSP Promo' ELSE x END) END, r)) AS missing
  FROM workbook_files WHERE header IS NOT NULL
)
SELECT h.file_id, h.file_name, h.missing, coalesce(n.rows_held, 0) AS rows_held
FROM h LEFT JOIN (SELECT file_id, count(*) AS rows_held FROM promo_lines GROUP BY ALL) n USING (file_id)
WHERE len(h.missing) > 0
