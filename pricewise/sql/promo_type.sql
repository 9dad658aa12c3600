SELECT file_id, row_no,
  CASE WHEN contains(upper(description), 'BOGO') THEN 'BOGO' WHEN contains(upper(description), '2F1') THEN '2F1'
       WHEN contains(upper(description), 'LAKSUE') THEN 'LAKSUE' WHEN contains(upper(description), '_PO') THEN 'PO' END AS promo_type
FROM (SELECT DISTINCT file_id, row_no, description FROM promo_lines)
