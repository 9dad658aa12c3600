SELECT file_id, row_no, CAST(instore_start AS DATE) AS start_date, CAST(instore_end AS DATE) AS end_date,
       instore_start AS start_ts, instore_end AS end_ts
FROM (SELECT DISTINCT file_id, row_no, instore_start, instore_end FROM promo_lines)
