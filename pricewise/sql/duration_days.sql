SELECT file_id, row_no, CAST(date_diff('day', CAST(instore_start AS DATE), CAST(instore_end AS DATE)) AS BIGINT) AS days
FROM (SELECT DISTINCT file_id, row_no, instore_start, instore_end FROM promo_lines)
