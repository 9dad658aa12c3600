SELECT file_id, row_no, CAST(floor(date_diff('microsecond', instore_start, instore_end) / 86400000000.0) AS BIGINT) AS days
FROM (SELECT DISTINCT file_id, row_no, instore_start, instore_end FROM promo_lines)
