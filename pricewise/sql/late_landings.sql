WITH r AS (SELECT file_id, row_no, min(loaded_at) AS loaded_at FROM promo_lines GROUP BY ALL),
     f AS (SELECT file_id, min(loaded_at) AS first FROM promo_lines GROUP BY ALL)
SELECT r.file_id, r.row_no, r.loaded_at,
  CAST(floor(date_diff('microsecond', f.first, r.loaded_at) / 3600000000.0) AS BIGINT) AS lag_hours
FROM r JOIN f USING (file_id)
WHERE date_diff('microsecond', f.first, r.loaded_at) > 2 * 86400000000
