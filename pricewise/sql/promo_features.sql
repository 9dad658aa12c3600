WITH {_valid_lines}
SELECT file_id, row_no, promo_type, desc_price, marker_price, listed, description_first, positive_first,
       duration_days, elapsed_days, period, period_elapsed, quarter
FROM vlines_featured
