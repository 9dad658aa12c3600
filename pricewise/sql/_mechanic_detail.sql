-- Mechanic-rule audit of the default card sheet and category.
WITH {_mechanic_index},
mlines AS (
  SELECT f.* FROM vlines_featured f, card
  WHERE regexp_replace(f.category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
    AND (card.quarter_loose IS NULL OR f.quarter = card.quarter_loose)
),
mjudged AS (
  SELECT l.*, i.rates,
    nullif(array_to_string(list_transform(i.rates, lambda x: regexp_replace(CAST(x AS VARCHAR), '\.0$', '')), '/'), '') AS rate_number,
    coalesce(len(list_filter(i.rates, lambda r: abs(r - l.description_first) <= 0.5)) > 0, false) AS matched
  FROM mlines l LEFT JOIN midx i ON i.pg = l.pg AND i.promo_type = l.promo_type AND i.period = l.period
)
SELECT file_id, row_no, customer, brand, promo_type, desc_price AS price_from_desc, description_first AS final_rsp,
  duration_days, period, quarter AS quarter_year, rate_number,
  CASE WHEN rate_number IS NULL THEN 'NO rate card available'
       WHEN description_first IS NULL THEN 'Missing Final_Rsp'
       WHEN matched THEN 'Comply' ELSE 'Not Comply' END AS justification
FROM mjudged
