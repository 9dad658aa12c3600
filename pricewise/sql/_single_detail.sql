-- Single-rate audit of the default card sheet for sales organisation 4100, as of 2026-07-01.
WITH {_single_records},
slines AS (
  SELECT f.*, regexp_replace(f.sales_org, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS org
  FROM vlines_featured f
  WHERE regexp_replace(f.sales_org, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '4100'
)
SELECT l.file_id, l.row_no, l.customer, l.brand, l.org AS sales_org, coalesce(l.promo_type, '') AS promo_type,
  l.marker_price AS promotion_price, l.elapsed_days AS daterange_days, l.period_elapsed AS period,
  l.positive_first AS final_rsp, l.quarter_us AS quarter_year, r.rate AS fw_rate_number, cq.q AS rate_card_source,
  CASE WHEN r.rate IS NULL THEN 'NO rate card available'
       WHEN l.positive_first IS NULL THEN 'Missing Final_Rsp'
       WHEN l.quarter_us IS NOT NULL AND l.quarter_us <> cq.q THEN '⚠ Quarter mismatch'
       WHEN abs(l.positive_first - r.rate) <= 0.5 THEN 'Comply' ELSE 'NOT Comply' END AS justification
FROM slines l CROSS JOIN cq LEFT JOIN records r ON r.pg = l.pg AND r.period = l.period_elapsed
