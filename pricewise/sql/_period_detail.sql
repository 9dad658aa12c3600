-- Period audit of the default card sheet and category, with customer and brand.
-- Shared by the period-audit statements; not a query of its own.
WITH {_period_index},
lines AS (
  SELECT * FROM (
    SELECT p.file_id, p.row_no, p.customer, p.brand, p.product_group, p.instore_start, p.instore_end,
           p.description, CASE WHEN v.from_rsp THEN p.rsp_promo ELSE p.wprm END AS listed_price,
           row_number() OVER (PARTITION BY p.file_id, p.row_no) AS k
    FROM promo_lines p JOIN valid v USING (file_id)
    WHERE regexp_replace(p.category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
  ) WHERE k = 1
),
feat AS (
  SELECT l.*,
    CASE WHEN contains(upper(description), 'BOGO') THEN 'BOGO' WHEN contains(upper(description), '2F1') THEN '2F1'
         WHEN contains(upper(description), 'LAKSUE') THEN 'LAKSUE' WHEN contains(upper(description), '_PO') THEN 'PO' END AS promo_type,
    CASE WHEN regexp_matches(regexp_replace(listed_price, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(listed_price, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DOUBLE) END AS final_rsp,
    CAST(date_diff('day', CAST(instore_start AS DATE), CAST(instore_end AS DATE)) AS BIGINT) AS duration_days,
    'Q' || quarter(instore_start) || ' ' || lpad(CAST(year(instore_start) AS VARCHAR), 4, '0') AS quarter_year,
    regexp_replace(product_group, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg
  FROM lines l
),
scoped AS (
  SELECT f.*, CASE WHEN duration_days <= 10 THEN 'Weekly' WHEN duration_days <= 17 THEN 'Bi-weekly'
                   WHEN duration_days <= 25 THEN 'Tri-weekly' WHEN duration_days IS NOT NULL THEN 'Monthly' END AS period
  FROM feat f, card
  WHERE card.quarter_loose IS NULL OR f.quarter_year = card.quarter_loose
),
judged AS (
  SELECT s.*, i.rates,
    nullif(array_to_string(list_transform(i.rates, lambda t: coalesce(t.text, regexp_replace(CAST(t.num AS VARCHAR), '\.0$', ''))), '/'), '') AS rate_number,
    coalesce(len(list_filter(i.rates, lambda t: t.num IS NOT NULL AND abs(t.num - s.final_rsp) <= 0.5)) > 0, false) AS matched
  FROM scoped s LEFT JOIN idx i ON i.pg = s.pg AND i.period = s.period
)
SELECT file_id, row_no, customer, brand, promo_type, final_rsp, duration_days, period, quarter_year, rate_number,
  CASE WHEN rate_number IS NULL THEN 'NO rate card available'
       WHEN final_rsp IS NULL THEN 'Missing Final_Rsp'
       WHEN matched THEN 'Comply' ELSE 'Not Comply' END AS justification
FROM judged
