-- Distinct source rows of valid exports with the listed price resolved.
valid_files AS (
  SELECT file_id, list_contains(header, 'RSP Promo') AS from_rsp
  FROM workbook_files
  WHERE header IS NOT NULL
    AND list_contains(header, 'PromoGroupProductDesc') AND list_contains(header, 'Instore_Start')
    AND list_contains(header, 'Instore_End') AND list_contains(header, 'TPM_InvestmentDescription')
    AND (list_contains(header, 'RSP Promo') OR list_contains(header, 'WPRM'))
),
vlines AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT p.*, CASE WHEN v.from_rsp THEN p.rsp_promo ELSE p.wprm END AS listed_price,
           row_number() OVER (PARTITION BY p.file_id, p.row_no ORDER BY p.loaded_at) AS k
    FROM promo_lines p JOIN valid_files v USING (file_id)
  ) WHERE k = 1
),
vfeat AS (
  SELECT *,
    CASE WHEN promo_type = 'LAKSUE'
         THEN TRY_CAST(nullif(regexp_extract(u, 'LAKSUE\s*_?\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE)
         WHEN promo_type IN ('PO', '2F1')
         THEN coalesce(TRY_CAST(nullif(regexp_extract(u, '2F1\s*_?\s*PO\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE),
                       TRY_CAST(nullif(regexp_extract(u, '_PO\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE),
                       TRY_CAST(nullif(regexp_extract(u, '(?:^|[^\p{L}\p{N}_])PO\s*([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE))
         END AS desc_price,
    CASE WHEN promo_type = 'LAKSUE'
         THEN TRY_CAST(nullif(regexp_extract(description, '(?i)_LAKSUE ?([0-9]+)', 1), '') AS DOUBLE)
         WHEN promo_type IN ('PO', '2F1')
         THEN TRY_CAST(nullif(regexp_extract(description, '(?i)_PO ?([0-9]+)', 1), '') AS DOUBLE) END AS marker_price,
    CASE WHEN regexp_matches(regexp_replace(listed_price, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(listed_price, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DOUBLE) END AS listed,
    CAST(date_diff('day', CAST(instore_start AS DATE), CAST(instore_end AS DATE)) AS BIGINT) AS duration_days,
    CAST(floor(date_diff('microsecond', instore_start, instore_end) / 86400000000.0) AS BIGINT) AS elapsed_days,
    'Q' || quarter(instore_start) || ' ' || lpad(CAST(year(instore_start) AS VARCHAR), 4, '0') AS quarter,
    'Q' || quarter(instore_start) || '_' || lpad(CAST(year(instore_start) AS VARCHAR), 4, '0') AS quarter_us,
    regexp_replace(product_group, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg
  FROM (SELECT *, upper(description) AS u,
          CASE WHEN contains(upper(description), 'BOGO') THEN 'BOGO' WHEN contains(upper(description), '2F1') THEN '2F1'
               WHEN contains(upper(description), 'LAKSUE') THEN 'LAKSUE' WHEN contains(upper(description), '_PO') THEN 'PO' END AS promo_type
        FROM vlines)
),
vlines_featured AS (
  SELECT *,
    CASE WHEN duration_days <= 10 THEN 'Weekly' WHEN duration_days <= 17 THEN 'Bi-weekly'
         WHEN duration_days <= 25 THEN 'Tri-weekly' WHEN duration_days IS NOT NULL THEN 'Monthly' END AS period,
    CASE WHEN elapsed_days <= 10 THEN 'Weekly' WHEN elapsed_days <= 17 THEN 'Bi-weekly'
         WHEN elapsed_days <= 25 THEN 'Tri-weekly' WHEN elapsed_days IS NOT NULL THEN 'Monthly' ELSE '' END AS period_elapsed,
    coalesce(desc_price, listed) AS description_first,
    CASE WHEN listed > 0 THEN listed ELSE marker_price END AS positive_first
  FROM vfeat
)
