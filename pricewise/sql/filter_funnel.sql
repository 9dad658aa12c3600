WITH {_card_ctes}, {_valid_lines}
SELECT count(*) AS rows_in,
  count(*) FILTER (WHERE regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE') AS after_category,
  count(*) FILTER (WHERE regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
                   AND quarter = (SELECT quarter_loose FROM card)) AS after_quarter,
  count(*) FILTER (WHERE regexp_replace(sales_org, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '4100') AS after_sales_org
FROM vlines_featured
