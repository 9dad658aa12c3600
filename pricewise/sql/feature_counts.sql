WITH {_valid_lines},
cat AS (SELECT * FROM vlines_featured
        WHERE regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE')
SELECT 'promo_type' AS feature, promo_type AS value, count(*) AS lines FROM cat GROUP BY ALL
UNION ALL
SELECT 'period', period, count(*) FROM cat GROUP BY ALL
